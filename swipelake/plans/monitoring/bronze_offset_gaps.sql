SELECT topic, partition,
    lag("offset") OVER rising + 1 AS gap_start, "offset" - 1 AS gap_end, gap_end - gap_start + 1 AS missing_offsets,
    lag(kafka_ts) OVER rising AS kafka_ts_before, kafka_ts AS kafka_ts_after
FROM $archive_bronze
WINDOW rising AS (PARTITION BY topic, partition ORDER BY "offset")
QUALIFY missing_offsets > 0
