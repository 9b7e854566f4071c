SELECT topic, partition,
    count(*) AS row_count, count(DISTINCT "offset") AS distinct_offsets,
    min("offset") AS min_offset, max("offset") AS max_offset,
    row_count - distinct_offsets AS repeated_rows,
    max_offset - min_offset + 1 - distinct_offsets AS skipped_offsets,
    timezone('UTC', min(kafka_ts)) AS first_kafka_ts, timezone('UTC', max(kafka_ts)) AS last_kafka_ts
FROM bronze_archive
GROUP BY topic, partition
