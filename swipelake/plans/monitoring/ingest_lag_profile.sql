WITH lags AS (
    SELECT topic, partition, date_trunc('hour', kafka_ts) AS hour_start, epoch_us(kafka_ts) - epoch_us(event_time) AS us
    FROM $topic_timed
)
SELECT topic, partition, hour_start, count(*) AS row_count,
    count(*) FILTER (us < 0) AS early_rows, count(*) FILTER (us > 300_000_000) AS late_rows,
    list(us ORDER BY us)[(50 * count(*) + 99) // 100] AS p50_lag_us,
    list(us ORDER BY us)[(95 * count(*) + 99) // 100] AS p95_lag_us,
    list(us ORDER BY us)[(99 * count(*) + 99) // 100] AS p99_lag_us,
    max(us) AS max_lag_us
FROM lags
GROUP BY topic, partition, hour_start
