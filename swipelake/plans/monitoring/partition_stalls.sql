WITH records AS $topic_bronze,
stalls AS (
    SELECT topic, partition,
        lag(kafka_ts) OVER (PARTITION BY topic, partition ORDER BY kafka_ts) AS stall_start, kafka_ts AS stall_end
    FROM records
    QUALIFY stall_end > stall_start + INTERVAL 2 MINUTE
)
SELECT stalls.*, (epoch_us(stall_end) - epoch_us(stall_start)) / 1e6 AS stall_seconds, count(*) AS catch_up_records
FROM stalls JOIN records USING (topic, partition)
WHERE kafka_ts >= stall_end AND kafka_ts < stall_end + INTERVAL 30 SECOND
GROUP BY ALL
