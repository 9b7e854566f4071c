WITH batches AS (
    SELECT time_bucket(INTERVAL 30 SECOND, kafka_ts) AS batch_start,
        count(*) AS row_count, min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts
    FROM $topic_bronze
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY batch_start) - 1 AS batch_id, * FROM batches
ORDER BY batch_id DESC
LIMIT 48
