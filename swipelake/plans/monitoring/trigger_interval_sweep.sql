WITH batches AS (
    SELECT trigger_seconds, floor(epoch(timestamp) / trigger_seconds) AS batch,
        count(*) AS records, coalesce(sum(octet_length(value)), 0) AS bytes
    FROM (SELECT *, unnest([10, 30, 60, 300]) AS trigger_seconds FROM topic_records)
    GROUP BY ALL
), kept AS (
    SELECT *, sum(bytes) OVER (PARTITION BY trigger_seconds ORDER BY batch ROWS 47 PRECEDING) AS kept_bytes FROM batches
)
SELECT trigger_seconds, count(*) AS batches, avg(records) AS mean_records, max(records) AS peak_records,
    max(bytes)::BIGINT AS peak_bytes, max(kept_bytes)::BIGINT AS peak_kept_bytes
FROM kept
GROUP BY trigger_seconds
