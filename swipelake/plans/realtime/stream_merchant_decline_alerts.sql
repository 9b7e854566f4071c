WITH used AS (SELECT merchant, status, event_time FROM $topic_timed WHERE merchant IS NOT NULL),
quarters AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start FROM used)
SELECT merchant, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
    count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count,
    declined_count / txn_count AS decline_rate
FROM quarters
GROUP BY merchant, window_start
HAVING txn_count >= 5 AND decline_rate > 0.5 AND window_end <= $watermark
