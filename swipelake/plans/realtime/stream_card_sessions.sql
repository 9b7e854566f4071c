WITH used AS (SELECT * FROM $topic_timed WHERE card_id IS NOT NULL),
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY card_id ORDER BY event_time) + INTERVAL 5 MINUTE AS opens
    FROM used
),
sessions AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_id ORDER BY event_time) AS number FROM gaps)
SELECT card_id, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count
FROM sessions
GROUP BY card_id, number
HAVING last_time + INTERVAL 5 MINUTE <= date_trunc('millisecond', $watermark)
