WITH used AS (SELECT * FROM $topic_timed WHERE card_id IS NOT NULL),
spread AS (SELECT card_id, status, window_start - to_minutes(unnest(range(5))) AS window_start FROM used)
SELECT card_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS txn_count, count(*) FILTER (status = 'DECLINED') AS declined_count
FROM spread
GROUP BY card_id, window_start
HAVING txn_count >= 10 AND window_end <= $watermark
