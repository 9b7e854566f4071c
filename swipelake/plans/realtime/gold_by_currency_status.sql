WITH used AS $topic_timed
SELECT card_id, currency, status, window_start, window_end,
    count(*) AS txn_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM used
WHERE window_end <= $watermark
GROUP BY ALL
