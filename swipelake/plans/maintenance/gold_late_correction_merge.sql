SELECT card_id, window_start, window_end,
    count(*) AS txn_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
    count(*) FILTER (kafka_ts >= window_end + INTERVAL 5 MINUTE) AS late_count,
    CASE late_count WHEN 0 THEN 'kept' WHEN txn_count THEN 'inserted' ELSE 'updated' END AS change
FROM $topic_timed
GROUP BY card_id, window_start, window_end
