-- The gold totals of the table `used`, open minutes included.
SELECT card_id,
    date_trunc('minute', event_time) AS window_start,
    date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
    count(*) AS txn_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount, max(amount) AS max_amount
FROM used
GROUP BY ALL
