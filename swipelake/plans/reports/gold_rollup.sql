WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start,
        count(*) OVER (PARTITION BY card_id, minute_start) AS minute_count
    FROM $history
    WHERE event_time IS NOT NULL
), grains AS (SELECT *, unnest(['hour', 'day']) AS grain FROM timed)
SELECT grain, card_id, date_trunc(grain, event_time) AS period_start,
    count(*) AS txn_count, sum(amount) AS sum_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
    count(DISTINCT minute_start) AS active_minutes, max(minute_count) AS peak_minute_count
FROM grains
GROUP BY ALL
