WITH used AS (SELECT *, epoch_us(event_time) AS us FROM $payments WHERE card_id IS NOT NULL AND event_time IS NOT NULL)
SELECT txn_id, card_id, event_time,
    count(*) OVER (card RANGE 299_999_999 PRECEDING) AS count_5m,
    count(*) OVER (card RANGE 3_599_999_999 PRECEDING) AS count_1h,
    count(*) OVER (card RANGE 86_399_999_999 PRECEDING) AS count_24h,
    count(*) FILTER (status = 'DECLINED') OVER (card RANGE 3_599_999_999 PRECEDING) AS declined_1h,
    (us - max(us) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 AS seconds_since_previous
FROM used
WINDOW card AS (PARTITION BY card_id ORDER BY us)
