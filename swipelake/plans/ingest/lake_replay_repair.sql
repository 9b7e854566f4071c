WITH sent AS (SELECT date_trunc('hour', kafka_ts) AS delivery, accepted, card_id, amount, event_time FROM $topic_parsed),
early AS (FROM sent WHERE delivery < (SELECT max(delivery) FROM sent)),
streamed AS (WITH parsed AS (FROM sent) SELECT * EXCLUDE (window_start, window_end) FROM $in_time)
SELECT 1 AS stage, * FROM (WITH parsed AS (FROM early), used AS $in_time FROM $layer_totals)
UNION ALL
SELECT unnest([2, 3]), * FROM (WITH parsed AS (FROM early), used AS (FROM early WHERE accepted) FROM $layer_totals)
UNION ALL
SELECT 4, * FROM (
    WITH parsed AS (FROM sent),
    used AS (FROM early WHERE accepted UNION ALL FROM streamed WHERE delivery = (SELECT max(delivery) FROM sent))
    FROM $layer_totals
)
