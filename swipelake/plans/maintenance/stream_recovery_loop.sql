WITH sent AS (SELECT *, date_trunc('hour', kafka_ts) AS delivery FROM $topic_parsed),
published AS (
    WITH messages AS (SELECT value, delivery FROM sent WHERE NOT accepted)
    SELECT event_ts, card_id, amount, min(delivery) + INTERVAL 30 MINUTE AS delivery
    FROM $recovered
    GROUP BY txn_id, event_ts, user_id, card_id, merchant, category, amount, currency, status, city, country, lat, lon
),
parsed AS (
    SELECT delivery, accepted, card_id, amount, event_time FROM sent
    UNION ALL
    SELECT delivery, true, card_id, amount, $event_time FROM published
),
used AS $in_time
FROM $layer_totals
