WITH used AS (SELECT *, count(*) OVER (PARTITION BY card_id, merchant) AS visits FROM $payments WHERE card_id IS NOT NULL)
SELECT card_id, count(*) AS payments,
    count(DISTINCT user_id) AS users, count(DISTINCT merchant) AS merchants, count(DISTINCT country) AS countries,
    count(*) FILTER (status = 'DECLINED') / count(*) AS decline_rate,
    min(event_time) AS first_time, max(event_time) AS last_time,
    first(merchant ORDER BY visits DESC, merchant) FILTER (merchant IS NOT NULL) AS top_merchant,
    first(country ORDER BY event_time DESC, txn_id DESC) FILTER (country IS NOT NULL AND event_time IS NOT NULL)
        AS last_country
FROM used
GROUP BY card_id
