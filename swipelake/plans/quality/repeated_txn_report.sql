SELECT txn_id, count(*) AS records,
    count(DISTINCT (event_ts, user_id, card_id, merchant, category, amount, currency, status, city, country, lat, lon))
        AS versions,
    if(versions = 1, 'retry', 'conflict') AS kind,
    min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM $topic_parsed
WHERE accepted
GROUP BY txn_id
HAVING records > 1
