WITH trimmed AS (
    SELECT amount, lat, lon, nullif(regexp_replace(
        COLUMNS(['txn_id', 'event_ts', 'user_id', 'card_id', 'merchant', 'category', 'currency', 'status', 'city', 'country']),
        '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g'
    ), '') AS "\0"
    FROM $topic_parsed
    WHERE accepted
)
SELECT txn_id, event_ts, user_id, card_id, merchant, category, amount, currency, status, city, country, lat, lon
FROM trimmed
