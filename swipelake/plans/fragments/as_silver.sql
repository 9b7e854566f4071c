-- The accepted rows of the table `parsed`, in the shape of silver.
SELECT txn_id, user_id, card_id, merchant, category, amount, currency, status, city, country, lat, lon,
    kafka_ts, value AS json_str, $event_time AS event_time
FROM parsed
WHERE txn_id IS NOT NULL AND event_ts IS NOT NULL
