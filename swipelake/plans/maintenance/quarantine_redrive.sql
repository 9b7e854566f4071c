WITH messages AS (SELECT bad_json AS value FROM quarantine_archive)
SELECT DISTINCT card_id AS key, txn_id, event_ts, user_id, card_id, merchant, category, amount, currency, status,
    city, country, lat, lon, true AS accepted
FROM $recovered
