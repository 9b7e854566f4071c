-- Adds the 13 payment fields and `accepted` to the table `messages`.
SELECT *,
    document ->> 'txn_id' AS txn_id,
    document ->> 'event_ts' AS event_ts,
    document ->> 'user_id' AS user_id,
    document ->> 'card_id' AS card_id,
    document ->> 'merchant' AS merchant,
    document ->> 'category' AS category,
    TRY_CAST((document -> 'amount')::VARCHAR AS DOUBLE) AS amount,
    document ->> 'currency' AS currency,
    document ->> 'status' AS status,
    document ->> 'city' AS city,
    document ->> 'country' AS country,
    TRY_CAST((document -> 'lat')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST((document -> 'lon')::VARCHAR AS DOUBLE) AS lon,
    txn_id IS NOT NULL AND event_ts IS NOT NULL AS accepted
FROM $with_document
