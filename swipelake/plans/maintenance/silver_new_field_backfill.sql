WITH messages AS (SELECT txn_id, card_id, kafka_ts, json_str AS value FROM $history)
SELECT txn_id, card_id, kafka_ts,
    document ->> 'channel' AS channel,
    document ->> '/device/id' AS device_id,
    CASE (document -> '/device/trusted')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END AS device_trusted
FROM $with_document
