SELECT topic, partition, "offset",
    txn_id, event_ts, user_id, card_id, merchant, category, amount, currency, status, city, country, lat, lon, accepted
FROM $topic_parsed
