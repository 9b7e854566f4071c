-- The topic's records as text.
SELECT decode(key) AS key, decode(value) AS value, timezone('UTC', timestamp) AS kafka_ts, topic, partition, "offset"
FROM topic_records
