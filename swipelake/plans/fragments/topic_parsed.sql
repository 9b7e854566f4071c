-- Every record of the topic, with its fields and event time.
WITH messages AS $topic_bronze
SELECT *, $event_time AS event_time FROM $with_fields
