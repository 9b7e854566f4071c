-- The topic's accepted records that have an event time, each with its minute.
SELECT *, date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
FROM $topic_parsed
WHERE accepted AND event_time IS NOT NULL
