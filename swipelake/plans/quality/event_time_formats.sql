SELECT regexp_replace(event_ts, '[0-9]', '9', 'g') AS spelling, count(*) AS messages,
    min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen, count(*) - count(event_time) AS unreadable
FROM $topic_parsed
WHERE accepted
GROUP BY ALL
