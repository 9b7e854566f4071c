WITH messages AS $topic_bronze,
members AS (SELECT kafka_ts, document, unnest(json_keys(document)) AS field_name FROM $with_document)
SELECT field_name,
    CASE json_type(document, '/' || field_name)
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array'
        ELSE 'number'
    END AS kind,
    count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen,
    field_name IN (
        'txn_id', 'event_ts', 'user_id', 'card_id', 'merchant', 'category', 'amount',
        'currency', 'status', 'city', 'country', 'lat', 'lon'
    ) AS in_schema
FROM members
GROUP BY ALL
