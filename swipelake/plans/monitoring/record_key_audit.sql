SELECT topic, card_id, count(*) AS records,
    count(*) FILTER (key IS NULL) AS unkeyed_records, count(*) FILTER (key <> card_id) AS miskeyed_records,
    count(DISTINCT partition) AS partitions
FROM $topic_parsed
WHERE accepted AND card_id IS NOT NULL
GROUP BY topic, card_id
HAVING partitions > 1 OR unkeyed_records > 0 OR miskeyed_records > 0
