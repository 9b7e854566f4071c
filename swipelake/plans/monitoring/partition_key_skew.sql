WITH top_keys AS (
    SELECT topic, partition, decode(key) AS top_key, count(*) AS key_records
    FROM topic_records
    WHERE key IS NOT NULL
    GROUP BY topic, partition, key
    QUALIFY row_number() OVER (PARTITION BY topic, partition ORDER BY count(*) DESC, key) = 1
), partitions AS (
    SELECT topic, partition, count(*) AS records, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
        coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
        count(*) - count(key) AS null_keys, count(DISTINCT key) AS distinct_keys
    FROM topic_records
    GROUP BY topic, partition
)
SELECT partitions.*, top_key, coalesce(key_records, 0) AS top_key_records
FROM partitions LEFT JOIN top_keys USING (topic, partition)
