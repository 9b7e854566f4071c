WITH archived AS (SELECT topic, partition, max("offset") + 1 AS next_offset FROM bronze_archive GROUP BY ALL),
records AS (
    SELECT topic, partition, "offset",
        coalesce(next_offset, min("offset") OVER (PARTITION BY topic, partition)) AS start_offset
    FROM topic_records LEFT JOIN archived USING (topic, partition)
)
SELECT topic, partition, start_offset,
    count(*) FILTER ("offset" >= start_offset) AS records_read,
    min("offset") FILTER ("offset" >= start_offset) AS first_offset,
    max("offset") FILTER ("offset" >= start_offset) AS last_offset,
    greatest(min("offset") - start_offset, 0) AS expired_offsets
FROM records
GROUP BY topic, partition, start_offset
