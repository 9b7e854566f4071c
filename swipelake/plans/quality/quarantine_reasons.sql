WITH messages AS (SELECT bad_json AS value, timezone('UTC', bad_ingest_ts) AS seen FROM quarantine_archive),
explained AS (
    SELECT seen, seen::DATE AS day, CASE
        WHEN value IS NULL THEN 'tombstone'
        WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'blank'
        WHEN document IS NULL THEN 'malformed'
        WHEN txn_id IS NULL AND event_ts IS NULL THEN 'missing_both'
        WHEN txn_id IS NULL THEN 'missing_txn_id'
        WHEN event_ts IS NULL THEN 'missing_event_ts'
        ELSE 'acceptable'
    END AS reason
    FROM $with_fields
)
SELECT day, reason, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
    min(seen) AS first_seen, max(seen) AS last_seen
FROM explained
GROUP BY day, reason
