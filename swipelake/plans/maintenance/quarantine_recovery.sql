WITH messages AS (SELECT bad_json AS value, timezone('UTC', bad_ingest_ts) AS kafka_ts FROM quarantine_archive),
parsed AS (
    SELECT * REPLACE (
        coalesce(txn_id, document ->> 'transaction_id') AS txn_id,
        coalesce(event_ts, document ->> 'occurred_at') AS event_ts
    )
    FROM $with_fields
)
SELECT * FROM $as_silver
