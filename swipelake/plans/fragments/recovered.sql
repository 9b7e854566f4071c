-- The rows of the table `messages` that have both required fields, under their own or their new names.
FROM (
    SELECT * REPLACE (
        coalesce(txn_id, document ->> 'transaction_id') AS txn_id,
        coalesce(event_ts, document ->> 'occurred_at') AS event_ts
    )
    FROM $with_fields
)
WHERE txn_id IS NOT NULL AND event_ts IS NOT NULL
