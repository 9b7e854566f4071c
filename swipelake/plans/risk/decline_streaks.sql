WITH runs AS (
    SELECT *, lead(status) OVER card AS next_status,
        row_number() OVER card - row_number() OVER (PARTITION BY card_id, status ORDER BY event_time, txn_id) AS run
    FROM $payments
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW card AS (PARTITION BY card_id ORDER BY event_time, txn_id)
)
SELECT card_id, first(txn_id ORDER BY event_time, txn_id) AS first_txn_id,
    min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS declines,
    count(*) FILTER (next_status = 'APPROVED') > 0 AS then_approved
FROM runs
WHERE status = 'DECLINED'
GROUP BY card_id, run
HAVING declines >= 3
