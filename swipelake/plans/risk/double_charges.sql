SELECT txn_id, lag(txn_id) OVER purchase AS previous_txn_id, card_id, merchant, currency, amount,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER purchase)) / 1e6 AS seconds_apart
FROM $payments
WHERE status = 'APPROVED' AND isfinite(amount) AND amount > 0
    AND card_id IS NOT NULL AND merchant IS NOT NULL AND currency IS NOT NULL AND event_time IS NOT NULL
WINDOW purchase AS (PARTITION BY card_id, merchant, currency, amount ORDER BY event_time, txn_id)
QUALIFY seconds_apart <= 60
