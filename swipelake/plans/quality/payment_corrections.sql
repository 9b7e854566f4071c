SELECT txn_id, lag(kafka_ts) OVER versions AS previous_at, kafka_ts AS corrected_at,
    lag(status) OVER versions AS previous_status, lag(amount) OVER versions AS previous_amount, status, amount
FROM $history
WINDOW versions AS (PARTITION BY txn_id ORDER BY kafka_ts, json_str)
QUALIFY previous_at IS NOT NULL AND (status IS DISTINCT FROM previous_status OR amount IS DISTINCT FROM previous_amount)
