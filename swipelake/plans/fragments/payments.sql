-- The current version of each payment in the history.
SELECT * FROM $history
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY kafka_ts DESC, json_str DESC) = 1
