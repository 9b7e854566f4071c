WITH parsed AS $topic_parsed,
versions AS (SELECT *, 0 AS arrival FROM $history UNION ALL SELECT *, 1 FROM $as_silver)
SELECT * EXCLUDE (arrival) FROM versions
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY kafka_ts DESC, json_str DESC, arrival) = 1
