SELECT date_trunc('hour', kafka_ts) AS hour_start,
    count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns, sum(amount) AS sum_amount
FROM $topic_parsed
WHERE accepted
GROUP BY ALL
