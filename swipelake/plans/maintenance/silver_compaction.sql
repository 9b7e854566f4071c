-- The file count holds as long as every day is smaller than the target file size.
SELECT event_time::DATE AS event_date,
    count(*) AS row_count, count(DISTINCT txn_id) AS distinct_txns, sum(amount) AS sum_amount, 1::BIGINT AS file_count
FROM $history
GROUP BY ALL
