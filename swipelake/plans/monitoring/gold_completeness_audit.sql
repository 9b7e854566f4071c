WITH silver AS (WITH used AS $topic_timed SELECT * FROM $card_minutes WHERE window_end <= $watermark),
gold AS (WITH used AS $topic_in_time SELECT * FROM $card_minutes)
SELECT silver.card_id, silver.window_start, silver.window_end,
    silver.txn_count AS silver_count, silver.sum_amount AS silver_amount,
    coalesce(gold.txn_count, 0) AS gold_count, gold.sum_amount AS gold_amount
FROM silver LEFT JOIN gold ON gold.card_id IS NOT DISTINCT FROM silver.card_id AND gold.window_start = silver.window_start
WHERE silver_count <> gold_count
