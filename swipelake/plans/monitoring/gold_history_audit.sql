WITH used AS (FROM $history WHERE event_time IS NOT NULL),
gold AS (
    SELECT card_id, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end,
        sum(txn_count)::BIGINT AS txn_count, sum(sum_amount) AS sum_amount
    FROM gold_history
    GROUP BY ALL
),
silver AS (FROM $card_minutes WHERE window_end <= (SELECT max(window_end) FROM gold))
SELECT coalesce(silver.card_id, gold.card_id) AS card_id,
    coalesce(silver.window_start, gold.window_start) AS window_start,
    coalesce(silver.window_end, gold.window_end) AS window_end,
    coalesce(silver.txn_count, 0) AS silver_count, silver.sum_amount AS silver_amount,
    coalesce(gold.txn_count, 0) AS gold_count, gold.sum_amount AS gold_amount
FROM silver FULL JOIN gold ON silver.card_id IS NOT DISTINCT FROM gold.card_id AND silver.window_start = gold.window_start
WHERE silver_count <> gold_count
