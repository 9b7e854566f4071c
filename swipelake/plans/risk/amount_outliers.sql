WITH charges AS (SELECT txn_id, card_id, currency, amount FROM $payments WHERE isfinite(amount) AND amount > 0),
medians AS (
    SELECT card_id, currency, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount, count(*) AS payments
    FROM charges
    GROUP BY card_id, currency
)
SELECT * FROM charges JOIN medians USING (card_id, currency)
WHERE payments >= 10 AND amount > 10 * median_amount
