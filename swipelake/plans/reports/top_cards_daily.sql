WITH totals AS (
    SELECT event_time::DATE AS day, currency, card_id, count(*) AS payments, sum(amount) AS spend
    FROM $payments
    WHERE status = 'APPROVED' AND isfinite(amount) AND card_id IS NOT NULL AND currency IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT day, currency,
    row_number() OVER (PARTITION BY day, currency ORDER BY round(spend, 2) DESC, card_id)::INTEGER AS card_rank,
    card_id, payments, spend
FROM totals
QUALIFY card_rank <= 10
