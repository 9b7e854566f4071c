WITH days AS (
    SELECT event_time::DATE AS day, merchant, currency, count(*) AS payments, count(DISTINCT card_id) AS cards,
        count(*) FILTER (status = 'DECLINED') / count(*) AS decline_rate,
        coalesce(sum(amount) FILTER (status = 'APPROVED'), 0) AS approved_amount
    FROM $payments
    WHERE event_time IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, today.payments - coalesce(yesterday.payments, 0) AS payments_change
FROM days AS today
LEFT JOIN days AS yesterday
    ON yesterday.day = today.day - 1
    AND yesterday.merchant IS NOT DISTINCT FROM today.merchant
    AND yesterday.currency IS NOT DISTINCT FROM today.currency
