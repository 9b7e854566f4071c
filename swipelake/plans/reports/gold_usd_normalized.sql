WITH quotes AS (
    SELECT currency, timezone('UTC', valid_from) AS valid_from, max(usd_rate) AS usd_rate
    FROM fx_rates
    WHERE usd_rate IS NOT NULL
    GROUP BY ALL
), converted AS (
    SELECT card_id, date_trunc('minute', event_time) AS window_start, amount * usd_rate AS usd
    FROM $history AS history
    ASOF LEFT JOIN quotes ON history.currency = quotes.currency AND event_time >= valid_from
    WHERE event_time IS NOT NULL
)
SELECT card_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS txn_count, count(*) - count(usd) AS unconverted_count,
    sum(usd) AS sum_usd, avg(usd) AS avg_usd, max(usd) AS max_usd
FROM converted
GROUP BY ALL
