WITH parsed AS (
    SELECT *, if(2 * epoch_us(kafka_ts) < min(epoch_us(kafka_ts)) OVER () + max(epoch_us(kafka_ts)) OVER (), 1, 2) AS run
    FROM $topic_parsed
),
first_limit AS (SELECT max(event_time) - INTERVAL 5 MINUTE FROM parsed WHERE accepted AND run = 1),
used AS (
    SELECT * FROM parsed
    WHERE accepted AND (run = 2 AND date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= (FROM first_limit)) IS NOT TRUE
),
written AS (
    SELECT run, 'bronze' AS layer, 1 AS records, NULL::DOUBLE AS amount FROM parsed
    UNION ALL
    SELECT run, 'quarantine', 1, NULL FROM parsed WHERE NOT accepted
    UNION ALL
    SELECT run, unnest(['silver', 'raw_csv']), 1, amount FROM parsed WHERE accepted
    UNION ALL
    SELECT if(window_end <= (FROM first_limit), 1, 2), 'gold', txn_count, sum_amount
    FROM $card_minutes
    WHERE window_end <= $watermark
),
every_layer AS (
    SELECT run, unnest(['bronze', 'quarantine', 'silver', 'gold', 'raw_csv']) AS layer FROM (VALUES (1), (2)) runs(run)
)
SELECT run, layer, count(records) AS row_count, coalesce(sum(records), 0)::BIGINT AS record_count,
    sum(amount) AS sum_amount
FROM every_layer LEFT JOIN written USING (run, layer)
GROUP BY ALL
