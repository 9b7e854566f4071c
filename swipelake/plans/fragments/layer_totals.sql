-- The totals of the five layers: the row layers from the table `parsed`, and gold from the table `used`.
SELECT 'bronze' AS layer, count(*) AS row_count, count(*) AS record_count, NULL::DOUBLE AS sum_amount FROM parsed
UNION ALL
SELECT 'quarantine', count(*), count(*), NULL FROM parsed WHERE NOT accepted
UNION ALL
SELECT unnest(['silver', 'raw_csv']), count(*), count(*), sum(amount) FROM parsed WHERE accepted
UNION ALL
SELECT 'gold', count(*), coalesce(sum(txn_count), 0)::BIGINT, sum(sum_amount)
FROM $card_minutes
WHERE window_end <= $watermark
