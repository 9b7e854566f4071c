WITH counts AS (
    SELECT column_name, value, count(*) AS frequency
    FROM silver_history UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (txn_id, user_id, card_id, merchant, category, currency, status, city, country)
    )
    GROUP BY ALL
), names AS (
    SELECT unnest(['txn_id', 'user_id', 'card_id', 'merchant', 'category', 'currency', 'status', 'city', 'country'])
        AS column_name
)
SELECT column_name,
    coalesce(max(frequency) FILTER (value IS NULL), 0) AS null_count,
    coalesce(max(frequency) FILTER (value = ''), 0) AS empty_count,
    count(value) AS distinct_count,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(frequency) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
