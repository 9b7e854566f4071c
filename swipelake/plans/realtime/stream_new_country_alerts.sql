WITH known AS (SELECT DISTINCT card_id, country FROM silver_history WHERE country IS NOT NULL)
SELECT card_id, country, txn_id, kafka_ts,
    (SELECT count(*) FROM known AS own WHERE own.card_id = parsed.card_id) AS known_countries
FROM $topic_parsed AS parsed ANTI JOIN known USING (card_id, country)
WHERE accepted AND card_id IS NOT NULL AND country IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id, country ORDER BY kafka_ts, txn_id) = 1
