WITH RECURSIVE links AS (
    SELECT DISTINCT card_id, user_id FROM silver_history WHERE card_id IS NOT NULL AND user_id IS NOT NULL
),
cards AS (
    SELECT card_id, count(*) FILTER (status = 'DECLINED') / count(*) AS own_rate
    FROM silver_history
    WHERE card_id IS NOT NULL
    GROUP BY card_id
),
scores(step, card_id, score) AS (
    SELECT 0, card_id, own_rate FROM cards
    UNION ALL
    SELECT step + 1, card_id, own_rate / 2 + avg(mean) / 2
    FROM (SELECT step, user_id, avg(score) AS mean FROM scores JOIN links USING (card_id) GROUP BY ALL)
    JOIN links USING (user_id)
    JOIN cards USING (card_id)
    WHERE step < 10
    GROUP BY step, card_id, own_rate
)
SELECT card_id, own_rate, coalesce(score, own_rate) AS risk_score
FROM cards LEFT JOIN (SELECT * FROM scores WHERE step = 10) USING (card_id)
