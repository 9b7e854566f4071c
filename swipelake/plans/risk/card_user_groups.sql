-- Every card starts as its own group, and takes over any lesser group id that a shared user shows it.
WITH RECURSIVE links AS (SELECT DISTINCT card_id, user_id FROM silver_history WHERE card_id IS NOT NULL),
labels(card_id, group_id) USING KEY (card_id) AS (
    SELECT DISTINCT card_id, card_id FROM links
    UNION ALL
    SELECT target.card_id, min(labels.group_id)
    FROM labels
    JOIN links AS source ON source.card_id = labels.card_id
    JOIN links AS target ON target.user_id = source.user_id
    JOIN recurring.labels AS known ON known.card_id = target.card_id
    WHERE labels.group_id < known.group_id
    GROUP BY target.card_id
),
sizes AS (
    SELECT group_id, count(DISTINCT card_id) AS group_cards, count(DISTINCT user_id) AS group_users
    FROM labels JOIN links USING (card_id)
    GROUP BY group_id
)
SELECT * FROM labels JOIN sizes USING (group_id)
