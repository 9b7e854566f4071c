-- The accepted rows of the table `parsed` whose minute is still open when their `delivery` comes.
WITH timed AS (
    SELECT *, date_trunc('minute', event_time) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end
    FROM parsed
    WHERE accepted AND event_time IS NOT NULL
),
limits AS (
    SELECT delivery,
        max(max(event_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed
    GROUP BY delivery
)
SELECT timed.* FROM timed JOIN limits USING (delivery)
WHERE newest IS NULL OR window_end > newest - INTERVAL 5 MINUTE
