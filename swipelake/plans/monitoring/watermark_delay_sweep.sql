WITH timed AS (SELECT *, time_bucket(INTERVAL 30 SECOND, kafka_ts) AS batch FROM $topic_timed),
batches AS (
    SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed
    GROUP BY batch
),
judged AS (SELECT * FROM timed JOIN batches USING (batch))
SELECT delay_minutes, (SELECT count(*) FROM timed) AS total_rows, count(window_end) AS dropped_rows,
    count(DISTINCT (card_id, window_end)) FILTER (window_end IS NOT NULL) AS affected_windows
FROM (VALUES (1), (2), (5), (15), (60)) delays(delay_minutes)
LEFT JOIN judged ON window_end <= newest - to_minutes(delay_minutes)
GROUP BY delay_minutes
