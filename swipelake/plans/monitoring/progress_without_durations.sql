WITH parsed AS (SELECT *, date_trunc('hour', kafka_ts) AS delivery FROM $topic_parsed),
used AS $in_time,
hours AS (
    SELECT delivery AS hour_start, count(*) AS input_rows, count(event_time) FILTER (accepted) AS timed_rows,
        date_trunc('millisecond', max(max(event_time) FILTER (accepted)) OVER (ORDER BY delivery))
            - INTERVAL 5 MINUTE AS watermark
    FROM parsed
    GROUP BY delivery
),
windows AS (SELECT card_id, window_end, min(delivery) AS opened FROM used GROUP BY ALL),
so_far AS (
    SELECT *,
        (SELECT count(*) FROM used WHERE delivery = hour_start) AS used_rows,
        (SELECT count(*) FROM windows WHERE opened <= hour_start AND window_end <= watermark) AS closed,
        (SELECT count(*) FROM windows WHERE opened <= hour_start AND window_end > watermark) AS open_windows
    FROM hours
)
SELECT hour_start, input_rows, timed_rows - used_rows AS dropped_rows, watermark,
    closed - lag(closed, 1, 0) OVER (ORDER BY hour_start) AS written_windows, open_windows
FROM so_far
