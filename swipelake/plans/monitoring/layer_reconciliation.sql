WITH parsed AS $topic_parsed,
used AS (SELECT * FROM parsed WHERE accepted),
judged AS (SELECT *, date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= $watermark AS closed FROM parsed)
SELECT date_trunc('minute', kafka_ts) AS minute_start,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT accepted) AS quarantine_rows,
    count(*) FILTER (accepted) AS silver_rows,
    count(*) FILTER (accepted AND event_time IS NULL) AS no_time_rows,
    count(*) FILTER (accepted AND closed) AS closed_rows,
    count(*) FILTER (accepted AND NOT closed) AS open_rows
FROM judged
GROUP BY ALL
