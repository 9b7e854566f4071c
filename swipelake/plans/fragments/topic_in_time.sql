-- Those of the timed records whose minute is still open when their hour of arrival is delivered.
WITH parsed AS (SELECT *, date_trunc('hour', kafka_ts) AS delivery FROM $topic_parsed)
FROM $in_time
