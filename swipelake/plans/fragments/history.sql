-- Every row of the silver history.
SELECT * REPLACE (timezone('UTC', kafka_ts) AS kafka_ts, timezone('UTC', event_time) AS event_time)
FROM silver_history
