WITH used AS (SELECT * FROM $history WHERE event_time <= kafka_ts + INTERVAL 5 MINUTE)
SELECT * FROM $card_minutes WHERE window_end <= $watermark
