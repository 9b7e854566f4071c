WITH used AS (SELECT DISTINCT value, card_id, amount, event_time FROM $topic_timed)
SELECT * FROM $card_minutes WHERE window_end <= $watermark
