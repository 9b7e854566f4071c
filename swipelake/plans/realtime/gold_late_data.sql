WITH used AS $topic_in_time
SELECT * FROM $card_minutes WHERE window_end <= $watermark
