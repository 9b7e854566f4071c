WITH used AS $topic_timed
SELECT * FROM $card_minutes WHERE window_end <= $watermark
