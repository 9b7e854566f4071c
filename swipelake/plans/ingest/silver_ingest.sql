WITH parsed AS $topic_parsed
SELECT * FROM $as_silver
