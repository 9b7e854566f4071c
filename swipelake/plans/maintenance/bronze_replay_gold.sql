WITH messages AS $archive_bronze, parsed AS $with_fields,
used AS (SELECT * FROM $as_silver WHERE event_time IS NOT NULL)
SELECT * FROM $card_minutes
