WITH messages AS $archive_bronze, parsed AS $with_fields
SELECT * FROM $as_silver
