-- The bronze archive, with each position once.
SELECT DISTINCT * REPLACE (timezone('UTC', kafka_ts) AS kafka_ts) FROM bronze_archive
