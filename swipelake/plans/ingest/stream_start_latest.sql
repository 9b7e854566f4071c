SELECT * FROM $topic_bronze
WINDOW whole AS (PARTITION BY topic, partition)
QUALIFY 2 * "offset" > min("offset") OVER whole + max("offset") OVER whole
