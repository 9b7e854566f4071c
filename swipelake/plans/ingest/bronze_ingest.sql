SELECT * FROM $topic_bronze
