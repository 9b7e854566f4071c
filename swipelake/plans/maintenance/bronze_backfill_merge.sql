SELECT *, 'archive' AS origin FROM $archive_bronze
UNION ALL
SELECT *, 'topic' FROM $topic_bronze ANTI JOIN bronze_archive USING (topic, partition, "offset")
