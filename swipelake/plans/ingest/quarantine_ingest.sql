SELECT value AS bad_json, kafka_ts AS bad_ingest_ts FROM $topic_parsed WHERE NOT accepted
