"""Data sources: Kafka topics, file-backed topics, stored tables and the CSV mirror."""
