"""Jobs that publish payments to a topic and ingest them into the medallion layers."""
