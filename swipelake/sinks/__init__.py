"""Data sinks: append-only layers, snapshot and upsert tables, and topics."""
