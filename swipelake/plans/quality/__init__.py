"""Data quality reports on producer messages and their field values."""
