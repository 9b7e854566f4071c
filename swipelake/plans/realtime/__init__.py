"""Streaming payment aggregations and alerts."""
