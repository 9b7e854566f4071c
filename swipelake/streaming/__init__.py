"""Structured Streaming query management, record replay and the five-layer pipeline."""
