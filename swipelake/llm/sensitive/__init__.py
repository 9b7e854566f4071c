"""Detect and redact personal data (PII) and secrets."""
