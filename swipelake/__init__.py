"""Ingest, clean and analyse card payment streams with PySpark."""

__version__ = "0.1.0"
