"""Shared corpus utilities: NumPy word tokenization and hashing, and helpers to run such code in Spark tasks."""
