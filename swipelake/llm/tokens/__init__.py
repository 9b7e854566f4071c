"""Tokenization, token id packing and token file storage for training data."""
