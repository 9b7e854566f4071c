"""Exact top-k search by inner product."""
