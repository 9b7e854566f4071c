"""Totals and estimates for dashboards."""
