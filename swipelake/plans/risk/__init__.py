"""Fraud and billing error detection over the payment history."""
