"""Models trained on the payment history."""
