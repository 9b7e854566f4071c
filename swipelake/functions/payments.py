"""Predicates and aggregates on payment columns. Strings match exactly: 'declined' does not equal 'DECLINED'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status and currency codes expected from producers.
APPROVED, DECLINED = "APPROVED", "DECLINED"
CURRENCIES = ("INR", "USD", "EUR")


def is_approved() -> Column:
    """Check whether the payment was approved. Never returns null."""
    return F.col("status").eqNullSafe(APPROVED)


def is_declined() -> Column:
    """Check whether the payment was declined. Never returns null."""
    return F.col("status").eqNullSafe(DECLINED)


def is_finite(column: Column | str) -> Column:
    """Check that a value is neither infinite nor NaN (which Spark orders above infinity). Null for null input."""
    return F.abs(column) < float("inf")


def has_positive_amount() -> Column:
    """Check that the amount is finite and positive."""
    return is_finite("amount") & (F.col("amount") > 0)


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def decline_rate() -> Column:
    """Compute the fraction of rows in a group that were declined."""
    return F.count_if(is_declined()) / F.count("*")


def approved_amount() -> Column:
    """Sum the approved amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(F.when(is_approved(), F.col("amount"))), F.lit(0.0))


def outcome_counts() -> list[Column]:
    """Return aggregates for the total and declined transaction counts."""
    return [
        F.count("*").alias("txn_count"),
        F.count_if(is_declined()).alias("declined_count"),
    ]


def control_totals() -> list[Column]:
    """Return reconciliation aggregates that detect silver rows lost or duplicated on write."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("txn_id").alias("distinct_txns"),
        F.sum("amount").alias("sum_amount"),
    ]
