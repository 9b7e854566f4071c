"""Aggregate expressions over precomputed value counts in a `frequency` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def frequency_count() -> Column:
    """Count rows into the `frequency` column required by the other aggregates in this module."""
    return F.count("*").alias("frequency")


def count_rows_where(condition: Column) -> Column:
    """Count the original rows matching `condition` by summing their frequencies."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def most_frequent_value(column: str) -> Column:
    """Return the most frequent non-null value (smallest on ties). Unlike `mode`, buffers only one value per group."""
    ranked = F.struct((-F.col("frequency")).alias("rank"), F.col(column).alias("value"))
    return F.min(F.when(F.col(column).isNotNull(), ranked))["value"]


def max_frequency(column: str) -> Column:
    """Return the frequency of `most_frequent_value`, or 0 if all values are null."""
    return F.max(F.when(F.col(column).isNotNull(), F.col("frequency")).otherwise(0))
