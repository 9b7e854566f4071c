"""Column profiling and data quality checks for silver, whose values are not validated on ingest."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.frequencies import (
    frequency_count,
    count_rows_where,
    max_frequency,
    most_frequent_value,
)
from swipelake.functions.geo import has_coordinates_in_range
from swipelake.functions.payments import (
    APPROVED,
    CURRENCIES,
    DECLINED,
    has_positive_amount,
)
from swipelake.sinks.tables import save_table
from swipelake.sources.tables import read_table
from swipelake.workspace import job_folder

TEXT_COLUMNS = (
    "txn_id",
    "user_id",
    "card_id",
    "merchant",
    "category",
    "currency",
    "status",
    "city",
    "country",
)


def profile_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return each text column's null, empty and distinct counts, maximum length and most frequent value."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").agg(frequency_count())
    # Add a zero-count null placeholder so every column gets a row, even when the input is empty.
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    value = F.col("value")
    by_column = value_counts.union(placeholders).groupBy("column_name")
    return by_column.agg(
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(value == "").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent_value("value").alias("top_value"),
        max_frequency("value").alias("top_count"),
    )


def value_checks() -> dict[str, Column]:
    """Return the conditions that a valid silver row must satisfy, keyed by check name."""
    return {
        "time": F.col("event_time").isNotNull(),
        "card": F.col("card_id") != "",
        "amount": has_positive_amount(),
        "currency": F.col("currency").isin(*CURRENCIES),
        "status": F.col("status").isin(APPROVED, DECLINED),
        "place": has_coordinates_in_range(),
    }


def split_by_checks(
    df: DataFrame, checks: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and invalid rows tagged with `failed_checks`. A null check result counts as a failure."""
    passes_all = reduce(and_, checks.values())
    failed_checks = F.concat_ws(
        ",",
        *(F.when(condition, None).otherwise(name) for name, condition in checks.items())
    )
    return df.filter(passes_all), df.filter(~passes_all.eqNullSafe(True)).withColumn(
        "failed_checks", failed_checks
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver's text columns for missing values, cardinality and most frequent values in a single scan."""
    return profile_columns(read_table(spark, data_dir, "silver_history"))


def silver_value_checks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid silver rows to separate tables and return the invalid rows."""
    root = job_folder(spark, output)
    valid_rows, invalid_rows = split_by_checks(
        read_table(spark, data_dir, "silver_history"), value_checks()
    )
    save_table(valid_rows, root / "clean")
    return save_table(invalid_rows, root / "failed").select(
        "txn_id", "card_id", "kafka_ts", "failed_checks"
    )
