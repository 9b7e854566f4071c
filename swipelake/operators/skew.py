"""Skew handling: process hot keys separately, so all other keys can use a plain window or aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.operators.joins import PARTS_PER_TASK, null_safe_join
from swipelake.session import rows_per_task, shuffle_parallelism
from swipelake.sizes import fits_one_task
from swipelake.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]


def split_off_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows whose key fits in one task and rows with hot keys (None if there are no hot keys).

    The input is scanned several times, so materialize it first.
    """
    spark = df.sparkSession
    row_count = df.count()
    max_rows_per_key = max(
        rows_per_task(spark), row_count // (PARTS_PER_TASK * shuffle_parallelism(spark))
    )
    if row_count <= max_rows_per_key:
        return df, None
    # The task count bounds how many keys can exceed the threshold, so they are safe to broadcast.
    hot_keys = materialize(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows_per_key)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return df, None
    return null_safe_join(df, F.broadcast(hot_keys), keys, "left_anti"), null_safe_join(
        df, F.broadcast(hot_keys), keys, "left_semi"
    )


def transform_with_skew_handling(
    df: DataFrame, keys: Sequence[str], *, ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply `ordinary` to keys that fit in one task, and its slower, distributed equivalent `hot` to the rest."""
    if fits_one_task(df):
        return ordinary(df)
    ordinary_rows, hot_rows = split_off_hot_keys(materialize(df), keys)
    return (
        ordinary(ordinary_rows)
        if hot_rows is None
        else ordinary(ordinary_rows).unionByName(hot(hot_rows))
    )
