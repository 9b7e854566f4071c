"""Exact, skew-resistant window operations over each key's ordered rows.

A window partitioned by card sorts all rows of the hottest card in a single task. These operators instead
range-partition each key into slices, using a small uniform sample of rows as boundaries. The number of
slices is proportional to the key's row count, however its rows cluster in time, and most keys are not
split. Windows run per slice and state is carried across boundaries, so the sample affects load
balancing but never the result.

Large inputs are scanned several times, so pass them through `materialize_if_large`. With no keys, all
rows form a single sequence.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipelake.functions.frequencies import frequency_count
from swipelake.operators.joins import null_safe_join, lookup_join
from swipelake.operators.skew import transform_with_skew_handling
from swipelake.session import rows_per_task, shuffle_parallelism
from swipelake.sizes import fits_one_task
from swipelake.workspace import materialize, materialize_if_large

_SLICES_PER_TASK = 12


def with_binary_search(
    df: DataFrame,
    name: str,
    sorted_array: str,
    predicate: Callable[[Column], Column],
    max_size: int,
) -> DataFrame:
    """Add column `name`: the number of leading `sorted_array` elements satisfying `predicate`, or 0 for a null array.

    The binary search supports up to `max_size` elements. It is unrolled into plain projections that
    Spark can compile, whereas the built-in array functions would copy and scan the array for each row.
    """
    df = df.withColumn(name, F.lit(0))
    index = F.col(name)
    for power in reversed(range(max_size.bit_length())):
        candidate = index + (1 << power)
        df = df.withColumn(
            name,
            F.when(predicate(F.get(sorted_array, candidate - 1)), candidate).otherwise(
                index
            ),
        )
    return df


def _assign_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `_key_hash` and `_slice`. For large inputs, also add `_cuts`: the key's sorted slice boundaries, or null.

    Boundaries are inclusive upper bounds. Keys with colliding hashes share boundaries, which is harmless.
    """
    spark = df.sparkSession
    df = df.withColumn("_key_hash", F.xxhash64(F.lit(0), *keys))
    if fits_one_task(df) or (row_count := df.count()) <= rows_per_task(spark):
        return df.withColumn("_slice", F.lit(0))

    target_samples = _SLICES_PER_TASK * shuffle_parallelism(spark)
    max_samples = target_samples + target_samples // 4
    sort_key = F.struct(*order_by)
    sample_key = F.xxhash64(*keys, *order_by) / 2.0**64 + 0.5
    # The limit keeps the number of boundaries proportional to the task count, regardless of input size.
    sampled = (
        df.filter(sample_key <= target_samples / row_count)
        .orderBy(sample_key, *keys, *order_by)
        .limit(max_samples)
    )
    boundaries = F.sort_array(F.collect_set(sort_key)).alias("_cuts")
    if keys:
        df = df.join(
            F.broadcast(materialize(sampled.groupBy("_key_hash").agg(boundaries))),
            "_key_hash",
            "left",
        )
    else:
        df = df.withColumn("_cuts", materialize(sampled.agg(boundaries)).scalar())
    return with_binary_search(
        df, "_slice", "_cuts", lambda boundary: boundary < sort_key, max_samples
    )


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    # Spark uses the first eight bytes of the first column as a sort prefix. Ids often share a prefix; hashes don't.
    return Window.partitionBy(
        F.xxhash64("_key_hash", "_slice"), "_slice", *keys
    ).orderBy(*order_by)


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous`: a struct of `order_by` and `columns` from the key's preceding row, or null.

    Rows must be unique on the combination of `keys` and `order_by`.
    """
    previous = (
        F.lag(F.struct(*order_by, *columns))
        .over(_slice_window(keys, order_by))
        .alias("previous")
    )
    sliced = _assign_slices(df, keys, order_by)
    if "_cuts" not in sliced.columns:
        return sliced.select(*df.columns, previous)

    # Temporarily replicate each boundary row into the next slice, so `lag` works for that slice's first row.
    is_boundary = F.get("_cuts", F.col("_slice")).eqNullSafe(F.struct(*order_by))
    slice_offsets = F.when(is_boundary, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    return (
        sliced.withColumn("_visitor", F.explode(slice_offsets))
        .withColumn("_slice", F.col("_slice") + F.col("_visitor"))
        .select(*df.columns, "_visitor", previous)
        .filter(F.col("_visitor") == 0)
        .drop("_visitor")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    totals: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Add running aggregates per key, given as mappings from output column name to input expression.

    Args:
        sums: cumulative sums up to and including the current row. Values must not be null.
        maxima: cumulative maxima over the same frame, ignoring nulls.
        totals: sums over all of the key's rows.

    Rows that tie on `order_by` are accumulated in arbitrary order.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    running_aggs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    values = {**sums, **maxima, **totals}
    sliced = _assign_slices(df, keys, order_by)

    running_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partials = sliced.select(
        *df.columns,
        "_slice",
        *(
            agg_fn(values[name]).over(running_window).alias(name)
            for name, agg_fn in running_aggs.items()
        ),
        *(F.sum(value).over(full_window).alias(name) for name, value in totals.items()),
    )
    if "_cuts" not in sliced.columns:
        return partials.drop("_slice")

    # One row per slice of each split key: at most two per boundary, so it is safe to broadcast.
    summaries = sliced.filter(F.col("_cuts").isNotNull()).groupBy(*keys, "_slice")
    summaries = summaries.agg(
        *(
            running_aggs.get(name, F.sum)(value).alias(name)
            for name, value in values.items()
        )
    )
    all_slices = Window.partitionBy(*keys)
    preceding_slices = all_slices.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = summaries.select(
        *keys,
        "_slice",
        F.struct(
            *(
                agg_fn(name).over(preceding_slices).alias(name)
                for name, agg_fn in running_aggs.items()
            ),
            *(F.sum(name).over(all_slices).alias(name) for name in totals),
        ).alias("_carried"),
    )
    return null_safe_join(
        partials, F.broadcast(carryover), [*keys, "_slice"], "left"
    ).select(
        *df.columns,
        *(
            (F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))).alias(name)
            for name in sums
        ),
        *(F.greatest(name, f"_carried.{name}").alias(name) for name in maxima),
        *(F.coalesce(f"_carried.{name}", name).alias(name) for name in totals),
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each distinct value per key with its `frequency`, running count `rows_up_to` and total `group_rows`."""
    frequencies = materialize_if_large(
        df.groupBy(*keys, value_column).agg(frequency_count())
    )
    return with_running_aggregates(
        frequencies,
        keys,
        [value_column],
        sums={"rows_up_to": "frequency"},
        totals={"group_rows": "frequency"},
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over the output of `cumulative_distribution`."""
    return F.min(
        F.when(
            F.col("rows_up_to") * 100 >= F.col("group_rows") * percent,
            F.col(value_column),
        )
    )


def with_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add each key's exact lower `median` of a non-null column, and its row count as `group_rows`."""
    ordered_window = Window.partitionBy(*keys).orderBy(value_column)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = percentile(value_column, 50)

    def with_window_median(subset: DataFrame) -> DataFrame:
        ranked = subset.withColumns(
            {
                "rows_up_to": F.row_number().over(ordered_window),
                "group_rows": F.count("*").over(full_window),
            }
        )
        return ranked.select(
            *df.columns, median.over(full_window).alias("median"), "group_rows"
        )

    def with_distributed_median(subset: DataFrame) -> DataFrame:
        groups = cumulative_distribution(subset, keys, value_column).groupBy(*keys)
        medians = groups.agg(
            median.alias("median"), F.sum("frequency").alias("group_rows")
        )
        return lookup_join(subset, materialize(medians), keys)

    return transform_with_skew_handling(
        df, keys, ordinary=with_window_median, hot=with_distributed_median
    )
