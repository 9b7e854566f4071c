"""DataFrame helpers for row keys, fold assignment and cumulative offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from swipelake.session import shuffle_parallelism
from swipelake.workspace import materialize


def row_key() -> Column:
    """Build a compact, non-null `row_key` shared only by documents that are identical in every column.

    Operators compute their results on these keys and join back to the full text once.
    """
    return F.concat_ws(":", "doc_id", F.xxhash64(F.struct("*").cast("string"))).alias(
        "row_key"
    )


def fetch_rows(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join `keys_df` to the deduplicated documents on `row_key`, adding each match as a `row` struct."""
    keyed_df = documents.select(row_key(), F.struct("*").alias("row"))
    return keys_df.join(keyed_df.dropDuplicates(["row_key"]), "row_key")


def assign_fold(num_folds: int) -> Column:
    """Assign each row a deterministic fold in [0, `num_folds`) by hashing `doc_id`. Null IDs go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def with_offsets(
    df: DataFrame, order_by: Sequence[Column | str], **sizes: Column | str
) -> DataFrame:
    """Add a column for each entry in `sizes` with its exclusive prefix sum, ordered by `order_by`.

    Rows are range-partitioned and sorted, one task per partition, and each partition is offset by the total of
    the preceding ones. `df` is evaluated twice, so it should be cheap to read. Ties are ordered arbitrarily.
    """

    def prefix_sum(size: Column | str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    # Materialize because range boundaries are sampled and would otherwise differ between the two reads below.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    # One row per shuffle partition regardless of table size, so it is safe to broadcast.
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(size).alias(name) for name, size in sizes.items())
    )
    base_offsets = F.struct(
        *(prefix_sum(name, Window.orderBy("_range")).alias(name) for name in sizes)
    )
    joined_df = partitioned_df.join(
        F.broadcast(totals_df.select("_range", base_offsets.alias("_base"))), "_range"
    )

    range_window = Window.partitionBy("_range").orderBy(*order_by)
    offsets = (
        (F.col("_base")[name] + prefix_sum(size, range_window)).alias(name)
        for name, size in sizes.items()
    )
    return joined_df.repartitionById(
        shuffle_parallelism(df.sparkSession), "_range"
    ).select(*df.columns, *offsets)
