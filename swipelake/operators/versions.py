"""Deduplication of retries, corrections and records that were written more than once.

These operators use aggregations, so each task partially aggregates its rows before the shuffle. Even
a heavily skewed id shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from swipelake.sizes import fits_broadcast, fits_one_task
from swipelake.workspace import materialize

# The payment version with the latest Kafka timestamp takes precedence; ties go to the greater JSON string.
PAYMENT_PRECEDENCE = ("kafka_ts", "json_str")

# Number of low-order bits dropped to group Kafka offsets into contiguous buckets.
_OFFSET_BUCKET_BITS = 14


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, breaking ties on the remaining columns."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    bucket: Column | None = None,
) -> DataFrame:
    """Compute `deduplicate(df)` without shuffling rows whose key is unique. Intended for materialized tables.

    Nearly all keys are unique and rows include the full payload, so a first pass shuffles only a hash
    per row to find duplicate keys. If there are too many to broadcast, this falls back to a full
    shuffle. Hash collisions are resolved by `deduplicate`.

    Args:
        bucket: an optional numeric expression, derived from the keys, by which duplicates cluster. If there
            are too many duplicate keys to broadcast, their buckets are broadcast instead.
    """
    if fits_one_task(df):
        return deduplicate(df)
    join_key = F.xxhash64(*keys)
    group_columns = [join_key.alias("_listed")] + (
        [] if bucket is None else [bucket.alias("_region")]
    )
    duplicate_keys = materialize(
        df.groupBy(*group_columns).count().filter(F.col("count") > 1).drop("count")
    )
    if bucket is not None and not fits_broadcast(duplicate_keys):
        join_key, duplicate_keys = bucket, materialize(
            duplicate_keys.select(F.col("_region").alias("_listed")).distinct()
        )
    if not fits_broadcast(duplicate_keys):
        return deduplicate(df)
    condition = join_key == F.col("_listed")
    unique, candidates = (
        df.join(F.broadcast(duplicate_keys), condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate(candidates))


def get_current_payments(silver: DataFrame, *columns: str) -> DataFrame:
    """Return `txn_id` and the given columns from the latest version of each payment."""
    versions = silver.select(*dict.fromkeys(("txn_id", *PAYMENT_PRECEDENCE, *columns)))
    current = deduplicate_by_key(
        versions,
        ["txn_id"],
        lambda df: get_max_row_per_key(df, ["txn_id"], PAYMENT_PRECEDENCE),
    )
    return current.select("txn_id", *columns)


def deduplicate_records(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze rows by Kafka position. Identical messages at different offsets are all kept."""
    # Duplicates come from replayed batches, so even billions of them fall into few offset buckets.
    offset_bucket = F.xxhash64(
        *PARTITION_COLUMNS, F.shiftright("offset", _OFFSET_BUCKET_BITS)
    )
    return deduplicate_by_key(
        bronze,
        POSITION_COLUMNS,
        lambda df: df.dropDuplicates(list(POSITION_COLUMNS)),
        offset_bucket,
    )
