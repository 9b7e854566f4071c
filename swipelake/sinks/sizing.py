"""Output file sizing: a single file for small batches, and parallel writes for large ones."""

import math
import time
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from swipelake.operators.joins import lookup_join
from swipelake.session import shuffle_parallelism
from swipelake.sizes import fits_one_task, stored_bytes
from swipelake.workspace import materialize

FILE_BYTES = 128 << 20

# To reduce latency, a batch that fills only a few files is still split across up to this many write tasks.
_WRITERS = 8

# Write tasks that also read and parse the batch do several times more work, so allow higher
# parallelism as long as each task gets enough bytes to justify its overhead.
_PARSING_WRITERS = 64
_MIN_PARSING_BYTES = 16 << 20

# A large rewrite uses about one task per file, capped at this multiple of the shuffle partition count.
_MAX_WAVES = 16

# Observed metrics arrive in a listener event, which a busy application may drop, so the wait needs a timeout.
_REPORT_SECONDS = 10
_POLL_SECONDS = 0.01


class BatchSize(NamedTuple):
    """The row count and estimated uncompressed size of a batch.

    Attributes:
        sparse: whether the batch is a small subset of a large source that must be scanned in full.
    """

    rows: int
    bytes: int
    sparse: bool = False

    def within(self, source: DataFrame) -> Self:
        """Return a copy with `sparse` recomputed for a batch filtered from the stored `source`."""
        return self._replace(
            sparse=not fits_one_task(source)
            and (stored_bytes(source) or 0) > 2 * self.bytes
        )

    def gathered(self, rows: DataFrame, num_writers: int) -> DataFrame:
        """Coalesce or repartition the batch into about `num_writers` partitions.

        Coalescing also reduces the parallelism of the upstream scan. A sparse batch has too few writers
        for that scan, so it is shuffled instead.
        """
        return (
            rows.repartition(num_writers)
            if self.sparse
            else _coalesce_evenly(rows, num_writers)
        )

    def files(self, file_bytes: int) -> int:
        return file_count(self.bytes, file_bytes)

    def rows_per_file(self, file_bytes: int) -> int:
        """Return the number of average-sized rows that fit in one file."""
        return max(self.rows * file_bytes // max(self.bytes, 1), 1)


def _coalesce_evenly(rows: DataFrame, num_writers: int) -> DataFrame:
    """Coalesce to fewer than `2 * num_writers` partitions, each with at most one writer's share of the input.

    Coalescing eleven partitions into ten would save one file but create a straggler that reads twice the data.
    """
    if num_writers > 1:
        num_partitions = rows.rdd.getNumPartitions()
        if num_partitions > num_writers:
            num_writers = math.ceil(num_partitions / (num_partitions // num_writers))
    return rows.coalesce(num_writers)


def file_count(batch_bytes: int, file_bytes: int, num_writers: int = _WRITERS) -> int:
    """Return the output file count, allowing files as small as `file_bytes / 8` to use up to `num_writers` tasks."""
    full_files = batch_bytes / file_bytes
    return max(math.ceil(full_files), min(int(8 * full_files), num_writers), 1)


def parsing_file_count(batch_bytes: int, file_bytes: int) -> int:
    """Like `file_count`, for write tasks that also read and parse the batch."""
    return file_count(
        batch_bytes,
        file_bytes,
        min(batch_bytes // _MIN_PARSING_BYTES, _PARSING_WRITERS),
    )


def batch_size_agg(bytes_per_row: Column, condition: Column | None = None) -> Column:
    """Build an aggregate of the `BatchSize` fields over rows matching `condition`, or all rows by default."""
    condition = F.lit(True) if condition is None else condition
    return F.struct(
        F.count_if(condition),
        F.coalesce(F.sum(F.when(condition, bytes_per_row)), F.lit(0)),
    )


def measure_batch(
    rows: DataFrame, bytes_per_row: Column, observation: Observation | None = None
) -> BatchSize:
    """Measure the size of a stored batch; see `measure_batch_parts`."""
    return measure_batch_parts(rows, [batch_size_agg(bytes_per_row)], observation)[0]


def measure_batch_parts(
    rows: DataFrame, size_aggs: Sequence[Column], observation: Observation | None = None
) -> list[BatchSize]:
    """Evaluate `batch_size_agg` expressions on stored rows, skipping the scan if `observation` captured them on write."""
    metrics = (
        observation.get.values()
        if observation and _has_observed_metrics(observation)
        else rows.agg(*size_aggs).first()
    )
    return [BatchSize(*metric) for metric in metrics]


def _has_observed_metrics(observation: Observation) -> bool:
    future = observation._jo.future()
    deadline = time.monotonic() + _REPORT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
    return future.isCompleted() and observation._jo.getRow().size() > 0


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    size = F.lit(8 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
    return size


def physical_row_id() -> Column:
    """Hash each row's file path and row index, which distinguishes even duplicate rows. Requires a Parquet source."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def repartition_for_write(
    rows: DataFrame,
    partition_col: str,
    sizes_df: DataFrame,
    scatter: Column,
    file_bytes: int,
) -> DataFrame:
    """Repartition `rows` so that a write partitioned by `partition_col` gives each value as many files as it needs.

    Args:
        sizes_df: the expected `bytes` for each partition value.
        scatter: an integer salt that varies within a partition value and is deterministic across task retries.
    """
    num_files = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1))
    # Assign files to tasks round-robin. The global window sorts only one row per value, regardless of data size.
    cumulative_files = F.sum(num_files).over(Window.orderBy(partition_col))
    plan_df = materialize(
        sizes_df.select(
            partition_col,
            "bytes",
            num_files.alias("_files"),
            cumulative_files.alias("_dealt"),
        )
    )
    total_bytes, max_files = (
        value or 0 for value in plan_df.agg(F.sum("bytes"), F.max("_files")).first()
    )
    parallelism = shuffle_parallelism(rows.sparkSession)
    # Use at least `max_files` tasks, or two files of the same value would map to one task and be merged.
    num_tasks = max(
        parallelism,
        min(int(total_bytes // file_bytes), _MAX_WAVES * parallelism),
        max_files,
    )
    partition_id = F.pmod(
        F.col("_dealt") - F.pmod("_scatter", "_files"), F.lit(num_tasks)
    )
    salted_df = lookup_join(
        rows.withColumn("_scatter", scatter), plan_df.drop("bytes"), [partition_col]
    )
    return salted_df.repartitionById(num_tasks, partition_id.cast("int")).select(
        *rows.columns
    )
