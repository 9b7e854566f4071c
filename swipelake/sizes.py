"""DataFrame size estimates from Spark's plan statistics, without scanning the data.

For a stored table or a file stream micro-batch, this is the total file size. For anything else,
it is a conservative overestimate.
"""

from pyspark.sql import DataFrame

from swipelake.session import rows_per_task

# Approximate size in Parquet of one payment, including its raw message.
_ESTIMATED_ROW_BYTES = 100

# Spark assumes a size in exabytes for sources without statistics, such as Kafka.
_UNKNOWN_BYTES = 1 << 56


def stored_bytes(df: DataFrame) -> int | None:
    """Return the compressed size of `df` in bytes, or None if it is unknown."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_BYTES else None


def count_input_files(df: DataFrame) -> int:
    """Count the input files of `df` without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def max_partition_bytes(df: DataFrame) -> int:
    """How much of `table` one task may scan: `spark.sql.files.maxPartitionBytes`."""
    return df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `table` is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _is_within_size_limit(
        df, df._jdf.queryExecution().analyzed().conf().autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` fits in one task, so that an extra optimization pass would cost more than it saves."""
    return _is_within_size_limit(
        df, rows_per_task(df.sparkSession) * _ESTIMATED_ROW_BYTES
    )


def _is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    size = stored_bytes(df)
    return size is not None and size <= max_bytes
