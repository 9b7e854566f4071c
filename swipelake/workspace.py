"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from swipelake.folders import StagingFolder, Folder
from swipelake.session import (
    is_local,
    shuffle_parallelism,
    with_defaults,
    with_settings,
)
from swipelake.sizes import fits_one_task

log = logging.getLogger(__name__)

# Each row group is read by one task, so small row groups let all cores read a table written by only a few tasks.
SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}

# Upstream shuffle files are no longer needed once the result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_working_tables: ContextVar[list[StagingFolder]] = ContextVar("working_tables")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the library's scratch directory, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="swipelake-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root) / "swipelake"


def job_folder(spark: SparkSession, output_path: str | None) -> Folder:
    """Return the job's output directory: `output_path` if given, otherwise a unique path in shared storage."""
    folder = (
        Folder(spark, output_path)
        if output_path
        else shared_folder(spark) / f"job-{uuid.uuid4().hex}"
    )
    log.info("writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table in shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives downstream steps column
    pruning and accurate size statistics. The table is deleted when the Spark application ends or the
    enclosing `self_cleaning` function exits.
    """
    spark = rows.sparkSession
    staging_dir = StagingFolder(shared_folder(spark), prefix="step")
    with with_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**SMALL_ROW_GROUPS).parquet(staging_dir.path)
    staging_dir.remove_at_exit()
    _working_tables.get([]).append(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


@contextmanager
def working_tables() -> Iterator[list[StagingFolder]]:
    """Track the tables materialized within the context and delete them on exit."""
    tables: list[StagingFolder] = []
    token = _working_tables.set(tables)
    try:
        yield tables
    finally:
        _working_tables.reset(token)
        for table in tables:
            table.remove()


def self_cleaning[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_tables = _working_tables.get([])
        with working_tables() as tables:
            result_df = materialize(step(*args, **kwargs))
            outer_tables.append(tables.pop())
        return result_df

    return wrapper


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless the input is small enough that recomputing it is faster."""
    return rows if fits_one_task(rows) else materialize(rows)


def materialize_for_joins(rows: DataFrame, join_key: str) -> DataFrame:
    """Checkpoint `rows` to shared storage, partitioned and sorted by `join_key`.

    Spark retains the partitioning and sort order, so a stream-static join on that key shuffles only the micro-batch.
    """
    spark = rows.sparkSession
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder.path)
    # Disable AQE because adaptive plans don't report their output partitioning.
    with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return (
            rows.repartition(shuffle_parallelism(spark), join_key)
            .sortWithinPartitions(join_key)
            .checkpoint()
        )


@contextmanager
def staged(rows: DataFrame, parent: Folder) -> Iterator[DataFrame]:
    """Materialize `rows` in a hidden staging directory under `parent`, and delete it when the context exits."""
    staging_dir = StagingFolder(parent)
    try:
        rows.write.options(**SMALL_ROW_GROUPS).parquet(staging_dir.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()
