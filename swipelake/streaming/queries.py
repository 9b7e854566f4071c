"""Utilities to start, await and stop streaming queries as a group."""

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from swipelake.folders import Folder
from swipelake.session import is_local, shuffle_parallelism, with_defaults
from swipelake.sinks.layer import Layer

CHECKPOINT_DIR = "_chk"

# Whether checkpoints on a mounted filesystem use plain renames and skip Spark's own checksums, which is
# much faster there. Enabled by default only in local mode.
PLAIN_CHECKPOINTS = "spark.swipelake.plainCheckpoints"

_POLL_SECONDS = 0.02
_MIN_STATE_PARTITIONS = 32
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# On a cluster, state may exceed the heap, so use RocksDB with changelog checkpointing to upload only changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require an extra lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Sink(Protocol):
    """A micro-batch sink. Writes must be idempotent: retrying a batch ID must not create duplicates."""

    def write_batch(self, rows: DataFrame, batch_id: int) -> None: ...

    def has_batches(self) -> bool: ...


@dataclass(frozen=True)
class ForeachBatchSink:
    """A sink that passes each micro-batch to a callback and persists nothing itself."""

    handle: Callable[[DataFrame, int], None]

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.handle(rows, batch_id)

    def has_batches(self) -> bool:
        return False


@dataclass(frozen=True)
class Query:
    """A streaming query definition: the input stream, its sink and its checkpoint location.

    Attributes:
        per_batch: an optional stateless transform applied to each micro-batch just before it is written.
    """

    stream: DataFrame
    sink: Sink
    checkpoint: Folder
    mode: str = "append"
    per_batch: Callable[[DataFrame], DataFrame] | None = None

    def start(self, trigger: str | None = None) -> StreamingQuery:
        """Start the query with `trigger` as its processing-time interval, or with `availableNow` if unset."""
        if self.sink.has_batches() and not (self.checkpoint / "offsets").exists():
            raise FileExistsError(
                f"the output already has batches, but {self.checkpoint} is new and would number them from 0 again"
            )
        writer = self.stream.writeStream.outputMode(self.mode).option(
            "checkpointLocation", self.checkpoint.path
        )
        writer = (
            writer.trigger(processingTime=trigger)
            if trigger
            else writer.trigger(availableNow=True)
        )
        # A query copies the session configuration when it starts.
        with with_defaults(self.stream.sparkSession, _stream_defaults(self.checkpoint)):
            return (
                writer.queryName(self.checkpoint.path).foreachBatch(self._write).start()
            )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sink.write_batch(
            self.per_batch(batch_df) if self.per_batch else batch_df, batch_id
        )


class CommittedBatch(NamedTuple):
    """A committed batch ID and the watermark up to which the query has emitted windows."""

    batch_id: int
    watermark_millis: int


def last_committed(checkpoint: Folder) -> CommittedBatch | None:
    """Return the latest committed batch in a checkpoint, or None if no batch has been committed."""
    batch_id = max(
        (int(name) for name in (checkpoint / "commits").names() if name.isdecimal()),
        default=None,
    )
    if batch_id is None:
        return None
    _version, metadata, *_ = checkpoint.spark.read.text(
        (checkpoint / f"offsets/{batch_id}").path
    ).collect()
    return CommittedBatch(batch_id, json.loads(metadata.value)["batchWatermarkMs"])


def _stream_defaults(checkpoint: Folder) -> dict[str, str]:
    defaults = {
        "spark.sql.shuffle.partitions": str(_state_partitions(checkpoint.spark)),
        # Merge session windows within each partition first, so rows for a hot card key are not shuffled individually.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    if not is_local(checkpoint.spark):
        defaults |= ROCKSDB_STATE_CONF
    use_plain_checkpoints = (
        checkpoint.spark.conf.get(
            PLAIN_CHECKPOINTS, str(is_local(checkpoint.spark))
        ).lower()
        == "true"
    )
    if use_plain_checkpoints and checkpoint.mounted_path():
        # Hadoop's default rename spawns several processes per file on a mounted filesystem.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
        # Hadoop already writes a checksum alongside each file on these filesystems.
        defaults["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
    return defaults


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: one per core, with headroom to scale a cluster since the checkpoint fixes it."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        cores,
        (
            shuffle_parallelism(spark)
            if uses_dynamic_allocation
            else _MIN_STATE_PARTITIONS
        ),
    )


@contextmanager
def running(
    queries: Sequence[Query], trigger: str | None = None
) -> Iterator[list[StreamingQuery]]:
    """Start the queries and stop them all when the context exits."""
    with ExitStack() as stack:
        started_queries = []
        for query in queries:
            started_queries.append(query.start(trigger))
            stack.callback(started_queries[-1].stop)
        yield started_queries


def run(
    *queries: Query, trigger: str | None = None, stop_when_idle: bool = False
) -> None:
    """Run the queries concurrently until all available data is processed or, with a `trigger`, until one is stopped.

    With `stop_when_idle`, also stop once every query's latest trigger has found no new data. If a query fails,
    the others are stopped and its exception is raised.
    """
    with running(queries, trigger) as started_queries:
        while True:
            terminated_queries = [
                query for query in started_queries if not query.isActive
            ]
            for query in terminated_queries:
                query.awaitTermination()
            if len(terminated_queries) == len(started_queries) or (
                terminated_queries and trigger
            ):
                return
            if stop_when_idle and all(map(_is_idle, started_queries)):
                return
            time.sleep(1 if trigger and not stop_when_idle else _POLL_SECONDS)


def _is_idle(query: StreamingQuery) -> bool:
    status = query.status
    return status["message"].startswith("Waiting") and not (
        status["isDataAvailable"] or status["isTriggerActive"]
    )


def run_into_layer(stream_df: DataFrame, root: Folder, layer_name: str) -> DataFrame:
    """Write all available stream data to `layer_name` under `root`, then return the layer's contents."""
    layer = Layer(root / layer_name, stream_df.schema)
    run(Query(stream_df, layer, root / CHECKPOINT_DIR / layer_name))
    return layer.read()


def deduplicate_stream(
    stream_df: DataFrame,
    deduplicate_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    root: Folder,
    layer_name: str,
) -> tuple[Query, DataFrame]:
    """Return a query that deduplicates each batch into `layer_name`, and that layer's stream deduplicated by `keys`.

    `dropDuplicates` alone would shuffle all duplicates of a key to the same task and keep an arbitrary row.
    """
    layer = Layer(root / layer_name, deduplicate_batch(stream_df).schema)
    return Query(
        stream_df,
        layer,
        root / CHECKPOINT_DIR / layer_name,
        per_batch=deduplicate_batch,
    ), layer.stream().dropDuplicates(keys)
