"""Publish payments to a topic as gzip-compressed JSON messages keyed by card."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.folders import Folder
from swipelake.operators.messages import to_messages
from swipelake.schemas import RECORD
from swipelake.sinks.numbered import NumberedFolders
from swipelake.sources.topics import (
    BROKER_FORMAT,
    DEFAULT_SERVERS,
    DEFAULT_TOPIC,
    read_broker,
    read_records,
)

PARTITIONS = 3

# Producer settings: enable compression, and linger briefly to batch small messages into one request.
_PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.linger.ms": "75",
    "kafka.batch.size": "65536",
}


@dataclass(frozen=True)
class Publisher:
    """Publishes payments to a topic, partitioned by key. Resending a DataFrame produces duplicate messages.

    Attributes:
        folder: path of a file-backed topic of Parquet records. If unset, messages go to `topic` on `servers`.
        partitions: partition count of a file-backed topic. A Kafka topic uses its own partition count.
        options: additional Kafka sink options, such as `kafka.security.protocol`.
    """

    folder: str | None = None
    servers: str = DEFAULT_SERVERS
    topic: str = DEFAULT_TOPIC
    partitions: int = PARTITIONS
    key: str = "card_id"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.partitions < 1:
            raise ValueError("a topic needs at least one partition")

    @classmethod
    def to_broker_or_folder(
        cls, servers: str | None, folder: Folder, **settings
    ) -> Publisher:
        """Create a publisher for the broker at `servers`, falling back to `folder` if none is given."""
        return (
            cls(servers=servers, **settings)
            if servers
            else cls(folder.path, **settings)
        )

    def broker_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    def send(self, payments: DataFrame, segment_id: int | None = None) -> None:
        """Publish all `payments`. A file-backed topic stores them as segment `segment_id`, by default the next one."""
        messages = to_messages(payments, self.key)
        if self.folder:
            self._append(messages, self.segments(payments.sparkSession), segment_id)
        else:
            messages.write.save(
                format=BROKER_FORMAT, mode="append", **self.broker_options()
            )

    def read_back(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return (
            read_records(Folder(spark, self.folder))
            if self.folder
            else read_broker(spark, self.servers, self.topic)
        )

    def sink(self, spark: SparkSession) -> TopicSink:
        """Create a sink that publishes each micro-batch of a payment stream."""
        return TopicSink(self, self.segments(spark) if self.folder else None)

    def segments(self, spark: SparkSession) -> NumberedFolders:
        return NumberedFolders(Folder(spark, self.folder), "segment")

    def _append(
        self, messages: DataFrame, segments: NumberedFolders, segment_id: int | None
    ) -> None:
        """Atomically append the messages to the file-backed topic, without a shuffle.

        Offsets are unique and greater than all existing ones, but have gaps because each task numbers its own rows.
        """
        metadata_cols = {
            "topic": F.lit(self.topic),
            "partition": F.pmod(
                F.hash(F.coalesce("key", "value")), F.lit(self.partitions)
            ),
            "offset": F.monotonically_increasing_id() + _next_offset(segments),
            "timestamp": F.current_timestamp(),
        }
        write_fn = (
            messages.withColumns(metadata_cols)
            .select(*RECORD.names)
            .write.option("compression", "gzip")
            .parquet
        )
        if segment_id is None:
            segments.write_next(write_fn)
        else:
            segments.write(segment_id, write_fn)


@dataclass(frozen=True)
class TopicSink:
    """Publishes a stream. Batch retries are idempotent for a file-backed topic, but produce duplicates in Kafka."""

    publisher: Publisher
    segments: NumberedFolders | None

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        # Never overwrite a segment, since consumers may already have read it.
        if not (self.segments and self.segments[batch_id].exists()):
            self.publisher.send(rows, batch_id)

    def has_batches(self) -> bool:
        return bool(self.segments and self.segments.numbers())


def _next_offset(segments: NumberedFolders) -> int:
    """Return the maximum offset plus one. Only the latest segment is scanned unless it is empty."""
    if not segments.folder.exists():
        return 0
    latest_dirs = [segments[segment_id] for segment_id in segments.numbers()[-1:]]
    for folder in (*latest_dirs, segments.folder):
        max_offset = read_records(folder).agg(F.max("offset")).first()[0]
        if max_offset is not None:
            return max_offset + 1
    return 0
