"""Subscriptions to a topic backed by a Kafka broker or a directory of Parquet records."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from swipelake.folders import Folder
from swipelake.schemas import PARTITION_COLUMNS, RECORD, extend_schema
from swipelake.sources.files import read_files, stream_files

log = logging.getLogger(__name__)

BROKER_FORMAT = "kafka"
DEFAULT_SERVERS = "kafka:9092"
DEFAULT_TOPIC = "transactions"
EARLIEST, LATEST = "earliest", "latest"

# Sentinel values for a partition's earliest and latest offsets in the Kafka source's startingOffsets JSON.
_EARLIEST_OFFSET, _LATEST_OFFSET = -2, -1

# Split high-volume Kafka partitions across tasks that each read at most this many records.
_RECORDS_PER_TASK = 500_000

_START_OFFSETS_SCHEMA = extend_schema(
    StructType([RECORD[name] for name in PARTITION_COLUMNS]), start_offset=LongType()
)


class DataLossError(RuntimeError):
    """Raised when requested records have expired from the topic and `fail_on_data_loss` is set."""


@dataclass(frozen=True)
class Subscription:
    """Source configuration for reading a topic.

    Attributes:
        folder: a directory of Parquet records. If unset, `topic` is read from `servers`.
        start: "earliest", "latest", or offsets as JSON, such as {"transactions": {"0": 23}}.
            Applies only to the first run; later runs resume from the checkpoint.
        fail_on_data_loss: whether to fail instead of continuing when requested records have expired.
        max_records_per_batch: the record limit per micro-batch across all partitions, or None for no limit.
        options: additional Kafka source options, such as `kafka.security.protocol` or `minPartitions`.
    """

    folder: str | None = None
    servers: str = DEFAULT_SERVERS
    topic: str = DEFAULT_TOPIC
    start: str = LATEST
    fail_on_data_loss: bool = False
    max_records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if self.start not in (EARLIEST, LATEST) and not _is_offset_json(self.start):
            raise ValueError(
                f"start must be earliest, latest or offsets as JSON, not {self.start!r}"
            )
        if self.max_records_per_batch is not None and self.max_records_per_batch < 1:
            raise ValueError("max_records_per_batch must be at least 1")


def _is_offset_json(text: str) -> bool:
    try:
        partition_offsets = [
            entry
            for topic_offsets in json.loads(text).values()
            for entry in topic_offsets.items()
        ]
    except (ValueError, AttributeError):
        return False
    return all(
        partition.isdecimal() and isinstance(offset, int)
        for partition, offset in partition_offsets
    )


def offsets_as_json(offsets_df: DataFrame) -> str:
    """Serialize (topic, partition, start_offset) rows, one per partition, as JSON for `Subscription.start`."""
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for topic, partition, offset in offsets_df.select(
        *_START_OFFSETS_SCHEMA.names
    ).collect():
        offsets_by_topic.setdefault(topic, {})[partition] = offset
    return json.dumps(offsets_by_topic)


def subscribe(
    spark: SparkSession, subscription: Subscription, checkpoints: Folder
) -> DataFrame:
    """Return the subscription's records as a streaming DataFrame.

    The Kafka source enforces the batch size limit. For a directory source, the pipeline enforces it with an `Inbox`.
    """
    if subscription.folder:
        return _subscribe_to_folder(
            Folder(spark, subscription.folder), subscription, checkpoints
        )
    return spark.readStream.load(
        format=BROKER_FORMAT, **broker_options(subscription)
    ).select(*RECORD.names)


def broker_options(subscription: Subscription) -> dict[str, str]:
    """Convert a subscription to options for Spark's Kafka source."""
    options = {
        "kafka.bootstrap.servers": subscription.servers,
        "subscribe": subscription.topic,
        "startingOffsets": subscription.start,
        "failOnDataLoss": str(subscription.fail_on_data_loss).lower(),
        "maxRecordsPerPartition": str(_RECORDS_PER_TASK),
    }
    if subscription.max_records_per_batch:
        options["maxOffsetsPerTrigger"] = str(subscription.max_records_per_batch)
    return options | dict(subscription.options)


def read_broker(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Batch-read all records currently in a Kafka topic."""
    options = broker_options(Subscription(servers=servers, topic=topic, start=EARLIEST))
    return spark.read.load(format=BROKER_FORMAT, **options).select(*RECORD.names)


def read_records(topic: Folder) -> DataFrame:
    """Batch-read all records currently in a topic directory."""
    return read_files(
        topic.spark,
        [topic.path] if topic.exists() else [],
        RECORD,
        recursiveFileLookup="true",
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Return the `least_offset` and `greatest_offset` per topic partition, from raw records or bronze rows."""
    return records.groupBy(*PARTITION_COLUMNS).agg(
        F.min("offset").alias("least_offset"), F.max("offset").alias("greatest_offset")
    )


def _subscribe_to_folder(
    topic: Folder, subscription: Subscription, checkpoints: Folder
) -> DataFrame:
    start_offsets_dir = checkpoints / "start_offsets"
    if not start_offsets_dir.exists():
        with checkpoints.drafting() as staging_dir:
            if subscription.start == EARLIEST:
                staging_dir.create()
            else:
                _resolve_start_offsets(topic, subscription).write.parquet(
                    staging_dir.path
                )
            staging_dir.move_to(start_offsets_dir)

    records = stream_files(
        topic, RECORD, ignoreMissingFiles=str(not subscription.fail_on_data_loss)
    )
    if not start_offsets_dir.size():
        return records
    # Safe to broadcast: there is one row per topic partition, regardless of record count.
    start_offsets_df = F.broadcast(
        read_files(topic.spark, [start_offsets_dir.path], _START_OFFSETS_SCHEMA)
    )
    same_partition = [
        records[name] == start_offsets_df[name] for name in PARTITION_COLUMNS
    ]
    return records.join(
        start_offsets_df,
        [*same_partition, F.col("offset") < F.col("start_offset")],
        "left_anti",
    )


def _resolve_start_offsets(topic: Folder, subscription: Subscription) -> DataFrame:
    """Return the start offset per partition. Partitions missing from the result are read from the beginning."""
    ranges_df = offset_ranges(read_records(topic))
    end_offset = F.col("greatest_offset") + 1
    if subscription.start == LATEST:
        return ranges_df.select(*PARTITION_COLUMNS, end_offset.alias("start_offset"))

    requested_offsets = F.from_json(
        F.lit(subscription.start), "map<string, map<string, bigint>>"
    )
    offset = requested_offsets[F.col("topic")][F.col("partition").cast("string")]
    expired_df = ranges_df.filter(offset.between(0, F.col("least_offset") - 1))
    expired_count = expired_df.agg(F.sum(F.col("least_offset") - offset)).first()[0]
    if expired_count:
        message = f"{expired_count} of the requested offsets have expired from {topic}"
        if subscription.fail_on_data_loss:
            raise DataLossError(message)
        log.warning(message)

    topic_offsets_df = topic.spark.range(1).select(
        F.explode(requested_offsets).alias("topic", "offsets")
    )
    start_offsets_df = topic_offsets_df.select(
        "topic", F.explode("offsets").alias("partition", "start_offset")
    )
    start_offset = F.col("start_offset")
    return (
        start_offsets_df.withColumn("partition", F.col("partition").cast("int"))
        .filter(start_offset != _EARLIEST_OFFSET)
        .join(ranges_df, list(PARTITION_COLUMNS), "left")
        .select(
            *PARTITION_COLUMNS,
            F.when(start_offset == _LATEST_OFFSET, end_offset)
            .otherwise(start_offset)
            .alias("start_offset"),
        )
    )
