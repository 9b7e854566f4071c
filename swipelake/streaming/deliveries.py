"""Replay stored records to streaming queries in controlled batches.

Spark's file source reads either all available files or a fixed number per trigger. To replay a topic
hourly or with a record limit, records are instead grouped into deliveries. A delivery can contain any
number of files and is fully processed before the next one is published.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swipelake.folders import StagingFolder, Folder
from swipelake.functions.times import HOUR, period_index
from swipelake.operators.joins import lookup_join
from swipelake.operators.ordered import with_running_aggregates
from swipelake.schemas import PARTITION_COLUMNS, RECORD
from swipelake.sources.files import stream_files
from swipelake.streaming.queries import ForeachBatchSink, Query, run, running
from swipelake.workspace import SMALL_ROW_GROUPS, materialize_if_large

DELIVERY = "delivery"

# Approximate number of offset blocks per delivery when a record limit is set.
_BLOCKS_PER_DELIVERY = 1024

# The file source lists its entire directory for every micro-batch, so clear the inbox after this many deliveries.
_DELIVERIES_PER_START = 24


class Arrival(NamedTuple):
    """A published delivery. Deliveries are published in order of `lot` (the source batch ID), then `number`."""

    lot: int
    number: int
    folder: Folder


class Inbox:
    """A landing directory that queries read as a topic, with deliveries published to it one at a time.

    Attributes:
        after_each: a callback invoked whenever the consumers catch up. Any records it adds to `topic` are
            processed before the next delivery. It runs again after an interruption, so it must be idempotent.
    """

    def __init__(self, parent: Folder):
        self.after_each: Callable[[], None] | None = None
        self._folder = parent / "inbox"
        self._delivered: list[Folder] = []
        self.topic = self._folder / "delivered"
        self.topic.create()

    def stream(self) -> DataFrame:
        return stream_files(self.topic, RECORD)

    def split(self, records: DataFrame, source_batch_id: int = 0) -> dict[int, Folder]:
        """Stage records partitioned by `delivery` and return the pending directories in ascending order.

        Each source batch is written only once. A retry returns the deliveries that are still pending.
        """
        pending_dir = self._folder / f"lot={source_batch_id}"
        if pending_dir.exists():
            return {
                number: pending_dir / f"{DELIVERY}={number}"
                for number in pending_dir.numbers(DELIVERY)
            }
        with self._folder.drafting() as staging_dir:
            writer = records.select(*RECORD.names, DELIVERY).write.options(
                **SMALL_ROW_GROUPS
            )
            writer.partitionBy(DELIVERY).parquet(staging_dir.path)
            staging_dir.move_to(pending_dir)
        return {
            number: staging_dir.part(DELIVERY, number)
            for number in staging_dir.numbers(DELIVERY)
        }

    def deliver(self, delivery: Folder) -> None:
        """Publish a pending delivery atomically by moving it into the topic directory."""
        lot_dir_name, delivery_dir_name = delivery.path.split("/")[-2:]
        delivery.move_to(
            self.topic / f"{lot_dir_name}-{delivery_dir_name}".replace("=", "")
        )
        self._delivered.append(delivery)

    def latest(self) -> Arrival | None:
        """Return the latest published delivery still in the inbox, or None if there is none."""
        matches = filter(
            None,
            (
                re.fullmatch(r"lot(\d+)-delivery(-?\d+)", name)
                for name in self.topic.names()
            ),
        )
        return max(
            (
                Arrival(int(match[1]), int(match[2]), self.topic / match[0])
                for match in matches
            ),
            default=None,
        )

    def feed(
        self, pending_deliveries: Iterable[Folder], consumers: Sequence[Query]
    ) -> None:
        """Run the consumers over pending deliveries, fully processing each before publishing the next."""
        for deliveries in list(batched(pending_deliveries, _DELIVERIES_PER_START)) or [
            ()
        ]:
            with running(consumers, trigger="0 seconds") as started_queries:
                # An interrupted run may have left a delivery partially processed.
                self._settle(started_queries)
                for delivery in deliveries:
                    self.deliver(delivery)
                    self._settle(started_queries)
            self.clear()

    def clear(self) -> None:
        """Delete the published deliveries staged by this run. Call only after their consumers have stopped."""
        while self._delivered:
            delivery = self._delivered.pop()
            if isinstance(delivery, StagingFolder):
                delivery.remove()

    def feeder(
        self,
        records: DataFrame,
        assign_delivery: Callable[[DataFrame], DataFrame],
        consumers: Sequence[Query],
    ) -> Query:
        """Build a query that splits each micro-batch of `records` into deliveries and runs `consumers` over them."""

        def dispatch_batch(batch_df: DataFrame, source_batch_id: int) -> None:
            self.feed(
                self.split(assign_delivery(batch_df), source_batch_id).values(),
                consumers,
            )

        return Query(
            records, ForeachBatchSink(dispatch_batch), self._folder / "progress"
        )

    def replay_hourly(self, records: DataFrame, *consumers: Query) -> None:
        """Replay a stream's available records to the consumers, one UTC hour of arrival time per delivery."""
        run(self.feeder(records, with_hourly_delivery, consumers))

    def _settle(self, consumers: Sequence[StreamingQuery]) -> None:
        _process_all_available(consumers)
        if self.after_each:
            self.after_each()
            _process_all_available(consumers)


def _process_all_available(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


def with_hourly_delivery(records: DataFrame) -> DataFrame:
    """Add a `delivery` column that buckets records by the UTC hour of their timestamp."""
    return records.withColumn(DELIVERY, period_index("timestamp", HOUR))


def with_capped_delivery(records: DataFrame, cap: int) -> DataFrame:
    """Add a `delivery` column with at most `cap` records per delivery, preserving offset order per partition.

    As with `maxOffsetsPerTrigger`, partitions advance in proportion to their backlog. Otherwise the first
    partition would advance the watermark past windows that still have records in other partitions.

    Only offset blocks are sorted, which avoids ranking individual records. Offsets are unique within a
    partition, so a block of `block_size` offsets contains at most that many records.
    """
    block_size = max(cap // _BLOCKS_PER_DELIVERY, 1)
    block_keys = [*PARTITION_COLUMNS, "_block"]
    records = records.withColumn(
        "_block", F.col("offset") - F.pmod("offset", F.lit(block_size))
    )
    blocks_df = materialize_if_large(records.groupBy(*block_keys).count())
    blocks_df = with_running_aggregates(
        blocks_df,
        PARTITION_COLUMNS,
        ["_block"],
        sums={"done": "count"},
        totals={"backlog": "count"},
    )
    progress = (F.col("done") / F.col("backlog")).alias("progress")
    blocks_df = materialize_if_large(blocks_df.select(*block_keys, "count", progress))
    cumulative_df = with_running_aggregates(
        blocks_df, [], ["progress", *block_keys], sums={"queued": "count"}
    )
    # Each block is assigned to the delivery it starts in, so leave headroom for the last block to fit under the cap.
    delivery_number = F.call_function(
        "div", F.col("queued") - F.col("count"), F.lit(cap - block_size + 1)
    )
    assignments_df = materialize_if_large(
        cumulative_df.select(*block_keys, delivery_number.alias(DELIVERY))
    )
    return lookup_join(records, assignments_df, block_keys).drop("_block")
