"""Persistent log of the gold stream's progress metrics for each delivery.

Spark's built-in progress reports count late rows only after partial aggregation, and are lost when the process exits.
These metrics are therefore computed from storage: the delivery, the gold layer and the state store.
"""

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.folders import Folder
from swipelake.functions.times import HOUR, to_micros, shift_time
from swipelake.operators.messages import PAYMENT_FORMAT, parse
from swipelake.operators.windows import CARD_MINUTE_WINDOWS
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import stream_table
from swipelake.sources.topics import read_records
from swipelake.streaming.deliveries import Arrival, Inbox
from swipelake.workspace import job_folder

_ENTRY_SCHEMA = """lot bigint, delivery bigint, gold_batch bigint, hour_start timestamp, input_rows bigint,
    dropped_rows bigint, watermark timestamp, written_windows bigint, open_windows bigint, duration_ms bigint"""

# Sentinel used as the previous entry when the log is empty.
_INITIAL_ENTRY = Row(lot=-1, delivery=0, gold_batch=-1, watermark=None)


class ProgressLog:
    """Appends an entry for each hourly delivery that a gold stream has consumed from an inbox."""

    def __init__(self, folder: Folder, inbox: Inbox, gold: Layer, checkpoint: Folder):
        self._entries = Layer(folder, StructType.fromDDL(_ENTRY_SCHEMA))
        self._inbox = inbox
        self._gold = gold
        self._checkpoint = checkpoint
        self._idle_since = time.monotonic()

    def update(self) -> None:
        """Log the latest delivery if it is not already logged. The stream must have caught up."""
        duration_seconds = time.monotonic() - self._idle_since
        if arrival := self._inbox.latest():
            last_entry = self._entries.read(self._entries.batch_ids()[-1:])
            previous = (
                last_entry.select(*_INITIAL_ENTRY.__fields__)
                .withColumn("watermark", F.unix_millis("watermark"))
                .first()
            )
            previous = previous or _INITIAL_ENTRY
            if (arrival.lot, arrival.number) > (previous.lot, previous.delivery):
                self._entries.append(
                    self._entry(arrival, previous, duration_seconds).to(
                        self._entries.schema
                    )
                )
        self._idle_since = time.monotonic()

    def read(self) -> DataFrame:
        return self._entries.read().drop("lot", "delivery", "gold_batch")

    def _entry(
        self, arrival: Arrival, previous: Row, duration_seconds: float
    ) -> DataFrame:
        new_batch_ids = [
            batch_id
            for batch_id in self._gold.batch_ids()
            if batch_id > previous.gold_batch
        ]
        literal_fields = {
            "lot": arrival.lot,
            "delivery": arrival.number,
            "gold_batch": max(new_batch_ids, default=previous.gold_batch),
            "written_windows": self._gold.read(new_batch_ids).count(),
            "open_windows": self._checkpoint.spark.read.format("statestore")
            .load(self._checkpoint.path)
            .count(),
            "duration_ms": int(1000 * duration_seconds),
        }
        is_accepted = F.col("accepted")
        previous_watermark = F.timestamp_millis(
            F.lit(previous.watermark).cast("bigint")
        )
        max_event_time = F.timestamp_millis(
            F.unix_millis(F.max(F.when(is_accepted, F.col("event_time"))))
        )
        return parse(read_records(arrival.folder), PAYMENT_FORMAT.narrowed()).agg(
            F.timestamp_micros(F.lit(arrival.number * to_micros(HOUR))).alias(
                "hour_start"
            ),
            F.count("*").alias("input_rows"),
            F.count_if(
                is_accepted & (CARD_MINUTE_WINDOWS.end() <= previous_watermark)
            ).alias("dropped_rows"),
            F.greatest(
                previous_watermark,
                shift_time(max_event_time, -CARD_MINUTE_WINDOWS.lateness),
            ).alias("watermark"),
            *(F.lit(value).alias(name) for name, value in literal_fields.items()),
        )


def stream_progress_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the gold stream hour by hour, logging input rows, late rows, watermark, and written and open windows.

    Each entry is persisted before the next hour is processed. A rerun without new input logs nothing.
    """
    root = job_folder(spark, output)
    inbox = Inbox(root)
    pipeline = build_catch_up_pipeline(root, inbox.topic, "gold")
    (query,) = pipeline.queries()
    progress_log = ProgressLog(
        root / "progress_log", inbox, pipeline.layers["gold"], query.checkpoint
    )
    inbox.after_each = progress_log.update
    inbox.replay_hourly(stream_table(spark, data_dir, "topic_records"), query)
    return progress_log.read()
