"""Jobs that merge new rows into existing tables. All merges are idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from swipelake.functions.times import shift_time
from swipelake.operators.joins import null_safe_join
from swipelake.operators.messages import (
    parse,
    parse_timestamped_payments,
    to_bronze,
    to_silver,
)
from swipelake.operators.versions import PAYMENT_PRECEDENCE, deduplicate_records
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    Windows,
    mergeable_measures,
    merged_measures,
    aggregate_by_window,
)
from swipelake.schemas import (
    BRONZE,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    SILVER,
    extend_schema,
)
from swipelake.sinks.layer import Layer
from swipelake.sinks.tables import UpsertTable
from swipelake.sizes import fits_broadcast
from swipelake.sources.tables import read_table, stream_table
from swipelake.sources.topics import offset_ranges
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run
from swipelake.workspace import job_folder, materialize, materialize_if_large, staged


def find_missing_records(records: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the records whose (topic, partition, offset) key is not in `bronze`.

    Keys can match only where the two inputs' offset ranges overlap. If the bronze keys in that overlap are small
    enough to broadcast, no messages are shuffled. Otherwise, only the messages in the overlap are shuffled.
    """
    existing_keys, _ = _split_by_offset_ranges(
        bronze.select(*POSITION_COLUMNS), records
    )
    existing_keys = materialize(existing_keys)
    if fits_broadcast(existing_keys):
        return records.join(
            F.broadcast(existing_keys), list(POSITION_COLUMNS), "left_anti"
        )
    overlapping, non_overlapping = _split_by_offset_ranges(records, existing_keys)
    return non_overlapping.unionByName(
        overlapping.join(existing_keys.distinct(), list(POSITION_COLUMNS), "left_anti")
    )


def _split_by_offset_ranges(
    df: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows inside and outside the per-partition offset ranges of `other`."""
    # Safe to broadcast: one row per topic partition, regardless of the record count.
    with_ranges = df.join(
        F.broadcast(materialize_if_large(offset_ranges(other))),
        list(PARTITION_COLUMNS),
        "left",
    )
    is_in_range = (
        F.col("offset")
        .between(F.col("least_offset"), F.col("greatest_offset"))
        .eqNullSafe(True)
    )
    return with_ranges.filter(is_in_range).select(*df.columns), with_ranges.filter(
        ~is_in_range
    ).select(*df.columns)


def bronze_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the bronze archive from the records the topic still retains, without creating duplicates.

    `origin` distinguishes archived rows from inserted ones. New rows are appended atomically
    as a single batch.
    """
    target = Layer(
        job_folder(spark, output) / "bronze", extend_schema(BRONZE, origin=StringType())
    )
    if not target.has_batches():
        archive = deduplicate_records(read_table(spark, data_dir, "bronze_archive"))
        target.append(archive.withColumn("origin", F.lit("archive")))
    missing = find_missing_records(
        read_table(spark, data_dir, "topic_records"), target.read()
    )
    target.append(to_bronze(missing).withColumn("origin", F.lit("topic")))
    return target.read()


def silver_upsert_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each payment: load the history, then upsert the topic in hourly batches."""
    root = job_folder(spark, output)
    table = UpsertTable(
        root / "payments", SILVER, keys=["txn_id"], precedence=PAYMENT_PRECEDENCE
    )
    table.create(read_table(spark, data_dir, "silver_history"))
    inbox = Inbox(root)
    upsert_query = Query(
        to_silver(parse(to_bronze(inbox.stream()))),
        table,
        root / CHECKPOINT_DIR / "payments",
    )
    inbox.replay_hourly(stream_table(spark, data_dir, "topic_records"), upsert_query)
    return table.read()


def aggregate_by_lateness(records: DataFrame) -> DataFrame:
    """Compute mergeable gold aggregates, split by `late` (arrived five or more minutes after the window end)."""
    payments = parse_timestamped_payments(records, "card_id", "amount")
    payments = payments.withColumn(
        "late",
        F.col("timestamp")
        >= shift_time(CARD_MINUTE_WINDOWS.end(), CARD_MINUTE_WINDOWS.lateness),
    )
    measures = [*mergeable_measures(), F.count_if("late").alias("late_count")]
    return aggregate_by_window(payments, Windows(keys=("card_id", "late")), measures)


def merge_totals(gold: UpsertTable, totals: DataFrame, batch_id: int) -> None:
    """Merge window totals into the gold table, writing only the affected windows.

    Batch IDs start at 0. A batch that has already been applied is skipped.
    """
    affected_rows = null_safe_join(
        gold.read(), totals.select(*gold.keys), gold.keys, "left_semi"
    )
    by_window = affected_rows.unionByName(totals).groupBy(*gold.keys, "window_end")
    gold.write_batch(
        by_window.agg(*merged_measures(), F.sum("late_count").alias("late_count")),
        batch_id,
    )


@dataclass(frozen=True)
class _GoldMergeSink:
    """A sink that merges each batch of records into gold: on-time rows first, then late rows."""

    gold: UpsertTable

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staged(aggregate_by_lateness(batch_df), self.gold.folder) as totals:
            for is_late in (False, True):
                merge_totals(
                    self.gold,
                    totals.filter(F.col("late") == is_late).drop("late"),
                    2 * batch_id + is_late,
                )

    def has_batches(self) -> bool:
        return self.gold.has_batches()


def gold_late_correction_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write gold from on-time rows, then merge in the rows that arrived at least five minutes late.

    `change` indicates whether the corrections kept, updated or inserted a window. A checkpoint tracks merged
    records, so later runs process only new records and a rerun on the same input is a no-op.
    """
    root = job_folder(spark, output)
    records = stream_table(spark, data_dir, "topic_records")
    gold = UpsertTable(
        root / "gold",
        aggregate_by_lateness(records).drop("late").schema,
        keys=["card_id", "window_start"],
    )
    run(Query(records, _GoldMergeSink(gold), root / CHECKPOINT_DIR / "corrections"))

    late_count = F.col("late_count")
    change = (
        F.when(late_count == 0, "kept")
        .when(late_count == F.col("txn_count"), "inserted")
        .otherwise("updated")
    )
    return gold.read().drop("amount_count").withColumn("change", change)
