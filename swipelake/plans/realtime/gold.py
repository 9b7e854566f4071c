"""Streaming gold variants: alternative grouping keys, late data, clock skew, deduplication and live upserts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.times import shift_time
from swipelake.operators.messages import parse_timestamped_payments
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    ALLOWED_LATENESS,
    Windows,
    amount_measures,
    aggregate_by_window,
    to_gold,
)
from swipelake.plans.ingest.layers import replay_pipeline
from swipelake.schemas import SILVER
from swipelake.sinks.layer import Layer
from swipelake.sinks.tables import UpsertTable
from swipelake.sources.tables import stream_table
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run, run_into_layer
from swipelake.workspace import job_folder

BY_CURRENCY_AND_STATUS = Windows(keys=("card_id", "currency", "status"))


def gold_late_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build gold from the topic in hourly batches, including late rows only while their window is open.

    Finalized windows are never updated. Rows dropped as too late are still available in silver.
    """
    return (
        replay_pipeline(job_folder(spark, output), data_dir, "silver", "gold")
        .layers["gold"]
        .read()
    )


def gold_by_currency_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = BY_CURRENCY_AND_STATUS,
) -> DataFrame:
    """Stream per-minute totals grouped by card, currency and status."""
    gold = to_gold(stream_table(spark, data_dir, "topic_records"), windows)
    return run_into_layer(gold, job_folder(spark, output), "gold")


def gold_future_time_guard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_ahead: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Stream gold from silver, quarantining rows whose event time is more than `max_ahead` after their arrival.

    The watermark is global, so one future-dated row would otherwise close the windows of every card early.
    """
    root = job_folder(spark, output)
    silver = stream_table(spark, data_dir, "silver_history")
    is_future_dated = F.col("event_time") > shift_time("kafka_ts", max_ahead)
    totals = aggregate_by_window(
        silver.filter(~is_future_dated), CARD_MINUTE_WINDOWS, amount_measures()
    )
    gold = Layer(root / "gold", totals.schema)
    run(
        Query(totals, gold, root / CHECKPOINT_DIR / "gold"),
        Query(
            silver.filter(is_future_dated),
            Layer(root / "future_dated", SILVER),
            root / CHECKPOINT_DIR / "future_dated",
        ),
    )
    return gold.read()


def build_deduplicated_gold(records: DataFrame) -> DataFrame:
    """Build gold after deduplicating byte-identical messages.

    Duplicates fall into the same window, so their hashes are kept in state only until it closes.
    """
    payments = parse_timestamped_payments(records, "card_id", "amount").withColumn(
        "digest", F.unhex(F.sha2("value", 256))
    )
    return aggregate_by_window(
        payments,
        CARD_MINUTE_WINDOWS,
        amount_measures(),
        distinct_on=["digest", "amount"],
    )


def stream_dedup_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-card minute totals, dropping duplicates caused by producer retries."""
    gold = build_deduplicated_gold(stream_table(spark, data_dir, "topic_records"))
    return run_into_layer(gold, job_folder(spark, output), "gold")


def stream_gold_live_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert changed per-card minute totals after each hourly batch, without waiting for windows to close."""
    root = job_folder(spark, output)
    inbox = Inbox(root)
    totals = to_gold(inbox.stream())
    table = UpsertTable(root / "gold", totals.schema, keys=["card_id", "window_start"])
    upsert_query = Query(totals, table, root / CHECKPOINT_DIR / "gold", mode="update")
    inbox.replay_hourly(stream_table(spark, data_dir, "topic_records"), upsert_query)
    return table.read()
