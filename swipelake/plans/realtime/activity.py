"""Streaming activity metrics per card and for the whole topic. Messages are not deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, approved_amount, outcome_counts
from swipelake.functions.sketches import distinct_sketch
from swipelake.functions.times import MINUTE, to_interval_string
from swipelake.operators.messages import (
    parse_valid_payments,
    parse_timestamped_payments,
)
from swipelake.operators.windows import (
    ALLOWED_LATENESS,
    Windows,
    aggregate_by_window,
    with_watermark_column,
)
from swipelake.sinks.tables import UpsertTable
from swipelake.sources.tables import stream_table
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run_into_layer
from swipelake.workspace import job_folder


def card_sessions(
    records: DataFrame,
    gap: timedelta = 5 * MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Aggregate each card's payments into session windows that close after `gap` of inactivity."""
    payments = parse_timestamped_payments(records, "card_id", "status").filter(
        all_not_null("card_id")
    )
    return (
        with_watermark_column(payments, "clock", lateness)
        .groupBy("card_id", F.session_window("clock", to_interval_string(gap)))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            *outcome_counts()
        )
        .drop("session_window")
    )


def running_totals(records: DataFrame) -> DataFrame:
    """Compute counts, approved spend and last event time per card and currency, without dropping late payments."""
    payments = parse_valid_payments(records, "card_id", "currency", "status", "amount")
    return payments.groupBy("card_id", "currency").agg(
        *outcome_counts(),
        approved_amount().alias("approved_amount"),
        F.max("event_time").alias("last_event_time")
    )


def minute_activity(records: DataFrame) -> DataFrame:
    """Count payments and estimate distinct cards and merchants per minute, using fixed-size HLL sketches as state."""
    measures = [
        F.count("*").alias("txn_count"),
        F.hll_sketch_estimate(distinct_sketch("card_id")).alias("active_cards"),
        F.hll_sketch_estimate(distinct_sketch("merchant")).alias("active_merchants"),
    ]
    return aggregate_by_window(
        parse_timestamped_payments(records, "card_id", "merchant"),
        Windows(keys=()),
        measures,
    )


def stream_card_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each card's payments and write each session once the watermark passes its end."""
    sessions = card_sessions(stream_table(spark, data_dir, "topic_records"))
    return run_into_layer(sessions, job_folder(spark, output), "sessions")


def stream_card_running_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert running counts and approved spend per card and currency in hourly batches."""
    root = job_folder(spark, output)
    inbox = Inbox(root)
    totals = running_totals(inbox.stream())
    table = UpsertTable(root / "totals", totals.schema, keys=["card_id", "currency"])
    upsert_query = Query(totals, table, root / CHECKPOINT_DIR / "totals", mode="update")
    inbox.replay_hourly(stream_table(spark, data_dir, "topic_records"), upsert_query)
    return table.read()


def stream_approx_active_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream per-minute payment counts with approximate counts of active cards and merchants."""
    activity = minute_activity(stream_table(spark, data_dir, "topic_records"))
    return run_into_layer(activity, job_folder(spark, output), "activity")
