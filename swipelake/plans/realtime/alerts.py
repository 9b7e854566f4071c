"""Streaming payment alerts. Each alert is written once; input messages are not deduplicated."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, decline_rate, outcome_counts
from swipelake.functions.times import MINUTE
from swipelake.operators.messages import (
    parse_valid_payments,
    parse_timestamped_payments,
)
from swipelake.operators.windows import Windows, aggregate_by_window
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.queries import (
    CHECKPOINT_DIR,
    Query,
    deduplicate_stream,
    run_into_layer,
)
from swipelake.workspace import job_folder, materialize_for_joins

CARD_VELOCITY_WINDOWS = Windows(length=5 * MINUTE, every=MINUTE)
MERCHANT_ALERT_WINDOWS = Windows(keys=("merchant",), length=15 * MINUTE)

_CARD_AND_COUNTRY = ["card_id", "country"]


def velocity_alerts(
    records: DataFrame, min_payments: int = 10, windows: Windows = CARD_VELOCITY_WINDOWS
) -> DataFrame:
    """Return the windows in which a card has at least `min_payments` payments."""
    payments = parse_timestamped_payments(records, *windows.keys, "status").filter(
        all_not_null(*windows.keys)
    )
    return aggregate_by_window(payments, windows, outcome_counts()).filter(
        F.col("txn_count") >= min_payments
    )


def merchant_alerts(
    records: DataFrame,
    min_payments: int = 5,
    max_decline_rate: float = 0.5,
    windows: Windows = MERCHANT_ALERT_WINDOWS,
) -> DataFrame:
    """Return merchant windows with at least `min_payments` payments and a decline rate above `max_decline_rate`."""
    payments = parse_timestamped_payments(records, *windows.keys, "status").filter(
        all_not_null(*windows.keys)
    )
    rates = aggregate_by_window(
        payments, windows, [*outcome_counts(), decline_rate().alias("decline_rate")]
    )
    return rates.filter(
        (F.col("txn_count") >= min_payments)
        & (F.col("decline_rate") > max_decline_rate)
    )


def known_countries(history: DataFrame) -> DataFrame:
    """Collect each card's distinct `countries`, materialized to avoid shuffling them in every micro-batch."""
    by_card = history.filter(all_not_null(*_CARD_AND_COUNTRY)).groupBy("card_id")
    return materialize_for_joins(
        by_card.agg(F.collect_set("country").alias("countries")), "card_id"
    )


def unknown_uses(records: DataFrame, known: DataFrame) -> DataFrame:
    """Return the first payment in a micro-batch for each (card, country) pair that is not in `known`.

    The batch is aggregated to one row per pair before the join, so high-volume cards do not cause skew.
    """
    payments = parse_valid_payments(records, *_CARD_AND_COUNTRY).filter(
        all_not_null(*_CARD_AND_COUNTRY)
    )
    first_payments = payments.groupBy(*_CARD_AND_COUNTRY).agg(
        F.min(F.struct("timestamp", "txn_id")).alias("first")
    )
    countries = F.coalesce("countries", F.array())
    return (
        first_payments.join(known, "card_id", "left")
        .filter(~F.array_contains(countries, F.col("country")))
        .withColumns(
            {
                "kafka_ts": F.col("first.timestamp"),
                "known_countries": F.size(countries).cast("bigint"),
            }
        )
        .select(*_CARD_AND_COUNTRY, "first.txn_id", "kafka_ts", "known_countries")
    )


def stream_sliding_velocity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on cards with ten or more payments in a five-minute window that slides every minute."""
    alerts = velocity_alerts(stream_table(spark, data_dir, "topic_records"))
    return run_into_layer(alerts, job_folder(spark, output), "alerts")


def stream_merchant_decline_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a merchant's decline rate exceeds 50% in a 15-minute window."""
    alerts = merchant_alerts(stream_table(spark, data_dir, "topic_records"))
    return run_into_layer(alerts, job_folder(spark, output), "alerts")


def stream_new_country_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on a card's first payment in a country that is not in its history, processing hourly batches."""
    root = job_folder(spark, output)
    inbox = Inbox(root)
    transform_batch = partial(
        unknown_uses,
        known=known_countries(read_table(spark, data_dir, "silver_history")),
    )
    detection_query, alerts = deduplicate_stream(
        inbox.stream(), transform_batch, _CARD_AND_COUNTRY, root, "unknown_uses"
    )
    layer = Layer(root / "alerts", alerts.schema)
    alert_query = Query(alerts, layer, root / CHECKPOINT_DIR / "alerts")
    inbox.replay_hourly(
        stream_table(spark, data_dir, "topic_records"), detection_query, alert_query
    )
    return layer.read()
