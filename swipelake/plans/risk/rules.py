"""Risk rules over each card's payment sequence. Payments are deduplicated to their current version.

All rules order payments with `swipelake.operators.ordered` to handle skew, so even a corporate card
with a third of the traffic is distributed across the cluster.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.geo import haversine_distance_km, has_valid_location
from swipelake.functions.payments import (
    all_not_null,
    is_approved,
    has_positive_amount,
    is_declined,
)
from swipelake.functions.times import HOUR, MINUTE, seconds_between, shift_time
from swipelake.operators.ordered import (
    with_median,
    with_previous,
    with_running_aggregates,
)
from swipelake.operators.versions import get_current_payments
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize_if_large

_CARD_KEYS = ["card_id"]
_EVENT_ORDER = ["event_time", "txn_id"]


def _card_payments(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the current payments with a non-null `card_id` and `event_time`."""
    return get_current_payments(silver, "card_id", "event_time", *columns).filter(
        all_not_null("card_id", "event_time")
    )


def find_impossible_travel(
    silver: DataFrame, min_km: float = 100, max_km_per_hour: float = 900
) -> DataFrame:
    """Return payments more than `min_km` from the card's previous one that imply a speed above `max_km_per_hour`."""
    geolocated = materialize_if_large(
        _card_payments(silver, "lat", "lon").filter(has_valid_location())
    )
    consecutive_pairs = with_previous(
        geolocated, _CARD_KEYS, _EVENT_ORDER, "lat", "lon"
    ).select(
        "txn_id",
        "card_id",
        "event_time",
        F.col("previous.txn_id").alias("previous_txn_id"),
        haversine_distance_km("previous.lat", "previous.lon", "lat", "lon").alias(
            "distance_km"
        ),
        seconds_between("previous.event_time", "event_time").alias("seconds_apart"),
    )
    max_distance_km = max_km_per_hour * F.col("seconds_apart") / HOUR.total_seconds()
    return consecutive_pairs.filter(
        (F.col("distance_km") > min_km) & (F.col("distance_km") > max_distance_km)
    )


def find_decline_streaks(silver: DataFrame, min_declines: int = 3) -> DataFrame:
    """Return each card's streaks of at least `min_declines` consecutive declines, and whether an approval followed."""
    payments = materialize_if_large(_card_payments(silver, "status"))
    break_flag = (~is_declined()).cast("bigint")
    with_break_counts = with_running_aggregates(
        payments, _CARD_KEYS, _EVENT_ORDER, sums={"breaks": break_flag}
    )
    # Exclude the current row from the break count so a streak is grouped with the payment that ends it.
    streaks = with_break_counts.groupBy(
        "card_id", (F.col("breaks") - break_flag).alias("run")
    ).agg(
        F.min(F.struct(*_EVENT_ORDER))["txn_id"].alias("first_txn_id"),
        F.min("event_time").alias("started_at"),
        F.max(F.when(is_declined(), F.col("event_time"))).alias("ended_at"),
        F.count_if(is_declined()).alias("declines"),
        F.bool_or(is_approved()).alias("then_approved"),
    )
    return streaks.filter(F.col("declines") >= min_declines).drop("run")


def find_double_charges(silver: DataFrame, max_gap: timedelta = MINUTE) -> DataFrame:
    """Return approved payments within `max_gap` of a previous one with the same card, merchant, currency and amount."""
    purchase_keys = ["card_id", "merchant", "currency", "amount"]
    payments = _card_payments(silver, "merchant", "currency", "amount", "status")
    charges = materialize_if_large(
        payments.filter(
            is_approved() & has_positive_amount() & all_not_null(*purchase_keys)
        ).drop("status")
    )
    return (
        with_previous(charges, purchase_keys, _EVENT_ORDER)
        .filter(F.col("event_time") <= shift_time("previous.event_time", max_gap))
        .select(
            "txn_id",
            F.col("previous.txn_id").alias("previous_txn_id"),
            *purchase_keys,
            seconds_between("previous.event_time", "event_time").alias("seconds_apart"),
        )
    )


def find_amount_outliers(
    silver: DataFrame, factor: float = 10, min_payments: int = 10
) -> DataFrame:
    """Return payments above `factor` times the exact median, in (card, currency) groups of at least `min_payments`."""
    group_keys = ["card_id", "currency"]
    charges = get_current_payments(silver, *group_keys, "amount").filter(
        all_not_null(*group_keys) & has_positive_amount()
    )
    return (
        with_median(charges, group_keys, "amount")
        .filter(
            (F.col("group_rows") >= min_payments)
            & (F.col("amount") > factor * F.col("median"))
        )
        .withColumnsRenamed({"median": "median_amount", "group_rows": "payments"})
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive payments on a card that imply travel faster than a commercial flight."""
    return find_impossible_travel(read_table(spark, data_dir, "silver_history"))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive declines on a card, a sign of card testing."""
    return find_decline_streaks(read_table(spark, data_dir, "silver_history"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments that duplicate a charge under a new `txn_id` within one minute."""
    return find_double_charges(read_table(spark, data_dir, "silver_history"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments above ten times the median amount for their card and currency."""
    return find_amount_outliers(read_table(spark, data_dir, "silver_history"))
