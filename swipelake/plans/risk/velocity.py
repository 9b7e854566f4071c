"""Card velocity features for each payment. Only the current version of each payment is counted.

A sliding window frame would re-aggregate a hot card's entire day for every payment. Instead, each lookback
count is the card's running count at the payment minus its running count at the start of the lookback span.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, is_declined
from swipelake.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    seconds_between,
    shift_time,
)
from swipelake.operators.ordered import with_running_aggregates
from swipelake.operators.skew import transform_with_skew_handling
from swipelake.operators.versions import get_current_payments
from swipelake.sources.tables import read_table

SPANS: Mapping[str, timedelta] = {"5m": 5 * MINUTE, "1h": HOUR, "24h": DAY}


def compute_velocities(silver_df: DataFrame) -> DataFrame:
    """Count each card's payments in the 5 minutes, hour and day up to and including each payment's event time."""
    payments = (
        get_current_payments(silver_df, "card_id", "event_time", "status")
        .filter(all_not_null("card_id", "event_time"))
        .select("txn_id", "card_id", "event_time", is_declined().alias("declined"))
    )
    return transform_with_skew_handling(
        payments,
        ["card_id"],
        ordinary=_velocities_per_card,
        hot=_velocities_for_skewed_cards,
    )


def _velocities_per_card(payments: DataFrame) -> DataFrame:
    """Compute velocities for cards that one task can sort. Expanding frames cost O(1) per row for any span."""
    # Spark's prefix sort compares only the leading bytes, which card IDs share, so sort on their hash first.
    payments = payments.withColumns(
        {"card_hash": F.xxhash64("card_id"), "instant": F.unix_micros("event_time")}
    )
    card_window = Window.partitionBy("card_hash", "card_id").orderBy("instant")

    def cumulative_window(offset_micros: int) -> WindowSpec:
        return card_window.rangeBetween(Window.unboundedPreceding, -offset_micros)

    def count_in_span(span: str, count_expr: Column) -> Column:
        return count_expr.over(cumulative_window(0)) - count_expr.over(
            cumulative_window(to_micros(SPANS[span]))
        )

    return payments.select(
        "txn_id",
        "card_id",
        "event_time",
        *(count_in_span(span, F.count("*")).alias(f"count_{span}") for span in SPANS),
        count_in_span("1h", F.count_if("declined")).alias("declined_1h"),
        seconds_between(
            F.max("event_time").over(cumulative_window(1)), "event_time"
        ).alias("seconds_since_previous"),
    )


def _velocities_for_skewed_cards(payments: DataFrame) -> DataFrame:
    """Compute velocities for hot cards split across partitions, where a span may start in another partition.

    Each payment is exploded into marker rows at its event time and at the start of each span. Running
    counts are evaluated at every marker, then aggregated back to one row per payment.
    """
    # Payments sort before markers with the same timestamp, so simultaneous payments count each other.
    payment_role, end_role = 0, 1
    start_roles = {name: role for role, name in enumerate(SPANS, start=2)}
    timestamps = F.array(
        *(
            shift_time("event_time", -span)
            for span in (timedelta(0), timedelta(0), *SPANS.values())
        )
    )
    timeline_df = payments.select(
        "txn_id",
        "card_id",
        "declined",
        F.posexplode(timestamps).alias("role", "instant"),
    )
    role = F.col("role")
    running_counts_df = with_running_aggregates(
        timeline_df,
        ["card_id"],
        ["instant", "role", "txn_id"],
        sums={
            "payments": (role == payment_role).cast("bigint"),
            "declines": ((role == payment_role) & F.col("declined")).cast("bigint"),
        },
        maxima={"last_passed": F.when(role == end_role, F.col("instant"))},
    )

    def value_at(target_role: int, column: str) -> Column:
        return F.max(F.when(role == target_role, F.col(column)))

    def count_in_span(span: str, column: str) -> Column:
        return value_at(end_role, column) - value_at(start_roles[span], column)

    return running_counts_df.groupBy("txn_id", "card_id").agg(
        value_at(end_role, "instant").alias("event_time"),
        *(count_in_span(span, "payments").alias(f"count_{span}") for span in SPANS),
        count_in_span("1h", "declines").alias("declined_1h"),
        seconds_between(
            value_at(payment_role, "last_passed"), value_at(end_role, "instant")
        ).alias("seconds_since_previous"),
    )


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's card velocity over the preceding five minutes, hour and day."""
    return compute_velocities(read_table(spark, data_dir, "silver_history"))
