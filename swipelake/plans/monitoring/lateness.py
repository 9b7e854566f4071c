"""Measure late-arriving payments and their impact on the gold layer."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.frequencies import frequency_count, count_rows_where
from swipelake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    period_index,
    period_start,
    shift_time,
)
from swipelake.operators.joins import lookup_join
from swipelake.operators.messages import (
    PAYMENT_FORMAT,
    parse,
    parse_timestamped_payments,
)
from swipelake.operators.ordered import cumulative_distribution, percentile
from swipelake.operators.windows import CARD_MINUTE_WINDOWS, ALLOWED_LATENESS, Windows
from swipelake.schemas import PARTITION_COLUMNS
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize


def reconcile(
    records: DataFrame, window_config: Windows = CARD_MINUTE_WINDOWS
) -> DataFrame:
    """Count records by layer and window state per arrival minute, assuming they are all processed in one batch."""
    is_accepted = F.col("accepted")
    parsed = parse(records, PAYMENT_FORMAT.narrowed()).withColumn(
        "event_time", F.when(is_accepted, F.col("event_time"))
    )
    grouped = parsed.groupBy(
        period_start("timestamp", MINUTE).alias("minute_start"),
        is_accepted,
        window_config.end().alias("window_end"),
    )
    counts = materialize(
        grouped.agg(frequency_count(), F.max("event_time").alias("newest"))
    )
    watermark = counts.agg(
        shift_time(F.max("newest"), -window_config.lateness)
    ).scalar()
    is_closed = F.col("closed")
    return (
        counts.withColumn("closed", F.col("window_end") <= watermark)
        .groupBy("minute_start")
        .agg(
            F.sum("frequency").alias("bronze_rows"),
            count_rows_where(~is_accepted).alias("quarantine_rows"),
            count_rows_where(is_accepted).alias("silver_rows"),
            count_rows_where(is_accepted & is_closed.isNull()).alias("no_time_rows"),
            count_rows_where(is_closed).alias("closed_rows"),
            count_rows_where(~is_closed).alias("open_rows"),
        )
    )


def sweep_delays(
    records: DataFrame,
    delay_minutes: Sequence[int] = (1, 2, 5, 15, 60),
    batch_interval: timedelta = 30 * SECOND,
) -> DataFrame:
    """Count the rows gold would drop, and the windows affected, for each watermark delay.

    A row is dropped if its window ends at or before the watermark: the max event time of all previous
    batches minus the delay. All delays are evaluated from a single parse, without running a stream.
    """
    batch = period_index("timestamp", batch_interval).alias("batch")
    payments = materialize(
        parse_timestamped_payments(records, "card_id").select(
            batch, "card_id", "event_time"
        )
    )
    batches = payments.groupBy("batch").agg(
        F.count("*").alias("batch_rows"), F.max("event_time").alias("newest")
    )
    # The window sorts one row per batch, so it scales with the time range rather than the record volume.
    previous_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = materialize(
        batches.withColumn("newest", F.max("newest").over(previous_batches))
    )

    def is_dropped(delay: int) -> Column:
        return CARD_MINUTE_WINDOWS.end() <= shift_time("newest", -delay * MINUTE)

    drops_per_window = (
        lookup_join(payments, batches, ["batch"])
        .filter(is_dropped(min(delay_minutes)))
        .groupBy("card_id", CARD_MINUTE_WINDOWS.start())
        .agg(
            *(
                F.count_if(is_dropped(delay)).alias(f"dropped_{delay}")
                for delay in delay_minutes
            )
        )
    )
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.coalesce(F.sum(f"dropped_{delay}"), F.lit(0)).alias("dropped_rows"),
            F.count_if(F.col(f"dropped_{delay}") > 0).alias("affected_windows"),
        )
        for delay in delay_minutes
    ]
    total_rows = batches.agg(F.coalesce(F.sum("batch_rows"), F.lit(0))).scalar()
    return (
        drops_per_window.agg(F.array(*delay_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .select(
            "delay_minutes",
            total_rows.alias("total_rows"),
            "dropped_rows",
            "affected_windows",
        )
    )


def lag_profile(
    records: DataFrame, late_threshold: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute exact percentiles of event-to-record lag, in microseconds, per partition and arrival hour."""
    keys = [*PARTITION_COLUMNS, "hour_start"]
    lags = parse_timestamped_payments(records).withColumns(
        {
            "hour_start": period_start("timestamp", HOUR),
            "lag": micros_between("event_time", "timestamp"),
        }
    )
    grouped = cumulative_distribution(lags, keys, "lag").groupBy(*keys)
    return grouped.agg(
        F.sum("frequency").alias("row_count"),
        count_rows_where(F.col("lag") < 0).alias("early_rows"),
        count_rows_where(F.col("lag") > to_micros(late_threshold)).alias("late_rows"),
        *(
            percentile("lag", percent).alias(f"p{percent}_lag_us")
            for percent in (50, 95, 99)
        ),
        F.max("lag").alias("max_lag_us"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record counts per arrival minute: quarantined, missing event time, in gold or in an open window."""
    return reconcile(read_table(spark, data_dir, "topic_records"))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows gold would drop with delays of 1, 2, 5, 15 and 60 minutes, to help tune the watermark."""
    return sweep_delays(read_table(spark, data_dir, "topic_records"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long payments take to reach the broker, per partition and hour."""
    return lag_profile(read_table(spark, data_dir, "topic_records"))
