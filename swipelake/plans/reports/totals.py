"""Time rollups and currency normalization of gold's per-card totals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.times import DAY, HOUR, period_start
from swipelake.operators.asof import asof_join
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    mergeable_measures,
    merged_measures,
    aggregate_by_window,
)
from swipelake.sinks.tables import save_table
from swipelake.sources.tables import read_table
from swipelake.workspace import job_folder


def minute_totals(silver: DataFrame) -> DataFrame:
    """Aggregate to one row per card and minute, the rollup's finest grain, in the schema that `roll_up` expects."""
    activity_measures = [
        F.lit(1).cast("bigint").alias("active_minutes"),
        F.count("*").alias("peak_minute_count"),
    ]
    per_minute = aggregate_by_window(
        silver, CARD_MINUTE_WINDOWS, [*mergeable_measures(), *activity_measures]
    )
    return per_minute.withColumnRenamed("window_start", "period_start").drop(
        "window_end"
    )


def roll_up(totals: DataFrame, period_length: timedelta) -> DataFrame:
    """Roll up per-card totals into longer periods. Averages are over the amounts, not averages of averages."""
    return totals.groupBy(
        "card_id", period_start("period_start", period_length).alias("period_start")
    ).agg(
        *merged_measures(),
        F.sum("active_minutes").alias("active_minutes"),
        F.max("peak_minute_count").alias("peak_minute_count"),
    )


def gold_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up per-card totals from minute to hour to day, save each grain, and return the hourly and daily rows."""
    root = job_folder(spark, output)
    per_minute = save_table(
        minute_totals(read_table(spark, data_dir, "silver_history")), root / "minute"
    )
    per_hour = save_table(roll_up(per_minute, HOUR), root / "hour")
    per_day = save_table(roll_up(per_hour, DAY), root / "day")
    rollups = per_hour.select(F.lit("hour").alias("grain"), "*").union(
        per_day.select(F.lit("day"), "*")
    )
    return rollups.drop("amount_count")


def dollar_totals(silver: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute USD totals per card and minute, with a count of rows missing an amount or exchange rate."""
    payments = silver.select("card_id", "event_time", "currency", "amount")
    with_rates = asof_join(
        payments,
        fx_rates,
        key="currency",
        time="event_time",
        since="valid_from",
        value="usd_rate",
    )
    amount_usd = F.col("amount") * F.col("usd_rate")
    measures = [
        F.count("*").alias("txn_count"),
        F.count_if(amount_usd.isNull()).alias("unconverted_count"),
        F.sum(amount_usd).alias("sum_usd"),
        F.avg(amount_usd).alias("avg_usd"),
        F.max(amount_usd).alias("max_usd"),
    ]
    return aggregate_by_window(with_rates, CARD_MINUTE_WINDOWS, measures)


def gold_usd_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-card minute totals in USD, using the exchange rate in effect at each payment's event time."""
    return dollar_totals(
        read_table(spark, data_dir, "silver_history"),
        read_table(spark, data_dir, "fx_rates"),
    )
