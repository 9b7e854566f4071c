"""Forecast one day of hourly volume per category.

The baseline is each category's mean volume by hour of day. Noisy means are shrunk towards the
hourly profile pooled across all categories. The result is then scaled by a weekday or weekend
factor, to the extent that the history shows a significant difference.
"""

import statistics
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null
from swipelake.functions.times import DAY, HOUR, to_micros, period_index, utc_date
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR

# Cap the weekday/weekend adjustment at 20%, since a few weekends are a small sample.
_MAX_DAY_EFFECT = 0.2


def forecast_last_day(silver: DataFrame) -> DataFrame:
    """Forecast all 24 hours of the history's last UTC day from prior days, alongside the actual counts."""
    hour = F.pmod(period_index("kafka_ts", HOUR), F.lit(_HOURS_PER_DAY)).alias("hour")
    counts = materialize(
        silver.groupBy("category", utc_date("kafka_ts").alias("day"), hour).count()
    )
    # Collects only one row per day. For empty input, any placeholder date gives the same empty forecast.
    daily_volumes = dict(counts.groupBy("day").agg(F.sum("count")).collect()) or {
        date(1970, 1, 1): 0
    }
    first_day = min(daily_volumes)
    last_day = max(daily_volumes)
    training_days = [
        first_day + offset * DAY for offset in range((last_day - first_day).days)
    ]

    hourly_grid = _build_hourly_grid(
        counts.filter(all_not_null("category")), last_day, max(len(training_days), 1)
    )
    day_factor = estimate_day_factor(
        {day: daily_volumes.get(day, 0) for day in training_days}, last_day
    )
    hour_start_us = F.unix_date(F.lit(last_day)) * to_micros(DAY) + F.col(
        "hour"
    ) * to_micros(HOUR)
    return _with_smoothed_counts(materialize(hourly_grid)).select(
        "category",
        F.timestamp_micros(hour_start_us).alias("hour_start"),
        "actual_rows",
        (F.col("typical_rows") * day_factor).alias("forecast_rows"),
    )


def _build_hourly_grid(counts: DataFrame, last_day: date, num_days: int) -> DataFrame:
    """Build a 24-hour grid for each category that has training data.

    Each row holds the training `mean`, its squared standard error (`noise`) and the last day's actual count.
    """
    all_hours = (
        counts.select("category")
        .distinct()
        .withColumn("hour", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
    )
    training_count = F.when(F.col("day") < last_day, F.col("count")).otherwise(0)
    mean = F.sum(training_count) / num_days
    grid = (
        counts.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("category", "hour")
        .agg(
            mean.alias("mean"),
            (
                F.greatest(F.sum(training_count**2) / num_days - mean**2, F.lit(0.0))
                / num_days
            ).alias("noise"),
            F.sum(F.when(F.col("day") == last_day, F.col("count")).otherwise(0)).alias(
                "actual_rows"
            ),
        )
    )
    grid = grid.withColumn(
        "daily_mean", F.sum("mean").over(Window.partitionBy("category"))
    )
    return grid.filter(F.col("daily_mean") > 0)


def _with_smoothed_counts(grid: DataFrame) -> DataFrame:
    """Shrink each category's hourly means towards the pooled profile by the share of the difference due to noise."""
    # The pooled profile has one row per hour of day, so it is safe to broadcast.
    profile = grid.groupBy("hour").agg(
        (F.sum("mean") / F.sum("daily_mean")).alias("share")
    )
    difference = F.col("share") * F.col("daily_mean") - F.col("mean")
    by_category = Window.partitionBy("category")
    shrinkage = F.least(
        F.try_divide(
            F.sum("noise").over(by_category), F.sum(difference**2).over(by_category)
        ),
        F.lit(1.0),
    )
    return grid.join(F.broadcast(profile), "hour").withColumn(
        "typical_rows", F.col("mean") + shrinkage * difference
    )


def estimate_day_factor(daily_volumes: dict[date, int], target_day: date) -> float:
    """Estimate the weekday/weekend volume multiplier for `target_day`, discounted for sampling error."""
    same_type_volumes = [
        volume
        for day, volume in daily_volumes.items()
        if (day.weekday() >= 5) == (target_day.weekday() >= 5)
    ]
    if len(same_type_volumes) < 2 or not sum(same_type_volumes):
        return 1.0
    overall_mean = statistics.fmean(daily_volumes.values())
    effect = statistics.fmean(same_type_volumes) / overall_mean - 1
    margin_of_error = (
        2
        * statistics.stdev(same_type_volumes)
        / len(same_type_volumes) ** 0.5
        / overall_mean
    )
    if abs(effect) <= margin_of_error:
        return 1.0
    return 1 + max(
        -_MAX_DAY_EFFECT, min(effect - margin_of_error**2 / effect, _MAX_DAY_EFFECT)
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly message volume per category, for capacity planning and volume alerts."""
    return forecast_last_day(read_table(spark, data_dir, "silver_history"))
