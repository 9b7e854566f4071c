"""Approximate aggregations using sketches: compact, mergeable summaries built per partition."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.payments import all_not_null, is_finite
from swipelake.functions.sketches import distinct_sketch
from swipelake.functions.times import utc_date
from swipelake.operators.messages import parse_valid_payments
from swipelake.session import shuffle_parallelism
from swipelake.sinks.tables import save_table
from swipelake.sources.tables import read_table
from swipelake.workspace import job_folder

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# This many counters keeps the frequency error below 0.1% of the total row count.
_FREQUENCY_COUNTERS = 3000


def daily_sketches(silver: DataFrame) -> DataFrame:
    """Compute the exact row count and HLL sketches of `cards` and `users` per UTC arrival date."""
    return silver.groupBy(utc_date("kafka_ts").alias("day")).agg(
        F.count("*").alias("row_count"),
        distinct_sketch("card_id").alias("cards"),
        distinct_sketch("user_id").alias("users"),
    )


def estimate_active_counts(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct `cards` and `users` over an inclusive date range by merging `daily_sketches`."""
    sketches_in_range = sketches.filter(F.col("day").between(start_date, end_date))
    return sketches_in_range.agg(
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("cards", "users")
        )
    )


def approx_active_cards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save daily sketches and use them to estimate daily and rolling 7-day active cards and users."""
    silver = read_table(spark, data_dir, "silver_history")
    sketches = save_table(
        daily_sketches(silver), job_folder(spark, output) / "daily_sketches"
    )
    # Replicate each day's sketches into the seven rolling windows that include that day.
    replicated = sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
    is_same_day = F.col("age") == 0
    sketch_columns = ("cards", "users")
    rolling_counts = replicated.groupBy(F.date_add("day", "age").alias("day")).agg(
        F.sum(F.when(is_same_day, F.col("row_count"))).alias("row_count"),
        *(
            F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(f"{name}_day")
            for name in sketch_columns
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_7d")
            for name in sketch_columns
        ),
    )
    return rolling_counts.filter(all_not_null("row_count"))


def amount_quantiles(silver: DataFrame) -> DataFrame:
    """Compute the exact count and maximum, plus approximate quantiles, of finite amounts per currency and category."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    grouped = silver.filter(is_finite("amount")).groupBy("currency", "category")
    return grouped.agg(
        F.count("*").alias("amount_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("amount").alias("max_amount"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per currency and category, for setting alert thresholds."""
    return amount_quantiles(read_table(spark, data_dir, "silver_history"))


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column's non-null rows, with estimated counts.

    The threshold is lowered to 75% of `min_share` to avoid false negatives. Only sketches are
    shuffled, and they are merged in two stages so that no single task receives all of them.
    """
    if min_share * _FREQUENCY_COUNTERS < 12:
        raise ValueError("the sketch is too coarse for so small a share")
    threshold = 0.75 * min_share
    unpivoted = df.unpivot([], list(columns), "field_name", "field_value").filter(
        all_not_null("field_value")
    )
    num_counters = F.lit(_FREQUENCY_COUNTERS)
    sketches = (
        unpivoted.withColumn(
            "lane", F.spark_partition_id() % shuffle_parallelism(df.sparkSession)
        )
        .groupBy("field_name", "lane")
        .agg(
            F.count("*").alias("total_rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("field_value"), num_counters
            ).alias("sketch"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), num_counters
            ).alias("sketch"),
        )
    )
    candidates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), num_counters)
    )
    return sketches.select(
        "field_name", candidates.alias("field_value", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and merchants that each account for at least 1% of the topic's payments."""
    fields = ("card_id", "merchant")
    return heavy_hitters(
        parse_valid_payments(read_table(spark, data_dir, "topic_records"), *fields),
        fields,
    )
