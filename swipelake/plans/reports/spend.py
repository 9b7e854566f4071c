"""Card and merchant spend reports. Payments are deduplicated to their current version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.frequencies import frequency_count, most_frequent_value
from swipelake.functions.payments import (
    all_not_null,
    approved_amount,
    decline_rate,
    is_approved,
    is_declined,
    is_finite,
)
from swipelake.functions.times import utc_date
from swipelake.operators.versions import get_current_payments
from swipelake.sources.tables import read_table

# Maps each cube dimension to the bit that is set in `totalled` when the dimension is rolled up.
CUBE_DIMENSIONS = {"category": 4, "country": 2, "status": 1}
_NUM_GROUPING_SETS = 2 ** len(CUBE_DIMENSIONS)


def rank_cards(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` cards by approved spend per UTC day and currency. Ties to the cent are broken by `card_id`."""
    payments = get_current_payments(
        silver, "card_id", "currency", "status", "amount", "event_time"
    )
    spend = (
        payments.filter(
            is_approved()
            & is_finite("amount")
            & all_not_null("card_id", "currency", "event_time")
        )
        .groupBy(utc_date("event_time").alias("day"), "currency", "card_id")
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("spend"))
    )
    # Spark applies the row_number filter before the shuffle, so each task sends at most `top_n` rows per group.
    rank_window = Window.partitionBy("day", "currency").orderBy(
        F.round("spend", 2).desc(), "card_id"
    )
    ranked = spend.withColumn("card_rank", F.row_number().over(rank_window)).filter(
        F.col("card_rank") <= top_n
    )
    return ranked.select("day", "currency", "card_rank", "card_id", "payments", "spend")


def daily_merchant_metrics(silver: DataFrame) -> DataFrame:
    """Compute volume, volume change, distinct cards, decline rate and approved amount per UTC day, merchant and currency."""
    payments = get_current_payments(
        silver, "merchant", "currency", "card_id", "status", "amount", "event_time"
    )
    daily_metrics = (
        payments.filter(all_not_null("event_time"))
        .groupBy(utc_date("event_time").alias("day"), "merchant", "currency")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("card_id").alias("cards"),
            decline_rate().alias("decline_rate"),
            approved_amount().alias("approved_amount"),
        )
    )
    previous_day_window = (
        Window.partitionBy("merchant", "currency")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-1, -1)
    )
    payments_change = F.col("payments") - F.coalesce(
        F.sum("payments").over(previous_day_window), F.lit(0)
    )
    return daily_metrics.withColumn("payments_change", payments_change)


def cube_per_currency(silver: DataFrame) -> DataFrame:
    """Compute a cube of totals over category, country and status for each currency.

    `totalled` is a grouping ID bitmask that distinguishes rolled-up dimensions from null values:
    4 for category, 2 for country and 1 for status.
    """
    payments = get_current_payments(
        silver, "currency", *CUBE_DIMENSIONS, "card_id", "amount"
    )
    # Pre-aggregate per card so the eight grouping sets replicate these totals instead of individual payments.
    card_totals = payments.groupBy("currency", *CUBE_DIMENSIONS, "card_id").agg(
        F.count("*").alias("payments"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("total"),
    )
    # Each card now has at most one row per cell. Partitioning by card lets the distinct count deduplicate
    # its replicated rows without another shuffle. Spark's built-in grouping sets would lose this partitioning.
    expanded = card_totals.repartition("card_id").withColumn(
        "totalled", F.explode(F.lit(list(range(_NUM_GROUPING_SETS))))
    )
    dimensions = (
        F.when(F.col("totalled").bitwiseAND(flag) == 0, F.col(name)).alias(name)
        for name, flag in CUBE_DIMENSIONS.items()
    )
    return expanded.groupBy("currency", "totalled", *dimensions).agg(
        F.sum("payments").alias("payments"),
        F.count_distinct("card_id").alias("cards"),
        F.sum("total").alias("sum_amount"),
        F.try_divide(F.sum("total"), F.sum("amounts")).alias("avg_amount"),
    )


def profile_cards(silver: DataFrame) -> DataFrame:
    """Return each card's activity, distinct counts, decline rate, most frequent merchant and latest country."""
    dimensions = ("user_id", "merchant", "country")
    payments = get_current_payments(
        silver, "card_id", *dimensions, "status", "event_time"
    ).filter(all_not_null("card_id"))
    # Grouping by card and value spreads a high-volume card across tasks and avoids collecting its values into a set.
    value_counts = payments.groupingSets(
        [("card_id", dimension) for dimension in dimensions], "card_id", *dimensions
    ).agg(
        frequency_count(),
        F.count_if(is_declined()).alias("declines"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )
    profiles = value_counts.groupBy("card_id").agg(
        (F.sum("frequency") / len(dimensions)).cast("bigint").alias("payments"),
        F.count("user_id").alias("users"),
        F.count("merchant").alias("merchants"),
        F.count("country").alias("countries"),
        (F.sum("declines") / F.sum("frequency")).alias("decline_rate"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        most_frequent_value("merchant").alias("top_merchant"),
    )
    # Aggregating strings forces a sort-based aggregate, so compute this outside the three grouping sets above.
    last_country = F.max(F.struct("event_time", "txn_id", "country"))["country"].alias(
        "last_country"
    )
    latest_countries = (
        payments.filter(all_not_null("event_time", "country"))
        .groupBy("card_id")
        .agg(last_country)
    )
    return profiles.join(latest_countries, "card_id", "left")


def top_cards_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten cards with the highest approved spend per day and currency."""
    return rank_cards(read_table(spark, data_dir, "silver_history"))


def merchant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each merchant's daily volume, its day-over-day change, approved amount, decline rate and distinct cards."""
    return daily_merchant_metrics(read_table(spark, data_dir, "silver_history"))


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-currency totals for every combination of category, country and status."""
    return cube_per_currency(read_table(spark, data_dir, "silver_history"))


def card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each card's history: activity, users, declines, most frequent merchant and latest country."""
    return profile_cards(read_table(spark, data_dir, "silver_history"))
