"""Monitor topic partitions for incorrect record keys, skew and stalls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.frequencies import (
    frequency_count,
    count_rows_where,
    max_frequency,
    most_frequent_value,
)
from swipelake.functions.payments import all_not_null
from swipelake.functions.times import (
    MINUTE,
    SECOND,
    period_index,
    seconds_between,
    shift_time,
)
from swipelake.operators.joins import lookup_join
from swipelake.operators.messages import parse_valid_payments
from swipelake.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from swipelake.sources.tables import read_table
from swipelake.workspace import materialize_if_large


def key_skew(records: DataFrame) -> DataFrame:
    """Return each partition's share of the topic's records, size in bytes, key counts and most frequent key."""
    per_key = records.groupBy(*PARTITION_COLUMNS, "key").agg(
        frequency_count(), F.sum(F.octet_length("value")).alias("bytes")
    )
    per_partition = per_key.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("frequency").alias("records"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
        count_rows_where(F.col("key").isNull()).alias("null_keys"),
        F.count("key").alias("distinct_keys"),
        F.make_valid_utf8(most_frequent_value("key").cast("string")).alias("top_key"),
        max_frequency("key").alias("top_key_records"),
    )
    share = F.col("records") / F.sum("records").over(Window.partitionBy("topic"))
    metric_cols = (
        "value_bytes",
        "null_keys",
        "distinct_keys",
        "top_key",
        "top_key_records",
    )
    return per_partition.select(
        *PARTITION_COLUMNS, "records", share.alias("topic_share"), *metric_cols
    )


def find_stalls(
    records: DataFrame,
    max_idle: timedelta = 2 * MINUTE,
    catch_up: timedelta = 30 * SECOND,
) -> DataFrame:
    """Find gaps over `max_idle` between a partition's records, and count the records within `catch_up` after each."""
    # A stall cannot fit inside a period of length `max_idle`, so only each period's first and last
    # records matter. The window then sorts one row per period, regardless of the partition's volume.
    periods = records.groupBy(
        *PARTITION_COLUMNS, period_index("timestamp", max_idle)
    ).agg(
        F.min("timestamp").alias("stall_end"), F.max("timestamp").alias("last_record")
    )
    previous_timestamp = F.lag("last_record").over(
        Window.partitionBy(*PARTITION_COLUMNS).orderBy("stall_end")
    )
    stalls = periods.select(
        *PARTITION_COLUMNS, previous_timestamp.alias("stall_start"), "stall_end"
    )
    stalls = stalls.filter(F.col("stall_end") > shift_time("stall_start", max_idle))

    # A catch-up interval spans at most two periods of the same length, so the range join becomes an equi-join.
    first_period = period_index("stall_end", catch_up)
    catch_up_periods = materialize_if_large(
        stalls.withColumn("period", F.explode(F.array(first_period, first_period + 1)))
    )
    arrivals = records.select(
        *POSITION_COLUMNS,
        "timestamp",
        period_index("timestamp", catch_up).alias("period")
    )
    return (
        lookup_join(arrivals, catch_up_periods, [*PARTITION_COLUMNS, "period"])
        .filter(
            (F.col("timestamp") >= F.col("stall_end"))
            & (F.col("timestamp") < shift_time("stall_end", catch_up))
        )
        .groupBy(
            *stalls.columns,
            seconds_between("stall_start", "stall_end").alias("stall_seconds")
        )
        .agg(F.count("*").alias("catch_up_records"))
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Return cards whose payments have a null or incorrect record key, or span multiple partitions of a topic."""
    payments = parse_valid_payments(records, "card_id").filter(all_not_null("card_id"))
    per_partition = payments.groupBy(*PARTITION_COLUMNS, "card_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("key").isNull()).alias("unkeyed_records"),
        F.count_if(F.col("key") != F.col("card_id").cast("binary")).alias(
            "miskeyed_records"
        ),
    )
    count_aggs = (
        F.sum(name).alias(name)
        for name in ("records", "unkeyed_records", "miskeyed_records")
    )
    per_card = per_partition.groupBy("topic", "card_id").agg(
        *count_aggs, F.count("*").alias("partitions")
    )
    return per_card.filter(
        (F.col("partitions") > 1)
        | (F.col("unkeyed_records") + F.col("miskeyed_records") > 0)
    )


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose payments have no ordering guarantee because their keys or partitions differ."""
    return audit_keys(read_table(spark, data_dir, "topic_records"))


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition skew caused by keying on card, and each partition's hot key."""
    return key_skew(read_table(spark, data_dir, "topic_records"))


def partition_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals when a partition was idle for over two minutes, and the burst that followed."""
    return find_stalls(read_table(spark, data_dir, "topic_records"))
