"""Message quality reports: rejection reasons, schema drift and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.json import (
    json_type_codes,
    json_type_name,
    parse_marked_members,
    members,
)
from swipelake.functions.times import utc_date
from swipelake.operators.messages import PAYMENT_FORMAT, parse_valid_payments, parse
from swipelake.schemas import PAYMENT
from swipelake.sources.tables import read_table


def _occurrence_aggs(time_col: str, count_col: str) -> list[Column]:
    """Return aggregates for the row count, aliased as `count_col`, and the earliest and latest `time_col`."""
    return [
        F.count("*").alias(count_col),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    ]


def _merge_occurrence_aggs(count_col: str) -> list[Column]:
    """Return aggregates that merge partial results from `_occurrence_aggs`."""
    return [
        F.sum(count_col).alias(count_col),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def with_reason(quarantine: DataFrame) -> DataFrame:
    """Add the first matching rejection `reason` to each quarantined message."""
    payload = F.col("bad_json")
    is_missing_id = F.col("txn_id").isNull()
    is_missing_ts = F.col("event_ts").isNull()
    reason = (
        F.when(payload.isNull(), "tombstone")
        .when(F.btrim(payload, F.lit(" \t\r\n")) == "", "blank")
        .when(members(payload).isNull(), "malformed")
        .when(is_missing_id & is_missing_ts, "missing_both")
        .when(is_missing_id, "missing_txn_id")
        .when(is_missing_ts, "missing_event_ts")
        .otherwise("acceptable")
    )
    parsed = parse(quarantine.withColumn("value", payload), PAYMENT_FORMAT.narrowed())
    return parsed.select(*quarantine.columns, reason.alias("reason"))


def count_reasons(quarantine: DataFrame) -> DataFrame:
    """Return the message count, share of the daily total and first/last seen times per UTC day and reason."""
    grouped = with_reason(quarantine).groupBy(
        utc_date("bad_ingest_ts").alias("day"), "reason"
    )
    counts = grouped.agg(*_occurrence_aggs("bad_ingest_ts", "row_count"))
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("day"))
    return counts.select(
        "day", "reason", "row_count", share.alias("share"), "first_seen", "last_seen"
    )


def field_usage(records: DataFrame) -> DataFrame:
    """Return the message count and first/last seen times per top-level field name and JSON type."""
    payload = F.col("value").cast("string")
    marked_names = F.map_keys("marked")
    # `parse_marked_members` alters field names that contain quotes, so those rare messages are reparsed.
    quoted_names = F.when(
        F.array_join(marked_names, "").rlike("[\"']"), F.map_keys(members(payload))
    )
    # Messages have few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = (
        records.withColumn("marked", F.explode(F.array(parse_marked_members(payload))))
        .groupBy(
            marked_names.alias("names"),
            quoted_names.alias("quoted_names"),
            json_type_codes("marked").alias("codes"),
        )
        .agg(*_occurrence_aggs("timestamp", "messages"))
        .withColumn(
            "names",
            F.coalesce(
                "quoted_names",
                F.transform("names", lambda name: F.substr(name, F.lit(2))),
            ),
        )
        .withColumn("repeats", F.size("names") > F.size(F.array_distinct("names")))
    )
    # If a message has duplicate field names, keep the last occurrence.
    position = F.col("index") + 1
    has_later_duplicate = F.array_contains(
        F.slice("names", position + 1, F.size("names")), F.col("field_name")
    )
    return (
        schema_counts.select("*", F.posexplode("names").alias("index", "field_name"))
        .filter(~(F.col("repeats") & has_later_duplicate))
        .groupBy(
            "field_name",
            json_type_name(F.substr("codes", position, F.lit(1))).alias("kind"),
        )
        .agg(*_merge_occurrence_aggs("messages"))
        .withColumn("in_schema", F.col("field_name").isin(PAYMENT.names))
    )


def profile_timestamp_formats(records: DataFrame) -> DataFrame:
    """Count accepted messages and unparseable timestamps per `event_ts` format (`spelling`, digits masked as 9)."""
    ts_format = F.translate("event_ts", "012345678", "9" * 9).alias("spelling")
    unparseable_count = F.count_if(F.col("event_time").isNull()).alias("unreadable")
    return (
        parse_valid_payments(records)
        .groupBy(ts_format)
        .agg(*_occurrence_aggs("timestamp", "messages"), unparseable_count)
    )


def find_duplicate_payments(records: DataFrame) -> DataFrame:
    """Return each `txn_id` accepted more than once, classified as 'retry' if all fields match, else 'conflict'."""
    accepted = parse(records).filter("accepted")
    versions = accepted.groupBy(*PAYMENT.names).agg(
        *_occurrence_aggs("timestamp", "records")
    )
    payments = versions.groupBy("txn_id").agg(
        F.count("*").alias("versions"), *_merge_occurrence_aggs("records")
    )
    duplicate_type = (
        F.when(F.col("versions") == 1, "retry").otherwise("conflict").alias("kind")
    )
    return payments.filter(F.col("records") > 1).select(
        "txn_id", "records", "versions", duplicate_type, "first_seen", "last_seen"
    )


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of quarantined messages by rejection reason."""
    return count_reasons(read_table(spark, data_dir, "quarantine_archive"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers actually send, and when each first appeared."""
    return field_usage(read_table(spark, data_dir, "topic_records"))


def event_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamp formats that producers use, and which fail to parse and so exclude payments from gold."""
    return profile_timestamp_formats(read_table(spark, data_dir, "topic_records"))


def repeated_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments and distinguish retries from conflicting versions."""
    return find_duplicate_payments(read_table(spark, data_dir, "topic_records"))
