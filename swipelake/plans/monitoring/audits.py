"""Audits of consumer-facing layers: gold-to-silver reconciliation and CSV mirror consistency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.functions.times import shift_time
from swipelake.operators.ordered import with_previous
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    Windows,
    amount_measures,
    aggregate_by_window,
)
from swipelake.plans.ingest.layers import replay_pipeline
from swipelake.sources.tables import read_table
from swipelake.workspace import job_folder, materialize_if_large

# Archived mirror files are named raw_DATE_TIME_BATCH.csv.
_BATCH_ID_PATTERN = r"_(\d+)\.csv\z"


def compare_gold(
    gold: DataFrame,
    silver: DataFrame,
    watermark: Column,
    window_config: Windows = CARD_MINUTE_WINDOWS,
) -> DataFrame:
    """Return closed windows whose payment counts differ between gold and silver, with the totals of both.

    Multiple gold rows for the same window are summed.
    """
    keys = [*window_config.keys, "window_start", "window_end"]

    def select_totals(df: DataFrame, layer: str) -> DataFrame:
        return df.select(*keys, "txn_count", "sum_amount").toDF(
            *keys, f"{layer}_count", f"{layer}_amount"
        )

    def sum_totals(layer: str) -> list[Column]:
        count = F.coalesce(F.sum(f"{layer}_count"), F.lit(0))
        return [
            count.alias(f"{layer}_count"),
            F.sum(f"{layer}_amount").alias(f"{layer}_amount"),
        ]

    expected = aggregate_by_window(silver, window_config, amount_measures()).filter(
        F.col("window_end") <= watermark
    )
    combined = select_totals(expected, "silver").unionByName(
        select_totals(gold, "gold"), allowMissingColumns=True
    )
    comparison = combined.groupBy(*keys).agg(*sum_totals("silver"), *sum_totals("gold"))
    return comparison.filter(F.col("silver_count") != F.col("gold_count"))


def audit_mirror(files: DataFrame) -> DataFrame:
    """Return archived mirror batches that are duplicated or follow a gap in batch IDs.

    `contents` is the number of distinct file contents in a batch: 1 means the extra copies can be ignored.
    Files without a batch ID in their name are grouped under a null `batch_id`.
    """
    batch_id = (
        F.regexp_extract("file_name", _BATCH_ID_PATTERN, 1)
        .try_cast("bigint")
        .alias("batch_id")
    )
    batches = files.groupBy(batch_id).agg(
        F.count("*").alias("files"),
        F.count_distinct(F.sha2("csv_text", 256)).alias("contents"),
        F.max(F.struct("modified_at", "file_name"))["file_name"].alias("newest_file"),
    )
    missing_count = F.coalesce(
        F.col("batch_id") - F.col("previous.batch_id") - 1, F.lit(0)
    )
    audited = with_previous(materialize_if_large(batches), [], ["batch_id"]).withColumn(
        "missing_before", missing_count
    )
    has_issue = (
        (F.col("files") > 1)
        | (F.col("missing_before") > 0)
        | F.col("batch_id").isNull()
    )
    return audited.filter(has_issue).drop("previous")


def gold_completeness_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the topic hour by hour and list the gold windows that closed before all their payments arrived."""
    layers = replay_pipeline(
        job_folder(spark, output), data_dir, "silver", "gold"
    ).layers
    silver = layers["silver"].read()
    watermark = silver.agg(
        shift_time(F.max("event_time"), -CARD_MINUTE_WINDOWS.lateness)
    ).scalar()
    return compare_gold(layers["gold"].read(), silver, watermark)


def gold_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored gold windows that are under- or overcounted due to late rows or missing or duplicate batches.

    Gold is audited as consumers see it, without deduplication. Windows after its latest one may still be open.
    """
    gold, silver = (
        read_table(spark, data_dir, name) for name in ("gold_history", "silver_history")
    )
    return compare_gold(gold, silver, gold.agg(F.max("window_end")).scalar())


def csv_mirror_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or missing batches in the archived CSV mirror before it is aggregated downstream."""
    return audit_mirror(read_table(spark, data_dir, "mirror_archive"))
