"""Estimate ingest batch and layer sizes to tune the trigger interval, batch size limit and retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swipelake.functions.times import SECOND, period_index
from swipelake.sources.tables import read_table
from swipelake.streaming.pipeline import KEEP_BATCHES


def sweep_triggers(
    records: DataFrame,
    trigger_seconds: Sequence[int] = (10, 30, 60, 300),
    retained_batches: int = KEEP_BATCHES,
) -> DataFrame:
    """Return the count and size of non-empty batches per trigger interval, and the peak bytes retained.

    Retention covers `retained_batches` consecutive batches. Bytes are uncompressed message sizes.
    A batch size limit below `peak_records` causes a backlog.
    """
    per_second = records.groupBy(period_index("timestamp", SECOND).alias("second")).agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("bytes"),
    )
    batch_start = (F.col("second") - F.pmod("second", "trigger_seconds")).alias(
        "batch_start"
    )
    batches = (
        per_second.withColumn(
            "trigger_seconds", F.explode(F.lit(list(trigger_seconds)))
        )
        .groupBy("trigger_seconds", batch_start)
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
    )
    # The window sorts one row per batch, so it scales with the time range rather than the record volume.
    retention = (
        Window.partitionBy("trigger_seconds")
        .orderBy("batch_start")
        .rowsBetween(1 - retained_batches, Window.currentRow)
    )
    return (
        batches.withColumn("kept_bytes", F.sum("bytes").over(retention))
        .groupBy("trigger_seconds")
        .agg(
            F.count("*").alias("batches"),
            F.avg("records").alias("mean_records"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
            F.max("kept_bytes").alias("peak_kept_bytes"),
        )
    )


def trigger_interval_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate batch and retained layer sizes for trigger intervals of 10, 30, 60 and 300 seconds."""
    return sweep_triggers(read_table(spark, data_dir, "topic_records"))
