"""File maintenance jobs: retention, compaction, and reading an archived CSV mirror."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from swipelake.batches import BATCH_ID
from swipelake.folders import Folder
from swipelake.functions.payments import control_totals
from swipelake.functions.times import HOUR, SECOND, period_index, period_start, utc_date
from swipelake.operators.joins import null_safe_join, lookup_join
from swipelake.operators.messages import to_bronze
from swipelake.schemas import BRONZE, POSITION_COLUMNS, SILVER, extend_schema
from swipelake.sinks.layer import Layer
from swipelake.sinks.numbered import VERSION, NumberedFolders
from swipelake.sinks.sizing import FILE_BYTES, repartition_for_write, physical_row_id
from swipelake.sinks.tables import SnapshotTable
from swipelake.sources.mirror import read_mirror, restore_mirror
from swipelake.sources.tables import read_table
from swipelake.streaming.pipeline import KEEP_BATCHES
from swipelake.workspace import job_folder, materialize


def sink_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keep: int = KEEP_BATCHES,
    batch_length: timedelta = 30 * SECOND,
) -> DataFrame:
    """Write the topic to bronze in 30-second batches, retain the latest 48, and summarize the retained batches.

    All batches are created by a single partitioned write rather than by hundreds of triggers.
    """
    batch_start = period_start("kafka_ts", batch_length).alias("batch_start")
    bronze = to_bronze(read_table(spark, data_dir, "topic_records")).select(
        "*", batch_start
    )
    # The unpartitioned window sorts one row per batch, so it scales with the time range, not the data volume.
    batch_id = F.row_number().over(Window.orderBy("batch_start")) - 1
    batches = materialize(
        bronze.select("batch_start").distinct().withColumn(BATCH_ID, batch_id)
    )

    layer = Layer(job_folder(spark, output) / "bronze", BRONZE, keep=keep)
    layer.backfill(
        lookup_join(bronze, batches, ["batch_start"]),
        scatter=F.xxhash64(*POSITION_COLUMNS),
    )
    retained_batches = layer.read_batches().groupBy(BATCH_ID, batch_start)
    return retained_batches.agg(
        F.count("*").alias("row_count"),
        F.min("kafka_ts").alias("first_kafka_ts"),
        F.max("kafka_ts").alias("last_kafka_ts"),
    )


def compact_by_day(
    layer: Layer, target: Folder, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact a silver layer into files of about `file_bytes`, partitioned by UTC `event_date`.

    Each partition's size is estimated from its share of the rows in each source file. Large partitions are
    written with one task per output file. The source layer is not modified. Returns the compacted data.
    """
    df = layer.read().withColumn("event_date", utc_date("event_time"))
    row_counts = df.groupBy(
        "event_date", "_metadata.file_path", "_metadata.file_size"
    ).count()
    estimated_bytes = (
        F.col("count")
        / F.sum("count").over(Window.partitionBy("file_path"))
        * F.col("file_size")
    )
    sizes = (
        row_counts.withColumn("bytes", estimated_bytes)
        .groupBy("event_date")
        .agg(F.sum("bytes").alias("bytes"))
    )

    table = SnapshotTable(target, extend_schema(layer.schema, event_date=DateType()))
    table.replace(
        repartition_for_write(df, "event_date", sizes, physical_row_id(), file_bytes),
        ["event_date"],
    )
    return table.read()


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write the history as hourly batches, compact them by event date, and return daily totals and file counts."""
    root = job_folder(spark, output)
    hourly_layer = Layer(root / "silver", SILVER)
    history = read_table(spark, data_dir, "silver_history")
    hourly_layer.backfill(
        history.withColumn(BATCH_ID, period_index("kafka_ts", HOUR)), physical_row_id()
    )

    by_day = compact_by_day(hourly_layer, root / "silver_by_day", file_bytes).groupBy(
        "event_date"
    )
    file_counts = by_day.agg(
        F.count_distinct("_metadata.file_path").alias("file_count")
    )
    return null_safe_join(by_day.agg(*control_totals()), file_counts, ["event_date"])


def csv_mirror_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore an archived CSV mirror and return its typed records with their source file names."""
    files = read_table(spark, data_dir, "mirror_files")
    versions = NumberedFolders(job_folder(spark, output) / "raw_csv", VERSION)
    return read_mirror(
        versions.write_next(lambda path: restore_mirror(files, Folder(spark, path)))
    )
