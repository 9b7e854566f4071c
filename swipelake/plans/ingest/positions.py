"""Jobs that control a consumer's starting offsets and batch size limit."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipelake.operators.joins import lookup_join
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.schemas import PARTITION_COLUMNS, POSITION_COLUMNS
from swipelake.sinks.layer import BATCH_ID
from swipelake.sources.tables import read_table, table_folder
from swipelake.sources.topics import LATEST, offset_ranges, offsets_as_json
from swipelake.streaming.deliveries import DELIVERY, Inbox
from swipelake.workspace import job_folder, materialize


def stream_start_latest(
    spark: SparkSession, data_dir: str, output: str | None = None, start: str = LATEST
) -> DataFrame:
    """Start a new consumer on a topic with a backlog, stop it, and restart it after more records arrive.

    The lower half of each partition's offsets is the backlog. Bronze receives exactly the upper
    half: "latest" is resolved only once, so records that arrive during downtime are not skipped.
    """
    root = job_folder(spark, output)
    records = read_table(spark, data_dir, "topic_records")
    with_ranges = lookup_join(
        records, materialize(offset_ranges(records)), PARTITION_COLUMNS
    )
    is_after_backlog = F.col("offset") - F.col("least_offset") > F.col(
        "greatest_offset"
    ) - F.col("offset")

    inbox = Inbox(root)
    pipeline = build_catch_up_pipeline(root, inbox.topic, "bronze", start=start)
    for delivery in inbox.split(
        with_ranges.withColumn(DELIVERY, is_after_backlog.cast("int"))
    ).values():
        inbox.deliver(delivery)
        pipeline.run()
    inbox.clear()
    return pipeline.layers["bronze"].read()


def get_resume_offsets(records: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each topic partition's `start_offset` after the archive and the count of `expired_offsets` since."""
    archived = offset_ranges(archive).select(
        *PARTITION_COLUMNS, (F.col("greatest_offset") + 1).alias("next_offset")
    )
    start_offset = F.coalesce("next_offset", "least_offset")
    expired_count = F.greatest(F.col("least_offset") - start_offset, F.lit(0))
    return (
        offset_ranges(records)
        .join(archived, list(PARTITION_COLUMNS), "left")
        .select(
            *PARTITION_COLUMNS,
            start_offset.alias("start_offset"),
            expired_count.alias("expired_offsets")
        )
    )


def stream_resume_after_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Resume bronze after the last archived offsets and report records read and expired offsets per partition."""
    records = read_table(spark, data_dir, "topic_records")
    resume_offsets = materialize(
        get_resume_offsets(records, read_table(spark, data_dir, "bronze_archive"))
    )
    pipeline = build_catch_up_pipeline(
        job_folder(spark, output),
        table_folder(spark, data_dir, "topic_records"),
        "bronze",
        start=offsets_as_json(resume_offsets),
        fail_on_data_loss=fail_on_data_loss,
    )
    pipeline.run()

    bronze = pipeline.layers["bronze"].read()
    partition_stats = bronze.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("records_read"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return (
        resume_offsets.join(partition_stats, list(PARTITION_COLUMNS), "left")
        .fillna({"records_read": 0})
        .select(
            *PARTITION_COLUMNS,
            "start_offset",
            "records_read",
            "first_offset",
            "last_offset",
            "expired_offsets"
        )
    )


def stream_ingest_cap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cap: int | None = None,
) -> DataFrame:
    """Process a backlog in batches of at most `cap` records and return each record's batch ID.

    `cap` defaults to one fifth of the backlog.
    """
    if cap is None:
        cap = max(
            math.ceil(read_table(spark, data_dir, "topic_records").count() / 5), 1
        )
    topic = table_folder(spark, data_dir, "topic_records")
    pipeline = build_catch_up_pipeline(
        job_folder(spark, output), topic, "bronze", max_records_per_batch=cap
    )
    pipeline.run()
    return pipeline.layers["bronze"].read_batches().select(*POSITION_COLUMNS, BATCH_ID)
