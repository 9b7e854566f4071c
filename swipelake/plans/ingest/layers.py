"""Jobs that stream a topic into one or all of the five layers."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.folders import Folder
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import stream_table, table_folder
from swipelake.sources.topics import EARLIEST, Subscription
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.pipeline import (
    LAYERS,
    TRIGGER,
    Pipeline,
    PipelineSettings,
    print_batches,
    to_preview,
)
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run
from swipelake.workspace import job_folder


def build_catch_up_pipeline(
    root: Folder, topic: Folder | str, *layers: str, **subscription
) -> Pipeline:
    """Build a pipeline that processes a topic directory's backlog, retains every batch, and then stops.

    Reads from the earliest offsets by default. Keyword arguments are passed to `Subscription`.
    """
    settings = PipelineSettings(
        output=root.path,
        subscription=Subscription(
            folder=str(topic), **{"start": EARLIEST, **subscription}
        ),
        trigger=None,
        keep_batches=None,
        layers=layers or LAYERS,
    )
    return Pipeline(root.spark, settings)


def replay_pipeline(root: Folder, data_dir: str, *layers: str) -> Pipeline:
    """Replay the stored topic into the layers, one arrival hour at a time, and return the pipeline."""
    inbox = Inbox(root)
    pipeline = build_catch_up_pipeline(root, inbox.topic, *layers)
    inbox.replay_hourly(
        stream_table(root.spark, data_dir, "topic_records"), *pipeline.queries()
    )
    return pipeline


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, layer: str
) -> DataFrame:
    pipeline = build_catch_up_pipeline(
        job_folder(spark, output), table_folder(spark, data_dir, "topic_records"), layer
    )
    pipeline.run()
    return pipeline.layers[layer].read()


def medallion_stream_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the topic into bronze, quarantine, silver, gold and a CSV mirror, and return per-layer totals."""
    subscription = Subscription(
        folder=table_folder(spark, data_dir, "topic_records").path, start=EARLIEST
    )
    pipeline = Pipeline(
        spark,
        PipelineSettings(job_folder(spark, output).path, subscription, trigger=None),
    )
    pipeline.run()
    return pipeline.totals()


def bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest every record, valid or not, with its topic, partition and offset for audit and replay."""
    return _ingest(spark, data_dir, output, "bronze")


def quarantine_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that are malformed or missing `txn_id` or `event_ts` instead of dropping them."""
    return _ingest(spark, data_dir, output, "quarantine")


def silver_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest accepted messages as typed payments, keeping duplicates and rows with unparseable timestamps."""
    return _ingest(spark, data_dir, output, "silver")


def gold_card_minute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payment count and the sum, mean and max amount per card for each closed one-minute window.

    A window closes when the maximum event time across all cards is five minutes past its end (the watermark).
    The topic's last few windows therefore remain in checkpointed state for the next run.
    """
    return _ingest(spark, data_dir, output, "gold")


def csv_mirror_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export accepted payments to a human-readable CSV mirror.

    The mirror trims strings and doesn't distinguish empty strings from nulls, so use bronze for replays.
    """
    return _ingest(spark, data_dir, output, "raw_csv")


def silver_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, show: bool = False
) -> DataFrame:
    """Stream a compact preview of accepted payments; if `show` is set, also print ten rows per batch."""
    root = job_folder(spark, output)
    preview = to_preview(stream_table(spark, data_dir, "topic_records"))
    layer = Layer(root / "preview", preview.schema)
    console_queries = (
        [print_batches(preview, root / CHECKPOINT_DIR / "display")] if show else []
    )
    run(Query(preview, layer, root / CHECKPOINT_DIR / "preview"), *console_queries)
    return layer.read()


def live_topic_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    servers: str | None = None,
    trigger: str = TRIGGER,
    stop_when_idle: bool = False,
) -> DataFrame:
    """Run the five-layer pipeline with production settings: latest offsets, 30-second trigger, 48-batch retention.

    Consumes the topic from the broker at `servers` until stopped or, with `stop_when_idle`, until a trigger
    finds no new data. Without a broker, consumes the stored topic instead. That topic is static, so it is
    read from the earliest offsets and the job always stops when idle. Returns per-layer totals.
    """
    file_subscription = Subscription(
        folder=table_folder(spark, data_dir, "topic_records").path, start=EARLIEST
    )
    settings = PipelineSettings(
        output=job_folder(spark, output).path,
        subscription=Subscription(servers=servers) if servers else file_subscription,
        trigger=trigger,
        stop_when_idle=stop_when_idle or not servers,
    )
    pipeline = Pipeline(spark, settings)
    pipeline.run()
    return pipeline.totals()
