"""Jobs that rebuild layers from the raw payloads stored in bronze, quarantine and silver."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from swipelake.folders import Folder
from swipelake.functions.json import parse_complete_object
from swipelake.operators.messages import (
    PAYMENT_FORMAT,
    MessageFormat,
    parse,
    parse_timestamped_payments,
    to_bronze,
    to_mirror,
    to_quarantine,
    to_silver,
)
from swipelake.operators.versions import deduplicate_records
from swipelake.operators.windows import (
    CARD_MINUTE_WINDOWS,
    amount_measures,
    aggregate_by_window,
)
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.schemas import PAYMENT, POSITION_COLUMNS, extend_schema
from swipelake.sinks.layer import Layer
from swipelake.sinks.topics import Publisher
from swipelake.sources.tables import read_table, stream_table
from swipelake.sources.topics import DEFAULT_TOPIC, EARLIEST, Subscription
from swipelake.streaming.deliveries import Inbox
from swipelake.streaming.pipeline import Pipeline, PipelineSettings
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, deduplicate_stream, run
from swipelake.workspace import job_folder

RETRY_TOPIC = "transactions-retry"

# Message format that also supports producers that renamed the two required fields.
RENAMED_FIELDS_FORMAT = MessageFormat(
    schema=extend_schema(
        PAYMENT, transaction_id=StringType(), occurred_at=StringType()
    ),
    stand_ins={"txn_id": "transaction_id", "event_ts": "occurred_at"},
)

# JSON fields that producers added after the silver schema was defined, and the columns they map to.
_NEW_FIELDS_SCHEMA = "channel string, device struct<id: string, trusted: boolean>"
_NEW_COLUMNS = {
    "channel": "channel",
    "device_id": "device.id",
    "device_trusted": "device.trusted",
}


def _overwrite_layer(df: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the layer in `folder` with `df` and return the persisted data."""
    layer = Layer(folder, df.schema)
    layer.replace(df)
    return layer.read()


def rebuild_layers(
    messages: DataFrame, root: Folder, message_format: MessageFormat = PAYMENT_FORMAT
) -> DataFrame:
    """Rebuild silver and quarantine under `root` from the `value` and `kafka_ts` columns, and return silver.

    The messages are scanned once per table, which is no more expensive than caching and needs no storage.
    """
    _overwrite_layer(
        to_quarantine(parse(messages, message_format.narrowed())), root / "quarantine"
    )
    return _overwrite_layer(to_silver(parse(messages, message_format)), root / "silver")


def bronze_replay_silver(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild silver and quarantine from the deduplicated bronze archive."""
    bronze = deduplicate_records(
        read_table(spark, data_dir, "bronze_archive").drop("key")
    )
    return rebuild_layers(bronze, job_folder(spark, output))


def bronze_replay_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all gold windows from the bronze archive, including the late rows that the stream dropped.

    If the lake's stream will be resumed, use `Pipeline.replay`, which leaves open windows to the stream.
    """
    # Parse first so that deduplication shuffles a few narrow columns instead of full payloads.
    payments = parse_timestamped_payments(
        read_table(spark, data_dir, "bronze_archive"), "card_id", "amount"
    )
    gold = aggregate_by_window(
        payments,
        CARD_MINUTE_WINDOWS,
        amount_measures(),
        distinct_on=[*POSITION_COLUMNS, "amount"],
    )
    return _overwrite_layer(gold, job_folder(spark, output) / "gold")


def quarantine_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    message_format: MessageFormat = RENAMED_FIELDS_FORMAT,
) -> DataFrame:
    """Reprocess quarantined messages with a revised format and recover those that now pass validation.

    Recovered messages are written to silver and returned. The rest are written unchanged to a new quarantine.
    """
    messages = _as_messages(read_table(spark, data_dir, "quarantine_archive"))
    return rebuild_layers(messages, job_folder(spark, output), message_format)


def redrive(
    quarantine: DataFrame,
    message_format: MessageFormat,
    publisher: Publisher,
    root: Folder,
) -> None:
    """Reprocess a quarantine stream's pending messages with a revised format and publish the recovered payments.

    Payments are deduplicated on all 13 fields, so each is published once across repeated rejections and reruns.
    """

    def recover_payments(batch_df: DataFrame) -> DataFrame:
        return to_mirror(parse(_as_messages(batch_df), message_format)).distinct()

    recovery_query, payments = deduplicate_stream(
        quarantine, recover_payments, PAYMENT.names, root, "recovered"
    )
    run(recovery_query)
    run(Query(payments, publisher.sink(root.spark), root / CHECKPOINT_DIR / "redrive"))


def quarantine_redrive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    message_format: MessageFormat = RENAMED_FIELDS_FORMAT,
    servers: str | None = None,
) -> DataFrame:
    """Recover quarantined payments with a revised format and publish them to a retry topic in the standard schema.

    The pipeline can then ingest them into every layer without changes. Each is published once, with only the 13
    payment fields. Uses the broker at `servers` if given, otherwise a file-backed topic. Returns the retry topic's
    messages as the pipeline parses them.
    """
    root = job_folder(spark, output)
    publisher = Publisher.to_broker_or_folder(
        servers, root / "topic", topic=RETRY_TOPIC
    )
    redrive(
        stream_table(spark, data_dir, "quarantine_archive"),
        message_format,
        publisher,
        root,
    )
    return parse(to_bronze(publisher.read_back(spark))).select(
        "key", *PAYMENT.names, "accepted"
    )


def stream_recovery_loop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    message_format: MessageFormat = RENAMED_FIELDS_FORMAT,
    servers: str | None = None,
) -> DataFrame:
    """Re-ingest recoverable payments from the pipeline's own quarantine and return per-layer totals.

    The standard five-layer pipeline reads them from the retry topic, so gold counts a payment only if its window
    is still open. With `servers`, each run ingests the broker's backlog, redrives the quarantine, and ingests again.
    Otherwise, this cycle runs for each hour of the stored topic, and the retry topic is file-backed.
    """
    root = job_folder(spark, output)
    inbox = Inbox(root)
    publisher = Publisher.to_broker_or_folder(
        servers, inbox.topic / "retry", topic=RETRY_TOPIC
    )

    def redrive_quarantine() -> None:
        redrive(pipeline.layers["quarantine"].stream(), message_format, publisher, root)

    if servers:
        subscription = Subscription(
            servers=servers, topic=f"{DEFAULT_TOPIC},{RETRY_TOPIC}", start=EARLIEST
        )
        pipeline = Pipeline(
            spark,
            PipelineSettings(root.path, subscription, trigger=None, keep_batches=None),
        )
        pipeline.run()
        redrive_quarantine()
        pipeline.run()
    else:
        pipeline = build_catch_up_pipeline(root, inbox.topic)
        inbox.after_each = redrive_quarantine
        inbox.replay_hourly(
            stream_table(spark, data_dir, "topic_records"), *pipeline.queries()
        )
    return pipeline.totals()


def _as_messages(quarantine: DataFrame) -> DataFrame:
    return quarantine.select(
        F.col("bad_json").alias("value"), F.col("bad_ingest_ts").alias("kafka_ts")
    )


def with_new_fields(silver: DataFrame) -> DataFrame:
    """Add `channel`, `device_id` and `device_trusted` from the raw payload; null if missing or of the wrong type."""
    parsed_fields = F.explode(
        parse_complete_object("json_str", StructType.fromDDL(_NEW_FIELDS_SCHEMA))
    )
    new_columns = (
        F.col(f"_members.{path}").alias(name) for name, path in _NEW_COLUMNS.items()
    )
    return silver.withColumn("_members", parsed_fields).select(
        *silver.columns, *new_columns
    )


def silver_new_field_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill silver with three fields that producers added later, and return their values for each row."""
    enriched = with_new_fields(read_table(spark, data_dir, "silver_history"))
    silver = _overwrite_layer(enriched, job_folder(spark, output) / "silver")
    return silver.select("txn_id", "card_id", "kafka_ts", *_NEW_COLUMNS)
