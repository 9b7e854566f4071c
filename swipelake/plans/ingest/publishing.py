"""Jobs that publish outgoing payments to a topic."""

from pyspark.sql import DataFrame, SparkSession

from swipelake.operators.messages import parse, to_bronze
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.schemas import PAYMENT
from swipelake.sinks.topics import PARTITIONS, Publisher
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.queries import CHECKPOINT_DIR, Query, run
from swipelake.workspace import job_folder


def keyed_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    partitions: int = PARTITIONS,
    servers: str | None = None,
) -> DataFrame:
    """Publish every outgoing payment as a JSON message keyed by card, and return the topic's records.

    Uses the broker at `servers` if given, otherwise a file-backed topic with the given number of `partitions`.
    """
    publisher = Publisher.to_broker_or_folder(
        servers, job_folder(spark, output) / "topic", partitions=partitions
    )
    publisher.send(read_table(spark, data_dir, "outgoing_payments"))
    return to_bronze(publisher.read_back(spark)).select(
        "topic", "partition", "key", "value"
    )


def stream_outbox_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    servers: str | None = None,
) -> DataFrame:
    """Incrementally publish the outgoing payments added since the last run, so none is sent twice.

    Uses the broker at `servers` if given, otherwise a file-backed topic. Returns the key and payment fields of
    every message on the topic, as parsed by a consumer.
    """
    root = job_folder(spark, output)
    publisher = Publisher.to_broker_or_folder(servers, root / "topic")
    payments = stream_table(spark, data_dir, "outgoing_payments")
    run(Query(payments, publisher.sink(spark), root / CHECKPOINT_DIR / "outbox"))
    return parse(to_bronze(publisher.read_back(spark))).select("key", *PAYMENT.names)


def publish_to_gold(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish the outgoing payments, consume them and write gold."""
    root = job_folder(spark, output)
    topic = root / "topic"
    Publisher(topic.path).send(read_table(spark, data_dir, "outgoing_payments"))
    pipeline = build_catch_up_pipeline(root, topic, "quarantine", "gold")
    pipeline.run()
    return pipeline.layers["gold"].read()
