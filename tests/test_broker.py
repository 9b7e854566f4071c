"""Tests for the Kafka source and sink, using a fake Spark connector that stores its topics in a file."""

import json
from pathlib import Path

import pytest
from pyspark.sql import datasource
from pyspark.sql import functions as F

from swipelake.plans.ingest.layers import live_topic_ingest
from swipelake.plans.ingest.publishing import keyed_publish, stream_outbox_publish
from swipelake.plans.maintenance.replay import (
    RETRY_TOPIC,
    quarantine_redrive,
    stream_recovery_loop,
)
from swipelake.sinks import topics as topic_sinks
from swipelake.sources import topics as topic_sources
from swipelake.sources.topics import Subscription, broker_options
from swipelake.streaming import pipeline
from swipelake.streaming.pipeline import Pipeline, PipelineSettings
from swipelake.streaming.queries import running
from tests.compare import assert_rows
from tests.samples import utc_time, make_message, append_to_table


def make_fake_connector(topic_file: Path) -> type[datasource.DataSource]:
    """Build a fake Kafka data source. The classes are local so that Spark pickles them by value for its workers."""
    arrival_time = utc_time("10:00:00")

    def load_messages() -> list:
        return (
            json.loads(topic_file.read_text())["messages"]
            if topic_file.exists()
            else []
        )

    def read_records(topics: str) -> list[tuple]:
        messages = enumerate(
            entry for entry in load_messages() if entry[0] in topics.split(",")
        )
        return [
            (key.encode(), value.encode(), topic, 0, offset, arrival_time, 0)
            for offset, (topic, key, value) in messages
        ]

    class Connector(datasource.DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return Reader(self.options["subscribe"])

        def simpleStreamReader(self, schema):
            return StreamReader(
                self.options["subscribe"], self.options["startingOffsets"]
            )

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

    class Reader(datasource.DataSourceReader):
        def __init__(self, topic):
            self.topic = topic

        def read(self, partition):
            return iter(read_records(self.topic))

    class StreamReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, topic, starting_offsets):
            self.topic = topic
            self.first_offset = (
                len(read_records(topic)) if starting_offsets == "latest" else 0
            )

        def initialOffset(self):
            return {"offset": self.first_offset}

        def read(self, start):
            end = {"offset": len(read_records(self.topic))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(read_records(self.topic)[start["offset"] : end["offset"]])

    class Writer(datasource.DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            if messages := [
                (self.options["topic"], row.key.decode(), row.value.decode())
                for row in rows
            ]:
                topic_file.write_text(
                    json.dumps(
                        {
                            "options": self.options,
                            "messages": load_messages() + messages,
                        }
                    )
                )
            return datasource.WriterCommitMessage()

    return Connector


@pytest.fixture
def topic_file(spark, tmp_path, monkeypatch) -> Path:
    path = tmp_path / "topic.json"
    connector = make_fake_connector(path)
    spark.dataSource.register(connector)
    for module in (topic_sources, topic_sinks):
        monkeypatch.setattr(module, "BROKER_FORMAT", connector.name())
    return path


def test_payments_published_to_broker_are_ingested_into_layers(
    spark, tmp_path, topic_file, output
):
    times = ("2025-01-01T10:00:00Z", "2025-01-01T10:10:00Z", None)
    payments = [
        {"txn_id": "t", "event_ts": time, "card_id": "a", "amount": 2.0}
        for time in times
    ]
    published_df = keyed_publish(
        spark,
        append_to_table(tmp_path, "outgoing_payments", payments),
        servers="broker:9092",
    )
    assert_rows(published_df.select("topic", "key"), 3 * [("transactions", "a")])
    producer_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "transactions",
        "kafka.compression.type": "gzip",
    }
    assert (
        json.loads(topic_file.read_text())["options"].items()
        >= producer_options.items()
    )

    job = Pipeline(
        spark,
        PipelineSettings(output, Subscription(servers="broker:9092", start="earliest")),
    )
    with running(job.queries(), trigger="100 milliseconds") as active_queries:
        for query in active_queries:
            query.processAllAvailable()
    expected_counts = [
        ("bronze", 3),
        ("quarantine", 1),
        ("silver", 2),
        ("raw_csv", 2),
        ("gold", 1),
    ]
    assert_rows(job.totals().select("layer", "row_count"), expected_counts)


def test_outbox_and_redrive_publish_to_broker(spark, tmp_path, topic_file):
    append_to_table(tmp_path, "outgoing_payments", [{"txn_id": "new", "card_id": "a"}])
    drifted_message = make_message(txn_id="recovered").replace(
        "txn_id", "transaction_id"
    )
    data_dir = append_to_table(
        tmp_path, "quarantine_archive", 2 * [(drifted_message, utc_time("10:00:00"))]
    )
    cases = (stream_outbox_publish, "new", "transactions"), (
        quarantine_redrive,
        "recovered",
        RETRY_TOPIC,
    )
    for job, txn_id, topic in cases:
        assert_rows(
            job(spark, data_dir, servers="broker:9092").select("txn_id"), [(txn_id,)]
        )
        assert json.loads(topic_file.read_text())["options"]["topic"] == topic


def test_recovery_loop_ingests_payment_with_renamed_field_once_via_broker(
    spark, topic_file, output
):
    drifted_message = make_message(txn_id="recovered").replace(
        "txn_id", "transaction_id"
    )
    messages = [
        ("transactions", "a", value)
        for value in (make_message(), drifted_message, drifted_message, "broken")
    ]
    topic_file.write_text(json.dumps({"messages": messages}))
    for _ in range(2):
        totals_df = stream_recovery_loop(
            spark, "unused", output, servers="broker:9092"
        ).select("layer", "row_count")
        assert_rows(
            totals_df,
            [
                ("bronze", 5),
                ("quarantine", 3),
                ("silver", 2),
                ("raw_csv", 2),
                ("gold", 0),
            ],
        )


def test_live_ingest_skips_backlog_and_applies_trigger_and_retention(
    spark, topic_file, output, monkeypatch
):
    def write_topic(*txn_ids: str) -> None:
        temp_file = topic_file.with_suffix(".draft")
        messages = [
            ("transactions", "a", make_message(txn_id=txn_id)) for txn_id in txn_ids
        ]
        temp_file.write_text(json.dumps({"messages": messages}))
        temp_file.replace(topic_file)

    def run_with_short_trigger(*queries, trigger, stop_when_idle):
        assert (trigger, stop_when_idle) == ("30 seconds", False)
        with running(queries, "100 milliseconds") as active_queries:
            for txn_ids in (["backlog"], ["backlog", "live"]):
                write_topic(*txn_ids)
                for query in active_queries:
                    query.processAllAvailable()
        layers.update(queries[0].sink.layers)

    layers = {}
    write_topic("backlog")
    monkeypatch.setattr(pipeline, "run", run_with_short_trigger)
    live_topic_ingest(spark, "unused", output, servers="broker:9092")
    silver = layers["silver"]
    assert_rows(silver.read().select("txn_id"), [("live",)])
    silver.backfill(
        silver.read().selectExpr("*", "explode(sequence(100, 149)) AS batch_id"),
        F.lit(0),
    )
    assert silver.batch_ids() == list(range(102, 150))


def test_live_ingest_without_broker_drains_stored_topic_and_stops(spark, topic):
    topic.send(make_message("10:00:00"), make_message("10:06:00"), "broken")
    totals_df = live_topic_ingest(
        spark, topic.data_dir, trigger="200 milliseconds"
    ).select("layer", "row_count")
    assert_rows(
        totals_df,
        [("bronze", 3), ("quarantine", 1), ("silver", 2), ("raw_csv", 2), ("gold", 1)],
    )


def test_default_subscription_starts_at_latest_tolerates_data_loss_and_has_no_rate_limit():
    options = broker_options(Subscription())
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert "maxOffsetsPerTrigger" not in options


def test_subscription_settings_map_to_connector_options():
    settings = {
        "fail_on_data_loss": True,
        "max_records_per_batch": 50,
        "options": {"minPartitions": "64"},
    }
    subscription = Subscription(None, "a:1,b:2", "refunds", "earliest", **settings)
    expected = {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "refunds",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "50",
        "minPartitions": "64",
    }
    assert broker_options(subscription).items() >= expected.items()
