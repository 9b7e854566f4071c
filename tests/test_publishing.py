"""Tests for publishing payments to a topic directory."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from swipelake.operators.messages import parse
from swipelake.plans.ingest.publishing import keyed_publish, stream_outbox_publish
from swipelake.schemas import PAYMENT, POSITION_COLUMNS
from swipelake.sinks.topics import Publisher
from swipelake.sources.tables import read_table
from swipelake.sources.topics import read_records
from tests.compare import assert_rows, rows
from tests.samples import append_to_table, make_df


def test_published_messages_round_trip_to_source_rows(spark, any_tables):
    published_df = keyed_publish(spark, any_tables)
    payments_df = read_table(spark, any_tables, "outgoing_payments")
    assert_rows(parse(published_df).select(*PAYMENT.names), rows(payments_df))

    partition_by_key = {}
    for topic, partition, key, value in rows(published_df):
        assert (topic, key) == ("transactions", json.loads(value)["card_id"])
        assert partition in range(3)
        assert key is None or partition_by_key.setdefault(key, partition) == partition


def test_partition_count_is_configurable_and_files_are_gzipped(
    spark, sample_dir, output
):
    published_df = keyed_publish(spark, sample_dir, output, partitions=7)
    assert_rows(
        published_df.select("partition").distinct(),
        [(partition,) for partition in range(7)],
    )
    files = Path(output).glob("**/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(1).compression for file in files
    } == {"GZIP"}


def test_offsets_increase_even_after_empty_send(spark, folder):
    for txn_ids in (["first", "first"], [], ["second"]):
        Publisher(folder.path, partitions=1).send(
            make_df(spark, PAYMENT, [{"txn_id": txn_id} for txn_id in txn_ids])
        )
    published_rows = rows(
        parse(read_records(folder)).select(*POSITION_COLUMNS, "txn_id").distinct()
    )
    assert [txn_id for *_, txn_id in published_rows] == ["first", "first", "second"]


def test_outbox_publishes_each_payment_once(spark, tmp_path, output):
    for txn_id in ("first", "second"):
        data_dir = append_to_table(tmp_path, "outgoing_payments", [{"txn_id": txn_id}])
        stream_outbox_publish(spark, data_dir, output)
    assert_rows(
        stream_outbox_publish(spark, data_dir, output).select("txn_id"),
        [("first",), ("second",)],
    )
