"""Tests for how often a batch is scanned when writing the layers. All messages, valid or malformed, are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import Observation

from swipelake.operators.messages import parse, to_bronze, to_quarantine, to_silver
from swipelake.plans.ingest.layers import build_catch_up_pipeline
from swipelake.plans.maintenance.replay import stream_recovery_loop
from swipelake.sinks import sizing
from swipelake.sinks.layer import Layer
from swipelake.sinks.sizing import (
    BatchSize,
    batch_size_agg,
    measure_batch,
    estimate_row_bytes,
)
from swipelake.sources.tables import read_table
from tests.compare import assert_rows, rows
from tests.reads import RowsReadCounter
from tests.samples import make_message

MESSAGES_WITH_NULLS = [
    None,
    make_message(card_id=None),
    make_message(amount=None),
    make_message(txn_id=None),
    make_message(event_ts=None),
]


@pytest.mark.parametrize("count", [0, 10])
def test_batch_is_not_reread_to_measure_size(spark, folder, count):
    df = spark.range(count)
    layer = Layer(folder, df.schema)
    rows_read = RowsReadCounter(spark)
    layer.write_batch(df, 0)
    assert rows_read.total() == 2 * count
    assert (layer.read().count(), layer.has_batches()) == (count, count > 0)


def test_measure_batch_falls_back_to_scan_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_REPORT_SECONDS", 0)
    df = spark.range(10)
    pending_observation = Observation()
    df.observe(pending_observation, batch_size_agg(estimate_row_bytes(df)))
    assert measure_batch(df, estimate_row_bytes(df), pending_observation) == BatchSize(
        rows=10, bytes=80
    )


def test_recovery_loop_avoids_full_scans_for_sizing_and_sparse_rejects(
    spark, topic, output
):
    topic.send(*[make_message()] * 99, "broken")
    rows_read = RowsReadCounter(spark)
    stream_recovery_loop(spark, topic.data_dir, output)
    full_scans = ("delivery", "parse", "gold", "bronze", "silver", "raw_csv")
    reject_scans = ("quarantine", "recovery")
    assert rows_read.total() == 100 * len(full_scans) + len(reject_scans)


@pytest.mark.parametrize(
    "values",
    [
        [*MESSAGES_WITH_NULLS, "", b"\xff", *[make_message(txn_id="again")] * 9],
        [*MESSAGES_WITH_NULLS, *["broken"] * 50],
        [None, None],
        [make_message()],
    ],
    ids=["few rejects", "mostly rejects", "only rejects", "no rejects"],
)
def test_routes_every_record_to_silver_or_quarantine_at_any_reject_rate(
    spark, folder, topic, values
):
    topic.send(*values)
    records_df = read_table(spark, topic.data_dir, "topic_records")
    job = build_catch_up_pipeline(folder / "lake", topic.path, "silver", "quarantine")
    (query,) = job.queries()
    for _attempt in range(2):
        query.sink.write_batch(records_df, 0)
    for layer_name, transform in (("silver", to_silver), ("quarantine", to_quarantine)):
        expected = rows(transform(parse(to_bronze(records_df))))
        assert_rows(job.layers[layer_name].read(), expected)
        assert job.layers[layer_name].has_batches() == bool(expected)
    assert not list(Path(folder.path).glob("**/_draft-*"))
