"""Tests for the read volume and output of a bronze replay. All messages are synthetic, including malformed ones."""

from pathlib import Path

import pytest

from swipelake.operators.messages import parse, to_quarantine, to_silver
from swipelake.operators.windows import Windows, to_gold
from swipelake.plans.ingest.drills import lake_replay_repair
from swipelake.schemas import SILVER
from swipelake.sources.topics import EARLIEST, Subscription
from swipelake.streaming.pipeline import Pipeline, PipelineSettings
from tests.compare import assert_rows, rows
from tests.reads import RowsReadCounter
from tests.samples import make_message


@pytest.fixture
def lake(spark, topic, output):
    """Provide a helper that ingests messages and returns the stopped pipeline."""

    def ingest(*values: str | bytes | None, **settings) -> Pipeline:
        topic.send(*values)
        source = Subscription(str(topic.path), start=EARLIEST)
        job = Pipeline(
            spark,
            PipelineSettings(
                output, source, trigger=None, keep_batches=None, **settings
            ),
        )
        job.run()
        return job

    return ingest


def test_replay_reads_bronze_once(spark, lake):
    job = lake(*[make_message()] * 39, make_message("10:06:00"), *["broken"] * 10)
    read_counter = RowsReadCounter(spark)
    job.replay()
    bronze_rows = 50
    quarantine_rows = 10
    silver_rows = 40
    checkpoint_lines = 3
    assert (
        read_counter.total()
        == bronze_rows + quarantine_rows + silver_rows + checkpoint_lines
    )


def test_repair_totals_read_each_stored_batch_once(spark, topic, output):
    topic.send(*[make_message()] * 9, "broken")
    topic.send(make_message(), arrival="11:00:00")
    totals_df = lake_replay_repair(spark, topic.data_dir, output)
    read_counter = RowsReadCounter(spark)
    assert len(totals_df.collect()) == 20
    bronze_rows = 10 + 1
    csv_rows = 9 + 1
    silver_rows = 3 * 9 + 1
    quarantine_rows = 3 * 1
    assert (
        read_counter.total() == bronze_rows + csv_rows + silver_rows + quarantine_rows
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"windows": Windows(("partition", "event_ts"))},
        {"layers": ("bronze", "quarantine", "gold")},
    ],
    ids=["usual", "keys that silver lacks", "no silver"],
)
def test_replay_matches_computing_each_layer_directly_from_bronze(lake, settings):
    null_cases = [
        None,
        make_message(card_id=None),
        make_message(amount=None),
        make_message(txn_id=None),
        make_message(event_ts=None),
    ]
    malformed = [
        "",
        b"\xff",
        make_message(event_ts="soon"),
        make_message(amount="much"),
        make_message(lat={"amount": 9}),
        make_message()[:-1],
    ]
    job = lake(
        *[make_message(txn_id="twice")] * 2,
        *null_cases,
        *malformed,
        make_message("10:06:00", amount=99),
        **settings,
    )
    job.replay()
    bronze_df = job.layers["bronze"].read()
    closed_windows_df = to_gold(bronze_df, settings.get("windows", Windows())).filter(
        "max_amount IS DISTINCT FROM 99"
    )
    expected = {
        "silver": to_silver(parse(bronze_df)),
        "quarantine": to_quarantine(parse(bronze_df)),
        "gold": closed_windows_df,
    }
    for name in expected.keys() & job.layers.keys():
        assert_rows(job.layers[name].read(), rows(expected[name]))


@pytest.mark.parametrize(
    ("value", "silver", "quarantine"),
    [(make_message(), 1, 0), (None, 0, 1)],
    ids=["valid", "empty"],
)
def test_replay_handles_empty_silver_or_quarantine(
    spark, lake, output, value, silver, quarantine
):
    job = lake(value, layers=("bronze", "quarantine", "silver"))
    job.replay()
    expected_counts = [("bronze", 1), ("quarantine", quarantine), ("silver", silver)]
    assert_rows(job.totals().select("layer", "row_count"), expected_counts)
    assert spark.read.parquet(f"{output}/silver").columns == [*SILVER.names, "batch_id"]
    assert not list(Path(output).glob("**/_draft-*"))
