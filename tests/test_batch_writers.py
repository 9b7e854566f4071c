"""Tests that large batches are written without skew across writer tasks. All keys and messages are synthetic."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from swipelake.plans.ingest import layers
from swipelake.plans.ingest.drills import medallion_restart
from swipelake.plans.maintenance.replay import stream_recovery_loop
from swipelake.sinks.sizing import BatchSize
from swipelake.streaming.pipeline import PipelineSettings
from tests.compare import assert_rows
from tests.samples import configured, make_message

FILE_ROWS = 10


@pytest.fixture(autouse=True)
def task_per_file(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        yield


def rows_per_writer(output: str, layer: str) -> list[int]:
    """Return the rows written per task across all batches of a Parquet layer. Tasks are identified by file name."""
    row_counts = Counter()
    for file in Path(output, layer).glob("batch_id=*/part-*"):
        row_counts[file.parent, file.name.split("-")[1]] += pq.read_metadata(
            file
        ).num_rows
    return list(row_counts.values())


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (stream_recovery_loop, ["bronze", "quarantine"]),
        (layers.bronze_ingest, ["bronze"]),
    ],
)
def test_null_payloads_do_not_cause_writer_skew(
    spark, topic, output, as_if_large, monkeypatch, job, written
):
    monkeypatch.setattr(
        layers, "PipelineSettings", partial(PipelineSettings, file_bytes=1000)
    )
    for _ in range(4):
        topic.send(*[None] * FILE_ROWS, key=b"k" * 40)
    job(spark, topic.data_dir, output)
    for layer in written:
        row_counts = rows_per_writer(output, layer)
        assert sum(row_counts) == 4 * FILE_ROWS and max(row_counts) <= FILE_ROWS


def test_restarted_job_balances_rows_across_writers(spark, topic, output, monkeypatch):
    # Each run has nine input tasks and enough data for eight writers.
    monkeypatch.setattr(
        layers, "PipelineSettings", partial(PipelineSettings, file_bytes=4000)
    )
    for arrival in ("10:00:00", "11:00:00") * 9:
        topic.send(*[make_message()] * FILE_ROWS, arrival=arrival)
    totals_df = medallion_restart(spark, topic.data_dir, output).select(
        "run", "layer", "row_count"
    )
    expected_per_run = {
        "bronze": 90,
        "quarantine": 0,
        "silver": 90,
        "raw_csv": 90,
        "gold": 0,
    }
    assert_rows(
        totals_df,
        [
            (run, *layer_total)
            for run in (1, 2)
            for layer_total in expected_per_run.items()
        ],
    )
    assert (
        set(rows_per_writer(output, "bronze"))
        == set(rows_per_writer(output, "silver"))
        == {FILE_ROWS}
    )


@pytest.mark.parametrize(
    ("tasks", "writers", "shares"),
    [
        (11, 10, [1] * 11),
        (12, 5, [2] * 6),
        (12, 4, [3] * 4),
        (12, 1, [12]),
        (3, 8, [1] * 3),
        (0, 8, []),
    ],
)
def test_coalesces_partitions_evenly_across_writers(spark, tasks, writers, shares):
    coalesced_df = BatchSize(rows=tasks, bytes=8 * tasks).gathered(
        spark.range(tasks, numPartitions=tasks or 1), writers
    )
    assert [
        row["count"]
        for row in coalesced_df.groupBy(F.spark_partition_id()).count().collect()
    ] == shares
