"""Tests that large batches are scanned in parallel even when a layer keeps few rows. All messages are synthetic."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.plans.ingest.drills import lake_replay_repair, medallion_restart
from swipelake.plans.ingest.positions import stream_start_latest
from swipelake.plans.maintenance.replay import stream_recovery_loop
from swipelake.sinks.sizing import BatchSize
from swipelake.sources import topics
from swipelake.sources.files import stream_files
from swipelake.streaming import pipeline
from swipelake.workspace import staged
from tests.compare import assert_rows
from tests.samples import MEDIUM_INPUT_CONF, configured, make_message, make_record

FILE_ROWS = 10


class TaskReadTracker:
    """Record which task reads each row of the tracked DataFrames."""

    def __init__(self, spark):
        self._tasks = spark.sparkContext.accumulator((), AddingAccumulatorParam(()))

    def watched(self, df: DataFrame) -> DataFrame:
        task_ids = self._tasks
        record_task_udf = F.udf(
            lambda _: task_ids.add((TaskContext.get().taskAttemptId(),)) or True,
            "boolean",
        )
        return df.filter(record_task_udf.asNondeterministic()("offset"))

    def most_in_a_task(self) -> int:
        return max(Counter(self._tasks.value).values())


@pytest.fixture
def reads(spark):
    """Yield a read tracker, with the session configured to treat small inputs as large and scan one file per task."""
    with configured(
        spark, MEDIUM_INPUT_CONF | {"spark.sql.files.maxPartitionBytes": "1m"}
    ):
        yield TaskReadTracker(spark)


def files_per_batch(output: str, layer: str) -> list[int]:
    return [
        len(list(batch_dir.glob("part-*")))
        for batch_dir in Path(output, layer).glob("batch_id=*")
    ]


@pytest.mark.parametrize(
    ("stored", "kept", "sparse"),
    [(1000, 40, True), (1000, 960, False), (100, 4, False)],
)
def test_only_small_fraction_of_large_source_is_sparse(
    spark, as_if_large, stored, kept, sparse
):
    assert (
        BatchSize(rows=kept, bytes=8 * kept).within(spark.range(stored)).sparse
        == sparse
    )


@pytest.mark.parametrize(
    ("start", "first_offset"), [("latest", 1000), ('{"transactions": {"0": 38}}', 38)]
)
def test_skipped_backlog_is_scanned_in_parallel(
    spark, topic, output, reads, monkeypatch, start, first_offset
):
    for _ in range(4):
        topic.send(*(make_message() for _ in range(FILE_ROWS)))
    topic.add([make_record(make_message(), 1000)])
    monkeypatch.setattr(
        topics,
        "stream_files",
        lambda *args, **options: reads.watched(stream_files(*args, **options)),
    )
    bronze_df = stream_start_latest(spark, topic.data_dir, output, start)
    assert_rows(
        bronze_df.select("offset"),
        [(offset,) for offset in (38, 39, 1000) if offset >= first_offset],
    )
    assert set(files_per_batch(output, "bronze")) == {1}
    assert reads.most_in_a_task() == FILE_ROWS


@pytest.fixture
def staged_reads(reads, monkeypatch) -> TaskReadTracker:
    """Track reads of the staged, parsed batches that each row-level layer filters."""

    @contextmanager
    def stage_with_tracking(df, parent):
        with staged(df, parent) as staged_df:
            yield reads.watched(staged_df)

    monkeypatch.setattr(pipeline, "staged", stage_with_tracking)
    return reads


def send_two_hours(topic, usual: str, rare: str) -> None:
    """Send three files per hour for two hours, each containing one `rare` message."""
    for arrival in ("10:00:00", "11:00:00") * 3:
        topic.send(rare, *[usual] * (FILE_ROWS - 1), arrival=arrival)


def test_lake_repair_scans_for_sparse_invalid_rows_in_parallel(
    spark, topic, output, staged_reads
):
    send_two_hours(topic, usual=make_message(), rare="broken")
    totals_df = lake_replay_repair(spark, topic.data_dir, output)
    assert_rows(
        totals_df.filter("layer = 'quarantine'").select("stage", "row_count"),
        [(1, 3), (2, 3), (3, 3), (4, 6)],
    )
    assert staged_reads.most_in_a_task() == FILE_ROWS


def test_recovery_loop_scans_for_sparse_invalid_rows_in_parallel(
    spark, topic, output, staged_reads
):
    send_two_hours(
        topic,
        usual=make_message(),
        rare=make_message().replace("txn_id", "transaction_id"),
    )
    totals_df = stream_recovery_loop(spark, topic.data_dir, output).select(
        "layer", "row_count"
    )
    assert_rows(
        totals_df,
        [
            ("bronze", 61),
            ("quarantine", 6),
            ("silver", 55),
            ("raw_csv", 55),
            ("gold", 0),
        ],
    )
    assert files_per_batch(output, "quarantine") == [1, 1]
    assert staged_reads.most_in_a_task() == FILE_ROWS


def test_restarted_job_scans_for_sparse_valid_rows_in_parallel(
    spark, topic, output, staged_reads
):
    send_two_hours(topic, usual="broken", rare=make_message())
    totals_df = medallion_restart(spark, topic.data_dir, output).select(
        "run", "layer", "row_count"
    )
    counts_per_run = {
        "bronze": 30,
        "quarantine": 27,
        "silver": 3,
        "raw_csv": 3,
        "gold": 0,
    }
    assert_rows(
        totals_df,
        [
            (run, *layer_and_count)
            for run in (1, 2)
            for layer_and_count in counts_per_run.items()
        ],
    )
    assert (
        files_per_batch(output, "silver")
        == files_per_batch(output, "raw_csv")
        == [1, 1]
    )
    assert staged_reads.most_in_a_task() == FILE_ROWS
