"""Tests for replaying a stored topic to streaming queries in hourly or size-capped micro-batches."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from swipelake.plans.ingest.positions import stream_ingest_cap
from swipelake.schemas import POSITION_COLUMNS, RECORD
from swipelake.sources.tables import read_table, stream_table
from swipelake.streaming.deliveries import DELIVERY, Inbox, with_capped_delivery
from swipelake.streaming.queries import ForeachBatchSink, Query
from tests.compare import assert_rows, rows
from tests.samples import make_record, make_df


def assert_capped_in_offset_order(assignments: list[tuple], cap: int) -> None:
    """Assert that sorted (topic, partition, offset, batch) tuples respect `cap` and per-partition offset order."""
    assert max(Counter(batch_id for *_, batch_id in assignments).values()) <= cap
    assert all(
        prev[3] <= curr[3]
        for prev, curr in zip(assignments, assignments[1:])
        if prev[:2] == curr[:2]
    )


def replay(spark, topic, folder, batch_handler) -> None:
    inbox = Inbox(folder)
    consumer = Query(
        inbox.stream(), ForeachBatchSink(batch_handler), folder / "consumer"
    )
    inbox.replay_hourly(stream_table(spark, topic.data_dir, "topic_records"), consumer)


def offsets(batch_df) -> list[int]:
    return [offset for (offset,) in rows(batch_df.select("offset"))]


@pytest.mark.parametrize("cap", [1, 7, 2500, 10_000])
def test_batch_size_does_not_exceed_cap(spark, at_any_size, cap):
    strides = {0: 1, 1: 1000}
    backlog = [
        make_record(None, 2**40 + n * stride, partition=p)
        for p, stride in strides.items()
        for n in range(3000)
    ]
    assignments = rows(
        with_capped_delivery(make_df(spark, RECORD, backlog), cap).select(
            *POSITION_COLUMNS, DELIVERY
        )
    )
    assert len(assignments) == len(backlog)
    assert_capped_in_offset_order(assignments, cap)


def test_partitions_advance_in_proportion_to_their_backlog(spark):
    backlog = [
        make_record(None, offset, partition=p)
        for p, size in enumerate((90, 10))
        for offset in range(size)
    ]
    counts_df = (
        with_capped_delivery(make_df(spark, RECORD, backlog), 20)
        .groupBy(DELIVERY, "partition")
        .count()
    )
    assert_rows(
        counts_df,
        [
            (batch_id, *allocation)
            for batch_id in range(5)
            for allocation in ((0, 18), (1, 2))
        ],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_ingest_caps_batches_at_one_fifth_of_backlog(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    backlog = rows(
        read_table(spark, data_dir, "topic_records").select(*POSITION_COLUMNS)
    )
    batches_df = stream_ingest_cap(spark, data_dir)
    assert_rows(batches_df.select(*POSITION_COLUMNS), backlog)
    assert_capped_in_offset_order(rows(batches_df), cap=-(-len(backlog) // 5))
    assert {batch_id for *_, batch_id in rows(batches_df)} in (
        set(range(5)),
        set(range(6)),
    )


def test_replay_emits_one_batch_per_hour_and_reruns_incrementally(spark, topic, folder):
    batches = []
    hours = range(26)
    topic.add(
        make_record("x", hour, f"2025-01-{1 + hour // 24:02} {hour % 24:02}:59:59")
        for hour in reversed(hours)
    )
    topic.add([make_record("x", 100, "00:00:00")])
    replay(spark, topic, folder, lambda batch_df, _: batches.append(offsets(batch_df)))
    topic.add([make_record("x", 200, "2025-01-03 00:00:00")])
    replay(spark, topic, folder, lambda batch_df, _: batches.append(offsets(batch_df)))
    assert batches == [[0, 100], *([hour] for hour in hours[1:]), [200]]
    assert not Inbox(folder).topic.names()


def test_interrupted_replay_resumes_from_failed_batch(spark, topic, folder):
    attempts = []

    def fail_once(batch_df, batch_id: int) -> None:
        attempts.append((batch_id, offsets(batch_df)))
        if len(attempts) == 2:
            raise OSError("planned failure")

    topic.add(make_record("x", hour, f"{hour:02}:00:00") for hour in range(3))
    with pytest.raises(StreamingQueryException, match="planned failure"):
        replay(spark, topic, folder, fail_once)
    replay(spark, topic, folder, fail_once)
    assert attempts == [(0, [0]), (1, [1]), (1, [1]), (2, [2])]
