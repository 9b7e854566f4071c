"""Tests for rerunning jobs on the same output: streams restore their state and merges are idempotent."""

from pathlib import Path

import pytest

from swipelake.folders import Folder
from swipelake.plans.maintenance import merges, replay
from swipelake.plans.monitoring.progress import stream_progress_log
from swipelake.plans.quality.values import silver_value_checks
from swipelake.plans.realtime import activity, alerts, gold, retries
from swipelake.plans.statements import sql_for
from swipelake.schemas import QUARANTINE, SILVER
from swipelake.sinks.layer import Layer
from swipelake.sinks.tables import SnapshotTable
from swipelake.sources.tables import read_table
from swipelake.streaming.queries import run
from tests.compare import assert_rows, connect, rows
from tests.samples import utc_time, make_message, make_payment, append_to_table


@pytest.fixture
def after(spark, topic, output):
    """Provide a helper that sends messages, runs a job from its checkpoint and returns its cumulative output."""

    def send_and_run(job, *values: str, **columns):
        topic.send(*values, **columns)
        return job(spark, topic.data_dir, output)

    return send_and_run


@pytest.mark.parametrize(
    "job",
    [
        merges.bronze_backfill_merge,
        merges.silver_upsert_latest,
        merges.gold_late_correction_merge,
        replay.bronze_replay_silver,
        replay.bronze_replay_gold,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, output, job):
    first_run_rows = rows(job(spark, awkward_dir, output))
    assert_rows(job(spark, awkward_dir, output), first_run_rows)


def test_late_payment_merges_two_open_sessions(after):
    assert after(
        activity.stream_card_sessions,
        make_message("10:00:00"),
        make_message("10:08:00"),
    ).isEmpty()
    sessions_df = after(
        activity.stream_card_sessions,
        make_message("10:05:00", status="DECLINED"),
        make_message("10:18:00", "z"),
    )
    assert_rows(sessions_df, [("a", utc_time("10:00:00"), utc_time("10:08:00"), 3, 1)])


def test_running_totals_resume_from_previous_run(after):
    after(
        activity.stream_card_running_totals,
        make_message("10:00:00", amount=2, status="APPROVED"),
        make_message(card_id="b"),
    )
    totals_df = after(
        activity.stream_card_running_totals,
        make_message("01:00:00", amount=3, status="APPROVED"),
    )
    assert_rows(
        totals_df,
        [
            ("a", None, 2, 0, 5.0, utc_time("10:00:00")),
            ("b", None, 1, 0, 0.0, utc_time("10:00:00")),
        ],
    )


def test_deduplicates_retried_messages_across_restarts(after):
    duplicate = make_message("10:00:00", amount=2)
    after(gold.stream_dedup_gold, duplicate, duplicate)
    totals_df = after(
        gold.stream_dedup_gold,
        duplicate,
        make_message("10:00:00", amount=2),
        make_message("10:06:00", "z"),
    )
    assert_rows(totals_df.select("card_id", "txn_count", "sum_amount"), [("a", 2, 4.0)])


def make_attempt(
    txn_id: str, event_time: str, status: str, merchant: str = "shop"
) -> str:
    return make_message(
        event_time, txn_id=txn_id, status=status, merchant=merchant, currency="USD"
    )


def test_decline_matches_approval_from_earlier_run(after, at_any_size):
    assert after(
        retries.stream_decline_retry_pairs,
        make_attempt("approved", "10:05:00", "APPROVED"),
    ).isEmpty()
    declines = [make_attempt("declined", "10:04:00", "DECLINED")] * 2 + [
        make_attempt("same instant", "10:05:00", "DECLINED")
    ]
    pairs_df = after(retries.stream_decline_retry_pairs, *declines)
    assert_rows(
        pairs_df.select("declined_txn_id", "approved_txn_id"),
        2 * [("declined", "approved")],
    )


def test_restart_between_counting_and_matching_loses_no_attempts(
    after, monkeypatch, as_if_large
):
    latest_attempts = [
        make_attempt("newest", "10:00:00", status, merchant=status)
        for status in ("APPROVED", "DECLINED")
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            retries, "run", lambda query: run(query) if query.per_batch else None
        )
        after(
            retries.stream_decline_retry_pairs,
            make_attempt("old", "08:00:00", "DECLINED"),
            *latest_attempts,
        )
    pairs_df = after(
        retries.stream_decline_retry_pairs,
        make_attempt("its retry", "08:01:00", "APPROVED"),
    )
    assert_rows(
        pairs_df.select("declined_txn_id", "approved_txn_id"), [("old", "its retry")]
    )


def test_repeated_bronze_replays_do_not_duplicate_silver_rows(
    spark, awkward_dir, output
):
    for _ in range(3):
        replayed_df = replay.bronze_replay_silver(spark, awkward_dir, output)
    assert_rows(read_table(spark, output, "silver_history"), rows(replayed_df))


def test_late_rows_merge_incrementally_and_rewrite_only_affected_windows(
    spark, after, output
):
    after(
        merges.gold_late_correction_merge,
        make_message(),
        make_message(card_id="untouched"),
    )
    for arrival in ("10:10:00", "10:20:00"):
        merged_df = after(
            merges.gold_late_correction_merge, make_message(), arrival=arrival
        )
    assert_rows(
        merged_df.select("card_id", "txn_count", "late_count"),
        [("a", 3, 2), ("untouched", 1, 0)],
    )
    assert_rows(
        spark.read.parquet(f"{output}/gold/changes").select("card_id"), [("a",), ("a",)]
    )


def test_repeatedly_quarantined_payment_is_recovered_once(after):
    drifted_message = make_message(amount=5).replace("txn_id", "transaction_id")
    after(replay.stream_recovery_loop, drifted_message, drifted_message)
    totals_df = after(
        replay.stream_recovery_loop,
        drifted_message,
        make_message("10:06:00"),
        arrival="11:00:00",
    )
    expected_counts = [
        ("bronze", 5),
        ("quarantine", 3),
        ("silver", 2),
        ("raw_csv", 2),
        ("gold", 1),
    ]
    assert_rows(totals_df.select("layer", "row_count"), expected_counts)


def test_progress_log_matches_sql_and_rerun_adds_no_entries(spark, any_tables, output):
    with connect(any_tables) as connection:
        expected = rows(
            connection.sql(sql_for(stream_progress_log, "progress_without_durations"))
        )
    for _ in range(2):
        log_df = stream_progress_log(spark, any_tables, output)
        assert_rows(log_df.filter("duration_ms >= 0").drop("duration_ms"), expected)


def test_new_country_alerts_only_once_across_runs(after, topic):
    append_to_table(
        Path(topic.data_dir), "silver_history", [make_payment("known", country="US")]
    )
    after(
        alerts.stream_new_country_alerts,
        make_message(country="US"),
        make_message(country="DE", txn_id="first"),
    )
    later_messages = [
        make_message(country="DE", txn_id="again"),
        make_message(country="IN", txn_id="second"),
    ]
    alerts_df = after(
        alerts.stream_new_country_alerts, *later_messages, arrival="11:00:00"
    )
    assert_rows(
        alerts_df,
        [
            ("a", "DE", "first", utc_time("10:00:00"), 1),
            ("a", "IN", "second", utc_time("11:00:00"), 1),
        ],
    )


def test_late_row_dropped_from_gold_remains_in_silver(spark, after, output):
    after(gold.gold_late_data, make_message("10:00:00"), make_message("10:06:00"))
    totals_df = after(gold.gold_late_data, make_message("10:00:30"), arrival="11:00:00")
    assert_rows(
        totals_df.select("window_start", "txn_count"), [(utc_time("10:00:00"), 1)]
    )
    assert Layer(Folder(spark, output) / "silver", SILVER).read().count() == 3


def test_future_dated_event_does_not_advance_watermark(spark, tmp_path, output):
    future_payment = make_payment("ahead", event_time=utc_time("2030-01-01"))
    for payments in (
        [make_payment("a"), future_payment],
        [make_payment("b", "10:00:30"), make_payment("c", "10:06:00")],
    ):
        totals_df = gold.gold_future_time_guard(
            spark, append_to_table(tmp_path, "silver_history", payments), output
        )
    assert_rows(
        totals_df.select("window_start", "txn_count"), [(utc_time("10:00:00"), 2)]
    )
    assert_rows(
        Layer(Folder(spark, output) / "future_dated", SILVER).read().select("txn_id"),
        [("ahead",)],
    )


def test_recovery_splits_messages_into_recovered_and_quarantined_without_loss(
    spark, awkward_dir, output
):
    recovered_df = replay.quarantine_recovery(spark, awkward_dir, output).select(
        "json_str", "kafka_ts"
    )
    quarantined_df = Layer(Folder(spark, output) / "quarantine", QUARANTINE).read()
    assert_rows(
        recovered_df.union(quarantined_df),
        rows(read_table(spark, awkward_dir, "quarantine_archive")),
    )


def test_value_checks_split_rows_into_valid_and_invalid_without_loss(
    spark, awkward_dir, output
):
    invalid_df = silver_value_checks(spark, awkward_dir, output).drop("failed_checks")
    valid_df = SnapshotTable(Folder(spark, output) / "clean", invalid_df.schema).read()
    assert_rows(
        invalid_df.union(valid_df),
        rows(
            read_table(spark, awkward_dir, "silver_history").select(*invalid_df.columns)
        ),
    )
