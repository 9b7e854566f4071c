"""Tests for CLI settings and the end-to-end publish, ingest and report workflow."""

from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path

import pytest

from swipelake import cli
from swipelake.operators.windows import Windows
from swipelake.plans.catalog import list_jobs, describe_job
from swipelake.sources.topics import Subscription
from swipelake.streaming.pipeline import PipelineSettings
from tests.compare import assert_rows
from tests.samples import append_to_table


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout without stopping the shared SparkSession."""
    monkeypatch.setattr(
        cli, "build_session", lambda options: nullcontext(spark.newSession())
    )

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def parse_settings(*options: str, **environment: str) -> PipelineSettings:
    return cli.build_pipeline_settings(
        cli.build_parser(environment).parse_args(["ingest", *options])
    )


def test_default_settings_subscribe_to_live_topic():
    subscription = Subscription(
        None, "kafka:9092", "transactions", "latest", False, None
    )
    assert parse_settings() == PipelineSettings(
        cli.DEFAULT_OUTPUT, subscription, "30 seconds", 48, None, False
    )


def test_reads_settings_from_environment():
    settings = parse_settings(
        KAFKA_BOOTSTRAP_SERVERS="broker:1",
        KAFKA_TOPIC="refunds",
        OUTPUT_PATH="/lake",
        STARTING_OFFSETS="earliest",
        FAIL_ON_DATA_LOSS="true",
        SHOW_PREVIEWS="1",
        TRIGGER_INTERVAL="5 seconds",
        MAX_FILES_PER_SINK="7",
        MAX_OFFSETS_PER_TRIGGER="5000",
        SPARK_CHECKPOINT_DIR="/progress",
    )
    subscription = Subscription(None, "broker:1", "refunds", "earliest", True, 5000)
    assert settings == PipelineSettings(
        "/lake", subscription, "5 seconds", 7, "/progress", True
    )


def test_options_override_environment_and_empty_variables_are_ignored():
    settings = parse_settings(
        "--keep", "all", MAX_FILES_PER_SINK="7", MAX_OFFSETS_PER_TRIGGER=""
    )
    assert (settings.keep_batches, settings.subscription.max_records_per_batch) == (
        None,
        None,
    )


def test_parses_gold_window_file_size_and_broker_options():
    options = "--gold-keys card_id currency --window 300 --lateness 0 --file-size 2 --broker-option a=b=c"
    settings = parse_settings(*options.split())
    assert settings.windows == Windows(
        ("card_id", "currency"), timedelta(minutes=5), timedelta(0)
    )
    assert (settings.file_bytes, settings.subscription.options) == (
        2 << 20,
        {"a": "b=c"},
    )


@pytest.mark.parametrize(
    "words",
    [
        "ingest --start soon",
        "ingest --preview maybe",
        "ingest --window 0",
        "run none x",
        "run spend_cube x --output y",
    ],
)
def test_invalid_arguments_exit_with_usage_error(command, words):
    with pytest.raises(SystemExit, match="2"):
        command(*words.split())


def test_cli_and_docs_list_every_job_with_description(command):
    for listing in (
        command("jobs"),
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
    ):
        assert [
            job
            for job in list_jobs()
            if job.__name__ not in listing or describe_job(job) not in listing
        ] == []


def test_publish_ingest_and_run_jobs_end_to_end(spark, command, tmp_path):
    times = ("2025-01-01T10:00:00Z", "2025-01-02T10:00:00Z", None)
    append_to_table(
        tmp_path,
        "outgoing_payments",
        [{"txn_id": time, "event_ts": time, "card_id": "card_1"} for time in times],
    )
    topic_dir = tmp_path / "topic"
    lake_dir = tmp_path / "lake"
    for _ in range(2):
        command(
            "publish", tmp_path / "outgoing_payments.parquet", "--folder", topic_dir
        )
        command(
            "ingest",
            "--folder",
            topic_dir,
            "--output",
            lake_dir,
            "--start",
            "earliest",
            "--once",
        )

    assert "card_1" in command("show", "gold", "--output", lake_dir)
    assert (
        f"{lake_dir}/silver/batch_id=0"
        in command("expired", "--output", lake_dir, "--keep", 1).split()
    )
    command("compact", tmp_path / "by_day", "--output", lake_dir)
    assert len(list(tmp_path.glob("by_day/version=0/event_date=*/*.parquet"))) == 2
    assert "missing_both" in command("run", "quarantine_reasons", lake_dir)
    assert command("run", "repeated_txn_report", lake_dir).count("retry") == 2
    command(
        "run",
        "stream_dedup_gold",
        lake_dir,
        "--output",
        tmp_path / "job",
        "--save",
        tmp_path / "saved",
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "saved")).select("card_id", "txn_count"),
        [("card_1", 1)],
    )
