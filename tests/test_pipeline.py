"""End-to-end tests for the five-layer pipeline: startup, checkpoint recovery and shutdown. All messages are synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from swipelake.functions.times import HOUR, MINUTE
from swipelake.operators import messages
from swipelake.operators.windows import Windows
from swipelake.sources.tables import read_table
from swipelake.sources.topics import EARLIEST, LATEST, DataLossError, Subscription
from swipelake.streaming.pipeline import LAYERS, Pipeline, PipelineSettings
from swipelake.streaming.progress import describe
from swipelake.streaming.queries import ROCKSDB_STATE_CONF, running
from tests.compare import assert_rows
from tests.samples import utc_time, configured, make_message, make_record


@pytest.fixture
def pipeline(spark, topic, output):
    """Return a factory that creates a new pipeline on the same directories, simulating a process restart."""

    def make_pipeline(
        start=EARLIEST, strict=False, cap=None, trigger=None, **settings
    ) -> Pipeline:
        source = Subscription(
            str(topic.path),
            start=start,
            fail_on_data_loss=strict,
            max_records_per_batch=cap,
        )
        return Pipeline(spark, PipelineSettings(output, source, trigger, **settings))

    return make_pipeline


def read_layer_batches(job: Pipeline, layer: str):
    job.run()
    return job.layers[layer].read_batches()


def wait_until(condition) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.1)


@pytest.mark.parametrize("layers", [LAYERS, *([name] for name in LAYERS)], ids=" ".join)
def test_layer_output_is_idempotent_and_independent_of_other_layers(
    pipeline, topic, layers
):
    malformed = make_message(city="x")[:-2] + "\\q}"
    topic.send(
        make_message("10:00:01", amount=2),
        make_message("10:06:00", amount=3),
        make_message(event_ts="soon"),
        malformed,
        None,
    )
    expected = [
        ("bronze", 5, 5, None),
        ("quarantine", 2, 2, None),
        ("silver", 3, 3, 6.0),
        ("raw_csv", 3, 3, 6.0),
    ]
    for _ in range(2):
        job = pipeline(layers=layers)
        job.run()
        assert_rows(
            job.totals(),
            [row for row in (*expected, ("gold", 1, 1, 2.0)) if row[0] in layers],
        )


def test_row_level_layers_read_and_parse_each_batch_once(
    spark, pipeline, topic, output, monkeypatch
):
    topic.send(make_message(), "broken")
    rows_read = spark.sparkContext.accumulator(0)
    parse_calls = []
    original_parse = messages.parse
    count_reads_udf = F.udf(
        lambda value: rows_read.add(1) or value, "binary"
    ).asNondeterministic()
    monkeypatch.setattr(
        messages,
        "parse",
        lambda *args: parse_calls.append(args) or original_parse(*args),
    )
    job = pipeline(layers=("bronze", "quarantine", "silver", "raw_csv"))
    (query,) = job.queries()
    query.sink.write_batch(
        spark.read.parquet(str(topic.path)).withColumn(
            "value", count_reads_udf("value")
        ),
        0,
    )
    assert (rows_read.value, len(parse_calls)) == (2, 1)
    assert all(job.batch_ids().values()) and not list(Path(output).glob("**/_draft-*"))


def test_replay_backfills_late_rows_into_gold_and_skips_open_windows(
    spark, pipeline, topic, output
):
    for values in (
        [make_message("10:00:00"), make_message("10:06:00")],
        [make_message("10:00:30")],
    ):
        topic.send(*values)
        pipeline(keep_batches=None).run()
    with pytest.raises(ValueError, match="retention"):
        pipeline().replay()
    pipeline(keep_batches=None).replay()
    topic.send(make_message("10:12:00"))
    pipeline(keep_batches=None).run()
    gold_df = read_table(spark, output, "gold_history").select(
        "window_start", "txn_count"
    )
    assert_rows(gold_df, [(utc_time("10:00:00"), 2), (utc_time("10:06:00"), 1)])
    assert read_table(spark, output, "silver_history").count() == 4


@pytest.mark.parametrize("state", [{}, ROCKSDB_STATE_CONF], ids=["heap", "rocksdb"])
def test_closed_windows_emit_once_and_open_windows_survive_restarts(
    spark, pipeline, topic, state
):
    def send_and_read_gold(*values: str):
        topic.send(*values)
        return read_layer_batches(pipeline(layers=("gold",)), "gold").drop(
            "window_end", "batch_id"
        )

    first_window_rows = [
        ("a", utc_time("10:00:00"), 4, 60.0, 20.0, 30.0),
        ("b", utc_time("10:00:00"), 1, None, None, None),
        (None, utc_time("10:00:00"), 1, 7.0, 7.0, 7.0),
    ]
    with configured(spark, state):
        on_time = [
            make_message("10:00:00", "a", 10),
            make_message("10:00:59.999999", "a", 30),
            make_message("10:00:30", "a", None),
        ]
        other_groups = [
            make_message("10:00:30", "b", None),
            make_message("10:00:40", None, 7),
            make_message("10:01:00", "a", 5),
        ]
        assert_rows(
            send_and_read_gold(
                *on_time, *other_groups, make_message("10:05:59.999", "z")
            ),
            [],
        )
        # The first window still accepts this late row, then closes exactly when the watermark reaches its end.
        assert_rows(
            send_and_read_gold(
                make_message("10:00:10", "a", 20), make_message("10:06:00", "z")
            ),
            first_window_rows,
        )
        too_late = [
            make_message("10:00:20", "a", 999),
            make_message("10:00:20", "new", 999),
        ]
        assert_rows(
            send_and_read_gold(
                *too_late,
                make_message("10:01:30", "a", 15),
                make_message("10:07:00", "z"),
            ),
            [*first_window_rows, ("a", utc_time("10:01:00"), 2, 20.0, 10.0, 15.0)],
        )


def test_closed_windows_are_evicted_from_state(pipeline, topic):
    topic.send(
        *(make_message("10:00:00", f"card{i}") for i in range(20)),
        make_message("11:00:00"),
    )
    with running(pipeline(layers=("gold",)).queries()) as (query,):
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
        assert query.lastProgress.eventTime["watermark"] == "2025-01-01T10:55:00.000Z"


def test_progress_reports_dropped_late_rows(pipeline, topic):
    topic.send(make_message("11:00:00"))
    pipeline(layers=("gold",)).run()
    topic.send(make_message("10:00:00"), make_message("11:00:00"))
    with running(pipeline(layers=("gold",)).queries()) as (query,):
        query.awaitTermination()
        assert describe(query.lastProgress).endswith(
            "1 totals updated, 0 closed, 1 dropped as late"
        )


def test_gold_keys_window_duration_and_watermark_delay_are_configurable(
    pipeline, topic
):
    topic.send(
        make_message("09:00:00", currency="USD"),
        make_message("09:59:00", "b", currency="USD"),
        make_message("10:01:00"),
    )
    gold_df = read_layer_batches(
        pipeline(layers=("gold",), windows=Windows(("currency",), HOUR, MINUTE)), "gold"
    )
    assert_rows(
        gold_df.drop("batch_id"),
        [("USD", utc_time("09:00:00"), utc_time("10:00:00"), 2, 2.0, 1.0, 1.0)],
    )


def test_latest_skips_backlog_only_on_first_start(pipeline, topic):
    topic.send("backlog")
    assert read_layer_batches(pipeline(LATEST, layers=("bronze",)), "bronze").isEmpty()
    topic.send("during the stop")
    topic.add([make_record("new partition", offset=0, partition=1)])
    bronze_df = read_layer_batches(pipeline(LATEST, layers=("bronze",)), "bronze")
    assert_rows(bronze_df.select("value"), [("during the stop",), ("new partition",)])


def test_starting_offsets_are_configurable_per_partition(pipeline, topic):
    topic.add(
        make_record("x", offset, partition=partition)
        for partition in range(4)
        for offset in (5, 6)
    )
    bronze_df = read_layer_batches(
        pipeline('{"transactions": {"0": 6, "1": -2, "2": -1}}', layers=("bronze",)),
        "bronze",
    )
    assert_rows(
        bronze_df.select("partition", "offset"),
        [(0, 6), (1, 5), (1, 6), (3, 5), (3, 6)],
    )


def test_expired_offsets_raise_only_with_fail_on_data_loss(pipeline, topic):
    topic.add([make_record("x", offset=10)])
    starting_offsets = '{"transactions": {"0": 7}}'
    with pytest.raises(DataLossError, match="3 of the requested offsets"):
        pipeline(starting_offsets, strict=True).run()
    assert_rows(
        read_layer_batches(
            pipeline(starting_offsets, layers=("bronze",)), "bronze"
        ).select("offset"),
        [(10,)],
    )


def test_record_limit_and_retention_apply_to_every_batch(pipeline, topic):
    topic.send(*map(str, range(7)))
    bronze_df = read_layer_batches(
        pipeline(cap=2, keep_batches=2, layers=("bronze",)), "bronze"
    )
    assert_rows(bronze_df.select("value", "batch_id"), [("4", 2), ("5", 2), ("6", 3)])


def test_rejects_new_checkpoint_with_existing_output(pipeline, topic, tmp_path):
    topic.send("x")
    pipeline(layers=("bronze",)).run()
    with pytest.raises(FileExistsError):
        pipeline(layers=("bronze",), checkpoints=str(tmp_path / "other")).run()


def test_sink_failure_stops_all_queries(spark, pipeline, topic, output):
    topic.send(make_message(), "broken")
    conflicting_file = Path(output, "silver")
    conflicting_file.parent.mkdir()
    conflicting_file.write_text("a file where the layer's folder should be")
    with pytest.raises(StreamingQueryException):
        pipeline(trigger="1 second").run()
    assert not spark.streams.active

    conflicting_file.unlink()
    job = pipeline()
    job.run()
    expected_counts = [
        ("bronze", 2),
        ("quarantine", 1),
        ("silver", 1),
        ("raw_csv", 1),
        ("gold", 0),
    ]
    assert_rows(job.totals().select("layer", "row_count"), expected_counts)


def test_processing_time_trigger_consumes_topic_until_stopped(spark, pipeline, topic):
    job = pipeline(trigger="100 milliseconds", layers=("bronze",))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run)
        try:
            for batch_id in range(2):
                topic.send("x")
                wait_until(lambda: batch_id in job.layers["bronze"].batch_ids())
            spark.streams.active[0].processAllAvailable()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result(timeout=60)


@pytest.mark.parametrize(("preview", "printed_rows"), [(False, 0), (True, 10)])
def test_preview_prints_ten_untruncated_rows_only_when_enabled(
    pipeline, topic, capfd, preview, printed_rows
):
    merchant = "a name that is far longer than a column usually shows"
    topic.send(*(make_message(merchant=merchant) for _ in range(12)))
    assert (
        read_layer_batches(
            pipeline(preview=preview, layers=("silver",)), "silver"
        ).count()
        == 12
    )
    assert capfd.readouterr().out.count(merchant) == printed_rows


@pytest.mark.parametrize(
    "settings",
    [{"start": "newest"}, {"start": '{"t": 3}'}, {"cap": 0}, {"layers": ("tin",)}],
)
def test_rejects_invalid_settings_before_startup(pipeline, settings):
    with pytest.raises(ValueError):
        pipeline(**settings)
