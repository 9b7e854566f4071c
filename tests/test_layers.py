"""Tests for publishing, reading and pruning layer batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swipelake.batches import BATCH_ID
from swipelake.schemas import MIRROR_FILE, PAYMENT
from swipelake.sinks.layer import Layer
from swipelake.sinks.sizing import FILE_BYTES, BatchSize, parsing_file_count
from swipelake.sinks.tables import save_table
from swipelake.sources.mirror import read_mirror, restore_mirror
from tests.compare import assert_rows
from tests.samples import make_df


@pytest.fixture
def ids(spark) -> StructType:
    return spark.range(0).schema


def data_files(folder, pattern="**/*.parquet") -> list[Path]:
    return sorted(Path(folder.path).glob(pattern))


def test_small_batch_is_written_to_single_file(spark, folder, ids):
    layer = Layer(folder, ids)
    layer.write_batch(spark.range(100, numPartitions=4), 7)
    assert [file.parent.name for file in data_files(folder)] == ["batch_id=7"]
    assert_rows(layer.read_batches(), [(i, 7) for i in range(100)])


def test_large_batch_is_split_by_target_file_size(spark, folder, ids):
    Layer(folder, ids, file_bytes=800).write_batch(
        spark.range(1000, numPartitions=20), 0
    )
    rows_per_file = [pq.read_metadata(file).num_rows for file in data_files(folder)]
    assert (
        sum(rows_per_file) == 1000
        and max(rows_per_file) == 100
        and len(rows_per_file) < 20
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("tasks", [1, 20])
def test_write_through_respects_file_size_and_skips_empty_batch(
    spark, folder, ids, file_format, tasks
):
    layer = Layer(folder, ids, file_format, file_bytes=800)
    size = BatchSize(rows=1000, bytes=8000)
    layer.write_through(spark.range(1000, numPartitions=tasks), 0, size)
    layer.write_through(spark.range(1000).filter("id < 0"), 1, size)
    assert folder.names() == ["batch_id=0"]
    assert len(data_files(folder, f"**/*.{file_format}")) == 10
    assert layer.read().count() == 1000


@pytest.mark.parametrize(
    ("size", "files"),
    [(0, 1), (31, 1), (32, 2), (128, 8), (1024, 8), (1025, 9), (12_800, 100)],
)
def test_file_count_scales_with_batch_size(size, files):
    assert BatchSize(rows=1, bytes=size).files(file_bytes=128) == files


@pytest.mark.parametrize(
    ("megabytes", "files"), [(1, 1), (32, 2), (512, 32), (4096, 64), (12_800, 100)]
)
def test_parsing_file_count_uses_higher_parallelism(megabytes, files):
    assert parsing_file_count(megabytes << 20, FILE_BYTES) == files


def test_retention_keeps_highest_batch_ids_and_ignores_empty_batches(
    spark, folder, ids
):
    layer = Layer(folder, ids, keep=3)
    for batch_id in range(7, 12):
        layer.write_batch(spark.range(1), batch_id)
    layer.write_batch(spark.range(0), 12)
    assert sorted(folder.names()) == ["batch_id=10", "batch_id=11", "batch_id=9"]


def test_retention_deletes_only_batches_from_current_run(spark, folder, ids, tmp_path):
    Layer(folder, ids).write_batch(spark.range(1), 0)
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "batch_id=old").mkdir()
    layer = Layer(folder, ids, keep=1)
    for batch_id in (1, 2):
        layer.write_batch(spark.range(1), batch_id)
    assert {path.name for path in tmp_path.iterdir()} == {
        "notes.txt",
        "batch_id=old",
        "batch_id=0",
        "batch_id=2",
    }
    assert [batch.path for batch in layer.expired()] == [f"{folder}/batch_id=0"]


def test_missing_layer_reads_as_empty_and_prune_is_noop(folder, ids):
    layer = Layer(folder / "missing", ids, keep=1)
    layer.prune()
    assert layer.read().columns == ["id"]
    assert layer.read().isEmpty()


def test_retried_batch_replaces_previous_attempt_within_and_across_runs(
    spark, folder, ids
):
    layer = Layer(folder, ids)
    layer.write_batch(spark.range(1), 0)
    layer.write_batch(spark.range(2), 0)
    assert folder.names() == ["batch_id=0"]
    assert_rows(layer.read(), [(0,), (1,)])
    Layer(folder, ids).write_batch(spark.range(3), 0)
    assert_rows(layer.read_batches(), [(0, 0), (1, 0), (2, 0)])
    assert [batch.path for batch in layer.expired()] == [f"{folder}/batch_id=0"]


def test_replace_supersedes_existing_batches_and_survives_last_batch_retry(
    spark, folder, ids
):
    for batch_id in (0, 1):
        Layer(folder, ids).write_batch(spark.range(1), batch_id)
    Layer(folder, ids).replace(spark.range(7, 9))
    for batch_id in (1, 2):
        Layer(folder, ids).write_batch(spark.range(1), batch_id)
    assert_rows(Layer(folder, ids).read_batches(), [(7, 1), (8, 1), (0, 2)])
    assert [batch.path for batch in Layer(folder, ids).expired()] == [
        f"{folder}/batch_id={n}" for n in (0, 1)
    ]


def test_layer_and_versioned_table_cannot_share_directory(spark, folder, ids):
    Layer(folder / "layer", ids).replace(spark.range(1))
    save_table(spark.range(1), folder / "table")
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), folder / "layer")
    with pytest.raises(FileExistsError):
        Layer(folder / "table", ids).replace(spark.range(1))


def test_failed_write_leaves_no_partial_output(spark, folder, ids):
    layer = Layer(folder, ids)
    layer.append(spark.range(1))
    failing_df = spark.range(4, numPartitions=1).filter(
        F.assert_true(F.col("id") < 3).isNull()
    )
    with pytest.raises(PySparkException):
        layer.append(failing_df)
    assert folder.names() == ["batch_id=0"]


def test_parquet_reader_ignores_staging_files_from_crashed_run(spark, folder, ids):
    Layer(folder, ids).write_batch(spark.range(1), 0)
    with folder.drafting() as staging_dir:
        spark.range(5).write.parquet(staging_dir.path)
    assert_rows(spark.read.parquet(folder.path), [(0, 0)])


def test_backfill_splits_only_large_batches(spark, folder, ids, at_any_size):
    batched_df = spark.range(1000).withColumn(BATCH_ID, F.least("id", F.lit(3)))
    layer = Layer(folder, ids, keep=2, file_bytes=4000)
    layer.backfill(batched_df, scatter=F.col("id"))
    assert [file.parent.name for file in data_files(folder)] == ["batch_id=2"] + 4 * [
        "batch_id=3"
    ]
    assert_rows(layer.read(), [(i,) for i in range(2, 1000)])


@pytest.mark.parametrize("settings", [{"keep": 0}, {"file_format": "orc"}])
def test_invalid_settings_are_rejected(folder, ids, settings):
    with pytest.raises(ValueError):
        Layer(folder, ids, **settings)


def test_mirror_round_trip_only_trims_whitespace_and_nulls_empty_strings(spark, folder):
    preserved = [
        "a,b",
        '"',
        '"a"',
        'a "b", c',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\n\nb",
        "#a",
        "é😀",
        "null",
        " a",
        "a\x00b",
    ]
    preserved += [
        "a\\",
        "a\\b",
        "a\\\\b",
        'a\\"b',
        "a,\\",
        "a,\\\\b",
        '\\"',
        "﻿a",
        "x" * 60_000,
    ]
    normalized = {" a\t": "a", "": None, " \n": None, ' "a" ': '"a"', None: None}
    layer = Layer(folder, PAYMENT, "csv")
    payments = [
        {"txn_id": text, "city": text, "lon": 1e-9}
        for text in (*preserved, *normalized)
    ]
    layer.write_batch(
        make_df(spark, PAYMENT, [*payments, {}, {"txn_id": "", "event_ts": ""}]), 0
    )
    expected = [
        (text, text, 1e-9) for text in (*preserved, *normalized.values())
    ] + 2 * [(None, None, None)]
    assert_rows(layer.read().select("txn_id", "city", "lon"), expected)


def test_mirror_files_have_header_and_backslash_escaped_quotes(spark, folder):
    payment = {"txn_id": "t", "event_ts": "", "merchant": 'The "Shop"', "amount": 2.5}
    Layer(folder, PAYMENT, "csv").write_batch(make_df(spark, PAYMENT, [payment]), 0)
    (file,) = data_files(folder, "**/*.csv")
    assert file.read_text().splitlines() == [
        ",".join(PAYMENT.names),
        't,"",,,"The \\"Shop\\"",,2.5,,,,,,',
    ]


def test_mirror_reader_skips_file_deleted_during_read(folder, tmp_path):
    for name in ("old", "new one", "1+1=100%"):
        (tmp_path / f"{name}.csv").write_text(f"header\n{name}\n")
    mirror_df = read_mirror(folder)
    (tmp_path / "old.csv").unlink()
    assert_rows(
        mirror_df.select("file_name", "txn_id"),
        [("new one.csv", "new one"), ("1+1=100%.csv", "1+1=100%")],
    )


def test_mirror_reader_parses_only_decimal_numbers(folder, tmp_path):
    amounts = {
        "1.5E3": 1500.0,
        "-.5": -0.5,
        "+7.": 7.0,
        "12f": None,
        "1.5d": None,
        "0x1p3": None,
        "NaN": None,
    }
    (tmp_path / "file.csv").write_text(
        "header\n" + "".join(f"{text},,,,,,{text}\n" for text in amounts)
    )
    assert_rows(read_mirror(folder).select("txn_id", "amount"), amounts.items())


def test_restore_mirror_preserves_file_names_and_prevents_path_traversal(spark, folder):
    names = [
        "plain.csv",
        "_hidden.csv",
        "../outside.csv",
        "a+b %20:é.csv",
        "not-zipped.gz",
    ]
    mirror_dir = folder / "mirror"
    restore_mirror(
        make_df(
            spark, MIRROR_FILE, [(name, None, f"header\n{name}\n") for name in names]
        ),
        mirror_dir,
    )
    assert_rows(
        read_mirror(mirror_dir).select("file_name", "txn_id"),
        [(name, name) for name in names],
    )
    assert folder.names() == ["mirror"]
