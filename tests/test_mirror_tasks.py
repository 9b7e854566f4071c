"""Tests for partitioning CSV mirror files across tasks. All records, including malformed ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from swipelake.sources.mirror import read_mirror
from tests.compare import assert_rows
from tests.reads import RowsReadCounter
from tests.samples import configured


@pytest.fixture(autouse=True)
def splits_of_eight_small_files(spark):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        yield


def add_files(directory, prefix: str, count: int, record: str) -> None:
    for i in range(count):
        (directory / f"{prefix}{i}.csv").write_text(f"header\n{record}\n")


@pytest.mark.parametrize(("files_per_core", "tasks_per_core"), [(2, 1), (24, 3)])
def test_small_files_are_coalesced_and_partitions_scale_with_file_count(
    spark, folder, tmp_path, files_per_core, tasks_per_core
):
    cores = spark.sparkContext.defaultParallelism
    add_files(tmp_path, "small", files_per_core * cores, "t")
    assert read_mirror(folder).rdd.getNumPartitions() == tasks_per_core * cores


def test_large_files_get_dedicated_partitions_and_each_file_is_read_once(
    spark, folder, tmp_path
):
    add_files(tmp_path, "small", 100, "t")
    add_files(tmp_path, "large", 3, "t" * 900_000)
    mirror_df = read_mirror(folder)
    read_counter = RowsReadCounter(spark)
    file_partitions = mirror_df.select("file_name", F.spark_partition_id()).collect()
    assert read_counter.total() == len(file_partitions) == 103
    large_file_partitions = {
        partition for name, partition in file_partitions if name.startswith("large")
    }
    assert (
        len(large_file_partitions)
        == sum(partition in large_file_partitions for _, partition in file_partitions)
        == 3
    )


def test_edge_case_records_parse_consistently_across_file_sizes(folder, tmp_path):
    text = 'header\nagain,,,,,,1\nagain,,,,,,1\n\n,,,,,,much\n"",\n"a\n\\"b\\"",,,,,,2,,,,,,,surplus'
    sizes = (len(text), 128 << 10, (128 << 10) + 1)
    for size in sizes:
        (tmp_path / f"{size}.csv").write_text(text.ljust(size, "s"))
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("header\n")
    records = [
        ("again", 1.0),
        ("again", 1.0),
        (None, None),
        (None, None),
        ('a\n"b"', 2.0),
    ]
    expected = [(f"{size}.csv", *record) for size in sizes for record in records]
    assert_rows(read_mirror(folder).select("file_name", "txn_id", "amount"), expected)


def test_quoted_field_can_exceed_read_buffer_size(folder, tmp_path):
    add_files(tmp_path, "long", 1, '"' + 'é,\\"\n' * 50_000 + '",next')
    assert_rows(
        read_mirror(folder).select("txn_id", "event_ts"), [('é,"\n' * 50_000, "next")]
    )


def test_empty_or_missing_mirror_has_no_rows(folder):
    assert read_mirror(folder).count() == read_mirror(folder / "missing").count() == 0
