"""Tests for snapshot and upsert tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from swipelake.sinks.tables import SnapshotTable, UpsertTable
from tests.compare import assert_rows
from tests.samples import make_df


def make_changes(spark, *rows):
    return make_df(spark, "key string, rank int, note string", rows)


def test_failed_replace_preserves_previous_snapshot(spark, folder):
    table = SnapshotTable(folder, spark.range(0).schema)
    assert table.read().isEmpty()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9, numPartitions=1).filter(
                F.assert_true(F.col("id") < 5).isNull()
            )
        )
    assert_rows(table.read(), [(0,), (1,)])


def test_reader_is_isolated_from_next_replace(spark, folder):
    table = SnapshotTable(folder, spark.range(0).schema)
    table.replace(spark.range(5))
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(2))
    assert (snapshot_df.count(), table.read().count()) == (1, 2)
    assert folder.numbers("version") == [1, 2]


def test_upsert_keeps_latest_row_per_key_and_ignores_retried_batch(
    spark, folder, at_any_size
):
    def open_table() -> UpsertTable:
        return UpsertTable(folder, make_changes(spark).schema, keys=["key"])

    open_table().write_batch(
        make_changes(spark, ("a", 9, "first"), (None, 1, "first"), ("b", 1, "first")), 0
    )
    open_table().write_batch(
        make_changes(spark, ("a", 1, None), (None, 2, "second")), 1
    )
    open_table().write_batch(make_changes(spark), 2)
    open_table().write_batch(make_changes(spark, ("a", 5, "retried")), 1)
    assert_rows(
        open_table().read(), [("a", 1, None), (None, 2, "second"), ("b", 1, "first")]
    )


def test_upsert_respects_precedence_and_keeps_existing_row_on_tie(
    spark, folder, at_any_size
):
    table = UpsertTable(
        folder, make_changes(spark).schema, keys=["key"], precedence=["rank"]
    )
    table.create(
        make_changes(
            spark,
            ("a", 1, "old"),
            ("a", 2, "stored"),
            ("b", 2, "stored"),
            ("c", 2, "stored"),
        )
    )
    table.create(make_changes(spark, ("z", 1, "ignored")))
    table.write_batch(
        make_changes(
            spark,
            ("a", 1, "stale"),
            ("b", 2, "tied"),
            ("c", 3, "newer"),
            ("c", 4, "newest"),
        ),
        0,
    )
    assert_rows(
        table.read(), [("a", 2, "stored"), ("b", 2, "stored"), ("c", 4, "newest")]
    )


def test_changes_are_compacted_into_snapshots_and_cleaned_up(spark, folder):
    table = UpsertTable(folder, make_changes(spark).schema, keys=["key"], max_pending=1)
    for batch_id in range(7):
        table.write_batch(
            make_changes(spark, ("shared", batch_id, None), (f"k{batch_id}", 0, None)),
            batch_id,
        )
    assert_rows(
        table.read(),
        [("shared", 6, None), *((f"k{batch_id}", 0, None) for batch_id in range(7))],
    )
    assert (folder / "snapshots").numbers("version") == [5, 7]
    assert (folder / "changes").numbers("version") == [6, 7]
