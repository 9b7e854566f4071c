"""Tests for intermediate table storage and the library's default Spark configuration."""

from types import SimpleNamespace

import pytest

from swipelake.session import with_defaults
from swipelake.sources.tables import stream_table
from swipelake.streaming import queries
from swipelake.workspace import (
    materialize,
    self_cleaning,
    shared_folder,
    working_tables,
)
from tests.samples import configured

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_intermediate_tables_are_stored_in_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_self_cleaning_deletes_intermediate_tables_and_keeps_result(spark):
    shared_folder(spark).create()
    initial_entries = set(shared_folder(spark).names())
    with working_tables():
        result_df = self_cleaning(
            lambda: materialize(materialize(spark.range(3)).filter("id > 0"))
        )()
        assert (
            result_df.count() == 2
            and len(set(shared_folder(spark).names()) - initial_entries) == 1
        )
    assert set(shared_folder(spark).names()) == initial_entries


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_defaults_preserve_user_config_and_are_unset_on_exit(spark):
    with configured(spark, {"chosen": "by the owner"}):
        with with_defaults(spark, {"chosen": "default", "open": "default"}):
            assert (spark.conf.get("chosen"), spark.conf.get("open")) == (
                "by the owner",
                "default",
            )
        assert (spark.conf.get("chosen"), spark.conf.get("open", None)) == (
            "by the owner",
            None,
        )


@pytest.mark.parametrize("is_local", [True, False])
def test_state_store_defaults_to_rocksdb_only_on_cluster(
    spark, topic, folder, monkeypatch, is_local
):
    monkeypatch.setattr(queries, "is_local", lambda _: is_local)
    topic.send("made-up message")
    providers = []
    recording_sink = queries.ForeachBatchSink(
        lambda batch_df, _: providers.append(
            batch_df.sparkSession.conf.get(STATE_STORE_PROVIDER_KEY)
        )
    )
    queries.run(
        queries.Query(
            stream_table(spark, topic.data_dir, "topic_records"),
            recording_sink,
            folder / "progress",
        )
    )
    assert ["RocksDB" in provider for provider in providers] == [not is_local]
