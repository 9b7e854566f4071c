"""Tests for the physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swipelake.operators.messages import parse, to_bronze, to_silver
from swipelake.operators.versions import get_current_payments
from swipelake.operators.windows import to_gold
from swipelake.plans.models.anomalies import compute_baselines, score_windows
from swipelake.plans.monitoring.offsets import bronze_offset_audit
from swipelake.plans.realtime.alerts import known_countries, unknown_uses
from swipelake.plans.realtime.retries import count_attempts, match_retries
from swipelake.plans.reports.spend import top_cards_daily
from swipelake.plans.reports.totals import gold_usd_normalized
from swipelake.sinks.layer import Layer
from swipelake.sources.tables import read_table
from swipelake.streaming.queries import ForeachBatchSink, Query, run
from swipelake.workspace import materialize_for_joins
from tests.samples import MEDIUM_INPUT_CONF, configured, make_message


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def columns_read(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_silver_has_no_shuffles_or_python_udfs(spark, sample_dir, plan):
    plan_text = plan(
        to_silver(parse(to_bronze(read_table(spark, sample_dir, "topic_records"))))
    )
    assert count_shuffles(plan_text) == 0
    assert "Python" not in plan_text


def test_gold_reads_only_payload_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir, plan
):
    plan_text = plan(to_gold(read_table(spark, sample_dir, "topic_records")))
    assert columns_read(plan_text) == [{"value"}]
    assert count_shuffles(plan_text) == 1
    assert "partial_sum" in plan_text and "SortAggregate" not in plan_text


def test_offset_audit_prunes_payload_column(spark, sample_dir, plan):
    assert columns_read(plan(bronze_offset_audit(spark, sample_dir))) == [
        {"topic", "partition", "offset", "kafka_ts"}
    ]


def test_non_duplicate_payment_scan_prunes_payload_column(spark, sample_dir, plan):
    with configured(spark, MEDIUM_INPUT_CONF):
        plan_text = plan(
            get_current_payments(
                read_table(spark, sample_dir, "silver_history"), "amount"
            ).filter("amount > 5")
        )
    assert {"txn_id", "amount"} in columns_read(plan_text)
    assert "GreaterThan(amount,5.0)" in plan_text


def test_top_cards_uses_partial_window_group_limit(spark, sample_dir, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(top_cards_daily(spark, sample_dir))
    )


def test_fx_rate_lookup_avoids_nested_loop_cartesian_and_sort_merge_joins(
    spark, sample_dir, plan
):
    plan_text = plan(gold_usd_normalized(spark, sample_dir))
    assert not re.search("NestedLoop|CartesianProduct|SortMergeJoin", plan_text)


def test_batch_join_does_not_shuffle_history(spark, sample_dir, plan, as_if_large):
    records_df, history_df = (
        read_table(spark, sample_dir, name)
        for name in ("topic_records", "silver_history")
    )
    baselines_df = materialize_for_joins(compute_baselines(history_df), "card_id")
    for joined_df in (
        unknown_uses(records_df, known_countries(history_df)),
        score_windows(to_gold(records_df), baselines_df),
    ):
        plan_text = plan(joined_df)
        # Both shuffles are on the batch side: one for its aggregation and one for the join.
        assert "SortMergeJoin" in plan_text and count_shuffles(plan_text) == 2


def test_skewed_purchase_key_is_distributed_across_tasks(spark, topic, folder):
    purchase = {"merchant": "shop", "currency": "USD"}
    for event_time, status in (("10:00:00", "DECLINED"), ("10:01:00", "APPROVED")):
        topic.send(
            *(
                make_message(
                    event_time, txn_id=f"{status}{n}", status=status, **purchase
                )
                for n in range(30)
            )
        )
    attempts_df = count_attempts(read_table(spark, topic.data_dir, "topic_records"))
    layer = Layer(folder / "attempts", attempts_df.schema)
    partition_counts = Counter()
    layer.append(attempts_df)
    counting_sink = ForeachBatchSink(
        lambda batch_df, _: partition_counts.update(
            batch_df.select(F.spark_partition_id()).collect()
        )
    )
    run(Query(match_retries(layer.stream()), counting_sink, folder / "progress"))
    assert partition_counts.total() == 900 and len(partition_counts) > 1
