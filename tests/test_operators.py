"""Check the skew-handling operators against plain Python reference implementations."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from swipelake.operators.asof import asof_join
from swipelake.operators.graph import connected_components
from swipelake.operators.joins import HotKeys, lookup_join
from swipelake.operators.ordered import (
    cumulative_distribution,
    percentile,
    with_previous,
    with_running_aggregates,
)
from swipelake.operators.skew import split_off_hot_keys
from swipelake.operators.versions import (
    get_current_payments,
    deduplicate_records,
    get_max_row_per_key,
    deduplicate_by_key,
)
from swipelake.sizes import fits_broadcast
from swipelake.workspace import materialize
from tests.compare import assert_rows, sort_rows, rows
from tests.samples import (
    MEDIUM_INPUT_CONF,
    configured,
    make_payment,
    make_silver,
    make_df,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return (key, step, value) rows with unique steps, where most rows share one hot key."""
    rng = random.Random(1)
    keys = ["hot"] * 12 + [None, "", "a", "b"]
    return [
        (rng.choice(keys), step, rng.randrange(-5, 50))
        for step in rng.sample(range(10_000), 2000)
    ]


@pytest.fixture
def stored(spark, skewed):
    return materialize(make_df(spark, "key string, step int, value int", skewed))


def sorted_rows_by_key(skewed) -> list[list[tuple]]:
    return [
        list(group) for _, group in groupby(sort_rows(skewed), key=lambda row: row[0])
    ]


def largest_task_share(df) -> float:
    sizes = [len(partition) for partition in df.rdd.glom().collect()]
    return max(sizes) / sum(sizes)


def test_with_previous_returns_preceding_row_per_key(stored, skewed, at_any_size):
    result = with_previous(stored, ["key"], ["step"], "value").select(
        "step", "previous.value"
    )
    expected = [
        (row[1], previous_row and previous_row[2])
        for group in sorted_rows_by_key(skewed)
        for previous_row, row in zip([None, *group], group)
    ]
    assert_rows(result, expected)


def test_running_aggregates_accumulate_across_partitions(stored, skewed, at_any_size):
    result = with_running_aggregates(
        stored,
        ["key"],
        ["step"],
        sums={"s": "value"},
        maxima={"m": "value"},
        totals={"t": "value"},
    )
    expected = []
    for group in sorted_rows_by_key(skewed):
        values = [value for *_, value in group]
        running_aggregates = zip(group, accumulate(values), accumulate(values, max))
        expected += [
            (*row, running_sum, running_max, sum(values))
            for row, running_sum, running_max in running_aggregates
        ]
    assert_rows(result, expected)


def test_running_aggregates_without_keys_use_global_order(stored, skewed, at_any_size):
    result = with_running_aggregates(
        stored, [], ["step"], sums={"rank": F.lit(1)}
    ).select("rank", "step")
    assert_rows(result, enumerate(sorted(step for _, step, _ in skewed), start=1))


def test_hot_key_sort_is_distributed_across_tasks(spark, stored, as_if_large):
    with configured(spark, NO_COALESCE_CONF):
        assert largest_task_share(with_previous(stored, ["key"], ["step"])) < 0.5


def test_percentiles_are_exact(stored, skewed, at_any_size):
    percents = (1, 50, 99, 100)
    result = (
        cumulative_distribution(stored, ["key"], "value")
        .groupBy("key")
        .agg(*(percentile("value", p) for p in percents))
    )
    expected = []
    for group in sorted_rows_by_key(skewed):
        values = sorted(value for *_, value in group)
        expected.append(
            (group[0][0], *(values[-(-len(values) * p // 100) - 1] for p in percents))
        )
    assert_rows(result, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_does_not_drop_or_duplicate_rows(
    spark, stored, skewed, at_any_size, how
):
    labels = {"hot": 1, None: 2, "a": 3, "unused": 4}
    result = lookup_join(
        stored,
        materialize(make_df(spark, "key string, label int", labels.items())),
        ["key"],
        how,
    )
    assert_rows(
        result,
        [
            (*row, labels.get(row[0]))
            for row in skewed
            if how == "left" or row[0] in labels
        ],
    )


def test_only_tables_within_threshold_are_broadcast(spark, stored):
    assert fits_broadcast(stored)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(stored)


def test_salting_distributes_duplicate_rows_only_for_hot_keys(spark):
    keys_df = spark.range(3200, numPartitions=32).select(
        F.when(F.col("id") > 9, -1).otherwise(F.col("id")).alias("key")
    )
    salt_counts = dict(
        rows(
            HotKeys(keys_df, ["key"])
            .salted(keys_df)
            .groupBy("key")
            .agg(F.count_distinct("_salt"))
        )
    )
    assert salt_counts.pop(-1) > 8
    assert set(salt_counts.values()) == {1}


@pytest.mark.parametrize("max_broadcast_quotes", [0, 1000])
def test_asof_join_matches_latest_effective_quote(
    spark, stored, skewed, at_any_size, max_broadcast_quotes
):
    rng = random.Random(2)
    quotes = [
        (key, step, rng.choice([None, 1, 2, 3]))
        for key, step, _ in rng.choices(skewed[:40], k=90)
    ]
    result = asof_join(
        stored,
        make_df(spark, "key string, since int, rate int", quotes),
        key="key",
        time="step",
        since="since",
        value="rate",
        max_broadcast_quotes=max_broadcast_quotes,
    )

    def get_effective_rate(key, step):
        candidates = [
            (since, rate)
            for quote_key, since, rate in quotes
            if quote_key == key and rate and since <= step
        ]
        return max(candidates)[1] if candidates and key is not None else None

    assert_rows(
        result,
        [
            (key, step, value, get_effective_rate(key, step))
            for key, step, value in skewed
        ],
    )


def test_connected_components_of_long_chain_star_and_pair(spark, at_any_size):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    labels = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = (
        labels.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_rows(components, [(0, 299, 300), (1000, 1199, 200), (-2, -1, 2)])


def test_current_payment_is_latest_version_with_ties_broken_by_max_json_str(spark):
    versions = make_silver(
        spark,
        make_payment("a", "10:00:00", json_str="z", amount=1.0),
        make_payment("a", "10:00:01", json_str="a", amount=None),
        # The emoji sorts last by code point, but would sort first by UTF-16 code unit.
        make_payment("b", json_str="～", amount=9.0),
        make_payment("b", json_str="😀", amount=2.0),
        make_payment("b", json_str="😀", amount=2.0),
    )
    assert_rows(get_current_payments(versions, "amount"), [("a", None), ("b", 2.0)])


def test_only_keys_exceeding_task_capacity_are_split_off(spark, stored, skewed):
    assert split_off_hot_keys(stored, ["key"])[1] is None
    with configured(spark, MEDIUM_INPUT_CONF):
        assert split_off_hot_keys(stored, ["step"])[1] is None
        regular_df, hot_df = split_off_hot_keys(stored, ["key"])
    assert_rows(regular_df.union(hot_df), skewed)
    assert ("hot",) in set(rows(hot_df.select("key"))) - set(
        rows(regular_df.select("key"))
    )


def test_deduplicate_by_key_reduces_duplicates_and_preserves_unique_rows(
    spark, at_any_size
):
    # Spark's hash functions skip nulls, so these two keys collide.
    colliding_rows = [("x", None, 1), (None, "x", 2)]
    unique_rows = [(str(i), "", i) for i in range(500)]
    duplicate_rows = [
        (key, key, value) for key in ("often", None) for value in range(200)
    ]
    input_df = materialize(
        make_df(
            spark,
            "a string, b string, value int",
            colliding_rows + unique_rows + duplicate_rows,
        )
    )
    result = deduplicate_by_key(
        input_df, ["a", "b"], lambda df: get_max_row_per_key(df, ["a", "b"], ["value"])
    )
    assert_rows(
        result,
        [*colliding_rows, *unique_rows, ("often", "often", 199), (None, None, 199)],
    )


def test_deduplicate_records_shuffles_only_offset_ranges_with_duplicates(spark, capsys):
    offsets = spark.range(100_000).union(spark.range(15_000, 18_000))
    bronze = materialize(
        offsets.selectExpr("'t' AS topic", "0 AS partition", "id AS offset")
    )
    # The 3,000 duplicate offsets exceed this broadcast threshold, but the two ranges containing them do not.
    with configured(
        spark, MEDIUM_INPUT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    ):
        records = deduplicate_records(bronze)
    records.explain()
    assert "LeftAnti" in capsys.readouterr().out
    assert_rows(
        records.agg(F.count("*"), F.count_distinct("offset")), [(100_000, 100_000)]
    )
