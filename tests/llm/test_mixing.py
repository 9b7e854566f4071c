import random
from collections import Counter

import pytest

from swipelake.llm.mixing import (
    MixConfig,
    mix_documents,
    assign_round_robin_weights,
    schedule,
)
from swipelake.llm.queries import source_mix
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    id_counts,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)


def weights(spark, source_weights: dict):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    ).coalesce(1)


def reference_targets(
    sizes: dict, source_weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping each source at max_epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: source_weights[source] for source in sizes if source not in capped
        }
        allocations = {
            source: (budget - sum(capped.values()))
            * uncapped_weights[source]
            / sum(uncapped_weights.values())
            for source in uncapped_weights
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a corpus skewed toward one source, its mix config and the scheduled rows."""
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["b"] * 200 + [None] * 100 + ["tiny"] * 5
    rows = [
        {"doc_id": n, "text": "w " * rng.randint(1, 20), "source": source}
        for n, source in enumerate(sources)
    ]
    config = MixConfig(
        weights(spark, {"hot": 1, "b": 1, None: 3, "tiny": 4}), budget=1.0, max_epochs=2
    )
    return (
        documents(spark, rows),
        config,
        collect_sorted_rows(schedule(documents(spark, rows), config)),
    )


def test_stream_is_contiguous_and_maintains_source_proportions(skewed):
    *_, rows = skewed
    stream = sorted(
        (position, row["size"], row["source"])
        for row in rows
        for position in row["positions"]
    )
    targets = {row["source"]: row["target"] for row in rows}
    sampled_sizes = Counter()
    budget = sum(row["size"] for row in rows)
    assert sum(targets.values()) == pytest.approx(budget)
    for position, size, source in stream:
        assert position == sampled_sizes.total()
        sampled_sizes[source] += size
        assert all(
            abs(sampled_sizes[name] - target * sampled_sizes.total() / budget) <= 40
            for name, target in targets.items()
        )
    assert budget - 20 < sampled_sizes.total() <= budget


def test_documents_repeat_only_after_source_is_exhausted(skewed):
    *_, rows = skewed
    copy_counts = {
        name: {len(row["positions"]) for row in rows if row["source"] == name}
        for name in ("hot", "b", None)
    }
    assert copy_counts == {"hot": {0, 1}, "b": {1, 2}, None: {2}}


def test_mix_matches_schedule_regardless_of_partitioning(skewed):
    corpus_df, config, rows = skewed
    mixed = sorted(
        (row["doc_id"], row["at"])
        for row in collect_sorted_rows(
            mix_documents(corpus_df.repartition(3), config, position="at")
        )
    )
    assert mixed == [
        (row["doc_id"], position) for row in rows for position in row["positions"]
    ]


def test_handles_edge_case_rows(spark):
    duplicate_row = {"doc_id": 50, "text": "same row"}
    unweighted_row = {"doc_id": 60, "text": "left out", "source": "unlisted"}
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            LONG_TEXT,
            duplicate_row,
            duplicate_row,
            {"text": "no id"},
            unweighted_row,
        ],
    )
    docs_df = with_conflicting_columns(docs_df, "size", "position", "target")
    mixed_df = mix_documents(
        docs_df,
        MixConfig(weights(spark, {None: 1, "absent": 9}), budget=3, max_epochs=2),
    )
    nonempty_doc_ids = [
        doc_id
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, LONG_TEXT])
        if (text or "").split()
    ]
    assert mixed_df.columns == docs_df.columns
    assert id_counts(mixed_df) == dict.fromkeys([*nonempty_doc_ids, None], 2) | {50: 4}


def test_handles_empty_table(spark):
    empty_df = documents(spark, [])
    assert mix_documents(
        empty_df, MixConfig(assign_round_robin_weights(empty_df, [1]))
    ).isEmpty()


def test_source_mix_matches_brute_force(spark, sample_dir):
    corpus = read_sample_table(sample_dir, "documents")
    rows = collect_sorted_rows(source_mix(spark, sample_dir))
    assert [row["size"] for row in rows] == [
        len(document["text"].encode().split()) for document in corpus
    ]
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    source_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted(sizes))
    }
    targets = reference_targets(sizes, source_weights, 1.5 * sizes.total(), 2)
    max_doc_size = max(row["size"] for row in rows)
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert abs(sampled_sizes[row["source"]] - row["target"]) <= max_doc_size
