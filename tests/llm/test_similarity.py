import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from swipelake.llm.queries import jaccard_groups
from swipelake.llm.similarity import join
from swipelake.llm.similarity.join import (
    drop_near_duplicates,
    find_similar_pairs,
    similarity_groups,
)
from swipelake.llm.similarity.prefixes import PrefixSignatureGenerator, SimilarityConfig
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    id_counts,
    generate_text,
    collect_sorted_rows,
    read_sample_table,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_links(sets: list[frozenset], percent: int) -> set[tuple[int, int]]:
    def is_similar(a: frozenset, b: frozenset) -> bool:
        passes_size_filter = 100 * min(len(a), len(b)) >= percent * max(
            len(a), len(b), 1
        )
        return passes_size_filter and 100 * (overlap := len(a & b)) >= percent * (
            len(a) + len(b) - overlap
        )

    return {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    }


def brute_force_groups(texts: list, config: SimilarityConfig) -> list[tuple[int, int]]:
    """Return the shingle count and connected component ID of each text."""
    sets = [shingles(text, config.words) for text in texts]
    labels = list(range(len(sets)))
    for a, b in brute_force_links(sets, config.percent):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return list(zip(map(len, sets), labels))


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate clusters of texts, each a small edit of an earlier one, so that many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 4, 9, 12, 21, 42, 80, 165):
        cluster = [generate_text(seed + length, length).split()]
        for _ in range(24):
            words = list(rng.choice(cluster))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = generate_text(
                rng.randrange(10**6), rng.randrange(3)
            ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "counts", [[1], [500], [1, 1, 1, 500, 9000], [0] * 5 + [9000] * 4, [100, 100, 9000]]
)
@pytest.mark.parametrize(
    "words, percent", [(3, 90), (5, 80), (1, 50), (2, 100), (1, 3)]
)
def test_prefix_filter_has_no_false_negatives(words, percent, counts):
    config = SimilarityConfig(words, percent, counters=1024)
    texts = generate_near_duplicates(percent)
    generator = PrefixSignatureGenerator(
        config, np.random.default_rng(0).choice(counts, 1024)
    )
    sets = list(config.sets(pa.array(texts)))
    buckets = defaultdict(list)
    for doc_id, tokens in enumerate(sets):
        for signature, bound in zip(
            *(array.tolist() for array in generator.signatures(tokens))
        ):
            buckets[signature].append((doc_id, bound))

    def min_slack(*doc_ids: int) -> int:
        return min(config.spare(len(sets[doc_id])) for doc_id in doc_ids)

    filtered_matches = Counter(
        (a, b)
        for members in buckets.values()
        for (a, bound_a), (b, bound_b) in combinations(members, 2)
        if config.is_enough(
            min(bound_a, bound_b) + min_slack(a, b), len(sets[a]) + len(sets[b])
        )
    )
    candidates = {
        pair for pair, count in filtered_matches.items() if count > min_slack(*pair)
    }
    expected_pairs = brute_force_links(
        [shingles(text, words) for text in texts], percent
    )
    assert expected_pairs and expected_pairs <= candidates
    all_matches = Counter(
        (a, b)
        for members in buckets.values()
        for (a, _), (b, _) in combinations(members, 2)
    )
    assert all(
        all_matches[a, b] > max(min_slack(a), min_slack(b)) for a, b in expected_pairs
    )


def test_frequent_token_signature_count_is_proportional_to_set_size():
    config = SimilarityConfig(3, 90, counters=4)
    (tokens,) = config.sets(pa.array([LONG_TEXT]))
    signatures, _ = PrefixSignatureGenerator(
        config, np.array([100, 100, 100, 9000])
    ).signatures(tokens)
    assert (
        0.1 * len(tokens) < len(signatures) < 0.5 * len(tokens)
        and not np.isin(signatures, tokens).any()
    )


def test_groups_match_brute_force_with_frequent_tokens_and_small_tiles(
    spark, as_if_large
):
    config = SimilarityConfig(3, 90, counters=64)
    long_texts = [LONG_TEXT, LONG_TEXT + " more", LONG_TEXT[:500_000]]
    texts = [
        *generate_near_duplicates(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        *long_texts,
    ]
    actual = collect_sorted_rows(
        similarity_groups(documents(spark, texts), config, tile=3)
    )
    assert [
        (row["n_shingles"], row["component_id"]) for row in actual
    ] == brute_force_groups(texts, config)


def test_pairs_match_brute_force(spark):
    texts = generate_near_duplicates(2)
    sets = [shingles(text, 5) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(counters=1 << 12), tile=5
    )
    class_ids = [sets.index(tokens) for tokens in sets]
    assert sorted(members_df.collect()) == [
        (doc_id, class_ids[doc_id]) for doc_id, tokens in enumerate(sets) if tokens
    ]
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in brute_force_links(sets, 80) if {*pair} <= {*class_ids}
    )


def test_deduplicates_large_cluster_and_edge_cases_with_few_comparisons(
    spark, monkeypatch
):
    words = generate_text(3, 300).split()
    pair_counts = []
    original_verified = join._SimilarityIndex.verified
    cluster = [
        " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 :]]) for n in range(400)
    ]
    duplicate = {"doc_id": 500, "text": "a repeated row"}
    without_id = [{"text": cluster[7]}, {"text": "alone"}]
    same_id = [
        {"doc_id": 600, "text": cluster[9]},
        {"doc_id": 600, "text": "another text"},
    ]
    df = documents(
        spark, [*cluster, None, "", duplicate, duplicate, *without_id, *same_id]
    )
    df = with_conflicting_columns(df, "size", "node")

    def verified_spy(index, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verified(index, pairs_df)

    monkeypatch.setattr(join._SimilarityIndex, "verified", verified_spy)
    deduplicated_df = drop_near_duplicates(df, SimilarityConfig(counters=1 << 16))
    assert deduplicated_df.columns == df.columns
    assert id_counts(deduplicated_df) == dict.fromkeys([0, 400, 401, 500, 600, None], 1)
    assert sum(pair_counts) < 10 * len(cluster)


def test_bucket_rows_scale_linearly_despite_random_collisions(spark, monkeypatch):
    config = SimilarityConfig(1, 90, counters=1 << 11)
    rng = random.Random(4)
    texts = []
    # Synthetic texts that share words only by chance. Every tenth text has a near duplicate.
    for i in range(500):
        words = [
            f"w{word}"
            for word in rng.sample(range(200_000), int(20 * 15 ** rng.random()))
        ]
        texts += [" ".join(words[start:]) for start in range(1 + (i % 10 == 0))]
    member_counts = []
    original_size_filter = join._SimilarityIndex._near_another_in_size

    def size_filter_spy(index, members_df):
        member_counts.append(members_df.count())
        return original_size_filter(index, members_df)

    monkeypatch.setattr(join._SimilarityIndex, "_near_another_in_size", size_filter_spy)
    for corpus in (texts[: len(texts) // 5], texts):
        actual = collect_sorted_rows(
            similarity_groups(documents(spark, corpus), config)
        )
        assert [
            (row["n_shingles"], row["component_id"]) for row in actual
        ] == brute_force_groups(corpus, config)
    subset_count, full_count = member_counts
    assert full_count < 2 * 5 * subset_count


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(
        documents(spark, []), SimilarityConfig(counters=64)
    ).isEmpty()


def test_groups_match_brute_force_on_sample_tables(spark, sample_dir):
    texts = [
        document["text"] for document in read_sample_table(sample_dir, "documents")
    ]
    actual = [
        (row["n_shingles"], row["component_id"])
        for row in collect_sorted_rows(jaccard_groups(spark, sample_dir))
    ]
    assert actual == brute_force_groups(texts, SimilarityConfig(3, 90))
