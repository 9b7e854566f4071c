import math

import numpy as np
import pytest

from swipelake.llm.queries import nearest_vectors
from swipelake.llm.search.mtree import BestFirstSearch, build_tree
from swipelake.llm.search.top_k import build_index, quantize, top_k
from swipelake.plans.statements import sql_for
from tests.compare import assert_rows, assert_same_table
from tests.llm.corpora import run_reference_sql, with_conflicting_columns

RANDOM = np.random.default_rng(0)
CLUSTERED = RANDOM.integers(-1000, 1000, (30, 8)).repeat(100, axis=0) + RANDOM.integers(
    -20, 20, (3000, 8)
)
VECTOR_DATASETS = {
    "scattered": RANDOM.integers(-500, 500, (700, 32)),
    "clustered": CLUSTERED,
    "of very different lengths": RANDOM.integers(-9, 9, (500, 4))
    * RANDOM.choice([1, 100, 10**8], (500, 1)),
    "full of ties": RANDOM.integers(-1, 2, (500, 3)),
    "all the same": np.full((300, 5), 7),
    "all zero": np.zeros((50, 2), np.int64),
    "fewer than wanted": RANDOM.integers(-5, 5, (4, 2)),
}


def brute_force_top_k(vectors: dict, query_id: int, k: int) -> list[tuple[int, int]]:
    scores = {
        vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
        for vec_id in vectors
    }
    del scores[query_id]
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


def make_embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


@pytest.mark.parametrize("page_size", [2, 16])
@pytest.mark.parametrize("name", VECTOR_DATASETS)
def test_tree_search_matches_brute_force(name, page_size):
    vectors = VECTOR_DATASETS[name]
    ids = np.random.default_rng(1).permutation(len(vectors))
    query_slice = slice(None, None, len(vectors) // 12 + 1)
    query_indices, neighbor_ids, scores = BestFirstSearch(
        build_tree(ids, vectors, page_size),
        ids[query_slice],
        vectors[query_slice],
        k=10,
    ).results()
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    for i, query_id in enumerate(ids[query_slice].tolist()):
        assert list(
            zip(neighbor_ids[query_indices == i], scores[query_indices == i])
        ) == brute_force_top_k(vectors_by_id, query_id, 10)


def test_stored_bounds_prune_most_distance_computations_for_clustered_vectors():
    normalized = (
        1000 * CLUSTERED / np.linalg.norm(CLUSTERED, axis=1, keepdims=True)
    ).astype(np.int64)
    ids = np.arange(len(normalized))
    assert BestFirstSearch(
        build_tree(ids, normalized, 16), ids[::100], normalized[::100], k=10
    ).computed < 0.25 * 30 * len(normalized)


def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    valid_vectors = dict(
        enumerate(np.random.default_rng(2).normal(size=(150, 3)).tolist())
    )
    valid_vectors |= dict.fromkeys(range(200, 260), [3.0, 3.0, 3.0]) | {
        300: [],
        310: [9.0],
        320: [1.0, 1.0, 1.0, -1e-9],
    }
    invalid_rows = [
        (400, None),
        (410, [1.0, None]),
        (420, [math.nan]),
        (430, [math.inf]),
        (440, [1e30]),
        (None, [9.0]),
    ]
    embeddings_df = make_embeddings(
        spark,
        [
            *valid_vectors.items(),
            (0, valid_vectors[0]),
            (201, valid_vectors[201]),
            *invalid_rows,
        ],
    )
    vectors_df = quantize(
        with_conflicting_columns(embeddings_df, "vector", "score", "shard")
    )
    index = build_index(vectors_df, shard_vectors=60, page_size=8)

    quantized_vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    expected = [
        (query_id, rank, *hit)
        for query_id in quantized_vectors
        if query_id % 10 == 0
        for rank, hit in enumerate(brute_force_top_k(quantized_vectors, query_id, 5), 1)
    ]
    assert_rows(
        top_k(index, vectors_df.filter("vec_id % 10 = 0"), k=5, block_queries=9),
        expected,
    )


def test_handles_empty_tables(spark):
    empty_df = quantize(make_embeddings(spark, []))
    single_vector_df = quantize(make_embeddings(spark, [(1, [1.0])]))
    assert top_k(build_index(empty_df), single_vector_df).isEmpty()
    assert top_k(build_index(single_vector_df), empty_df).isEmpty()


def test_nearest_vectors_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        nearest_vectors(spark, sample_dir),
        run_reference_sql(sql_for(nearest_vectors), sample_dir),
    )
