"""Exact top-k search over a DataFrame of vectors, with one M-tree per shard.

Vectors are hash-partitioned into bounded shards. The hash includes the id, so identical vectors don't cause skew.
The index is a DataFrame with one row per page. Queries are batched into bounded blocks: each task searches one
shard for one block, and only its local top k per query are shuffled.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import expand_indices
from swipelake.llm.common.tasks import distribute_library
from swipelake.llm.search.mtree import PAGE_SIZE, Page, BestFirstSearch, build_tree
from swipelake.workspace import materialize

SHARD_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 12

# Inner products cannot overflow int64 as long as squared norms stay below this limit.
_MAX_SQUARED_NORM = 9e18

_ENTRY_FIELDS = ("targets", "lifts", "radii", "parent_distances")
_PAGE_SCHEMA = """shard int, page int, is_leaf boolean, vectors array<long>,
    targets array<long>, lifts array<double>, radii array<double>, parent_distances array<double>"""


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to an integer `vector` using floor(scale * x).

    Drops rows with a null id, embedding or component, and rows with a component that is non-finite or
    large enough for scores to overflow int64.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_index(
    vectors: DataFrame, shard_vectors: int = SHARD_VECTORS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build one M-tree per shard over the deduplicated (`vec_id`, `vector`) rows and materialize the pages."""
    distribute_library(vectors.sparkSession)

    def build_shard_pages(key: tuple, shard: pa.Table) -> pa.Table:
        pages = build_tree(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"]), page_size
        )
        columns = {
            "shard": pa.repeat(key[0], len(pages)),
            "page": np.arange(len(pages), dtype=np.int32),
            "is_leaf": [page.is_leaf for page in pages],
            "vectors": [page.vectors.ravel() for page in pages],
        }
        return pa.table(
            columns
            | {name: [getattr(page, name) for page in pages] for name in _ENTRY_FIELDS}
        )

    sharded, _ = _assign_groups(vectors, "shard", shard_vectors)
    return materialize(
        sharded.groupBy("shard").applyInArrow(build_shard_pages, _PAGE_SCHEMA)
    )


def top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = True,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top k matches for each query (`vec_id`, `vector`) as `query_id`, `rank`, `vec_id` and `score`.

    The score is the inner product, with shorter vectors zero-padded. Ties are broken by ascending id. With
    `exclude_self`, vectors with the query's id are skipped. Queries are deduplicated, and distinct queries with the
    same id share one ranking. Other columns are ignored. The result is empty if `index` or `queries` is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distribute_library(index.sparkSession)

    def search_shard(serialized_pages: pa.Table, query_block: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 3
        if len(serialized_pages) and len(query_block):
            pages = _deserialize_pages(serialized_pages)
            query_ids = query_block["vec_id"].to_numpy()
            query_matrix = _to_padded_matrix(
                query_block["vector"], pages[-1].vectors.shape[1]
            )
            query_indices, *ids_and_scores = BestFirstSearch(
                pages, query_ids, query_matrix, k, exclude_self
            ).results()
            hits = [query_ids[query_indices], *ids_and_scores]
        return pa.table(hits, names=["query_id", "vec_id", "score"])

    query_blocks, num_blocks = _assign_groups(queries, "block", block_queries)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    pages_by_task = index.withColumn("block", _explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    queries_by_task = query_blocks.withColumn(
        "shard", _explode_range(num_shards)
    ).groupBy("shard", "block")
    hits = pages_by_task.cogroup(queries_by_task).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about `group_size`. Return the distinct rows with group ids, and the group count."""
    num_groups = max(math.ceil(vectors.count() / group_size), 1)
    assigned = vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.hash("vec_id", "vector"), F.lit(num_groups)).alias(group_col),
    )
    # Duplicate rows hash to the same group, so one shuffle covers both deduplication and grouping.
    return assigned.repartition(group_col).distinct(), num_groups


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Convert lists to a zero-padded matrix. Components past `width` are dropped, as they would only multiply zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[expand_indices(lengths)] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _deserialize_pages(serialized_pages: pa.Table) -> list[Page]:
    serialized_pages = serialized_pages.sort_by("page")
    pages = []
    for row, is_leaf in enumerate(serialized_pages["is_leaf"].to_pylist()):
        entries = {
            name: serialized_pages[name][row].values.to_numpy()
            for name in _ENTRY_FIELDS
        }
        vectors = (
            serialized_pages["vectors"][row]
            .values.to_numpy()
            .reshape(len(entries["targets"]), -1)
        )
        pages.append(Page(is_leaf=is_leaf, vectors=vectors, **entries))
    return pages
