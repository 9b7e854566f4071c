"""Exact Jaccard similarity self-join of a corpus, and the connected components of its matching pairs.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Bucket nodes by shared signature (see `prefixes`) and merge buckets with identical members. False positives,
   which multiply as the corpus grows, are pruned as soon as set sizes or signature counts rule out a match.
3. Verify candidate pairs on their full texts. Candidates share enough signatures early enough in their prefixes.

Grouping only requires connectivity, not every matching pair. Bucket members are therefore verified against one
leader first, and then only against members that are still in a different group. A million near-duplicates
take about a million comparisons, and no edge between two groups is missed.

Large buckets are split into tiles, one task each. All other joins are many-to-one between materialized tables,
which lets Spark's adaptive query execution split skewed keys.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipelake.llm.common.rows import fetch_rows, row_key
from swipelake.llm.common.tasks import annotate, sanitized_text
from swipelake.llm.common.words import iter_chunks
from swipelake.llm.similarity.prefixes import PrefixSignatureGenerator, SimilarityConfig
from swipelake.operators.graph import connected_components
from swipelake.workspace import materialize, self_cleaning

NEAR_DUPLICATES = SimilarityConfig(words=5, percent=80)

# Target number of bucket members along each side of a tile.
TILE_SIZE = 512

_MEMBER_COLUMNS = ("size", "node", "spare", "signatures", "reach")
_SHINGLE_SET_SCHEMA = "size long, spare long, fingerprint binary, postings array<struct<signature: long, reach: long>>"


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATES,
    tile: int = TILE_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Returns the pairs (`class_a`, `class_b`), smaller id first, and the `doc_id` and `class_id` of each row that
    contains words. `class_id` is the smallest id with the same shingle set, so all members of a class match.
    """
    index = _SimilarityIndex(documents, similarity, tile)
    edges = index.verified(
        index.pairs_across(index.members.withColumn("group", F.col("node")))
    )
    for side in "ab":
        edges = edges.join(
            index.nodes.select("node", "first.doc_id").toDF(side, f"id_{side}"), side
        )
    pairs = edges.select(
        F.least("id_a", "id_b").alias("class_a"),
        F.greatest("id_a", "id_b").alias("class_b"),
    )
    classes = index.nodes.select("fingerprint", F.col("first.doc_id").alias("class_id"))
    return pairs, index.rows.join(classes, "fingerprint").select("doc_id", "class_id")


@self_cleaning
def similarity_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = NEAR_DUPLICATES,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Assign each row to a connected component of similar documents.

    Returns `row_key`, `doc_id`, `n_shingles`, `component_id` and `is_first` for each row. `component_id` is the
    smallest id in the component, including the row's own, and `is_first` flags that document.

    Texts that are null or have no words match nothing. Duplicate rows get identical results. Rows with a null id
    are matched like any other, but `component_id` is null only if the component has no non-null id. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    index = _SimilarityIndex(documents, similarity, tile)
    leader_pairs = materialize(index.pairs_with_leaders())
    initial_components = materialize(connected_components(index.verified(leader_pairs)))

    grouped = index.members.join(initial_components, "node", "left").withColumn(
        "group", F.coalesce("component", "node")
    )
    remaining_pairs = index.pairs_across(materialize(grouped)).join(
        leader_pairs, ["a", "b"], "left_anti"
    )
    components = materialize(
        connected_components(index.verified(remaining_pairs).union(initial_components))
    )

    matched_nodes = index.nodes.join(components, "node")
    representatives = materialize(
        matched_nodes.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    by_fingerprint = index.nodes.join(
        components.join(representatives, "component"), "node", "left"
    )
    by_fingerprint = by_fingerprint.select(
        "fingerprint", F.coalesce("group_first", "first").alias("first")
    )
    representative = F.coalesce("first", _precedence())
    return index.rows.join(by_fingerprint, "fingerprint", "left").select(
        "row_key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["row_key"] == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Deduplicate documents, returning the row with the smallest id in each of the `similarity_groups` unchanged."""
    representative_keys = (
        similarity_groups(documents, similarity)
        .filter("is_first")
        .select("row_key")
        .distinct()
    )
    return fetch_rows(documents, representative_keys).select("row.*")


def _precedence() -> Column:
    """Return a sort key that orders rows by `doc_id`, nulls last."""
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "row_key")


class _SimilarityIndex:
    """Materialized tables for one similarity join.

    Attributes:
        rows: the `size` and `fingerprint` of each document's shingle set.
        nodes: each distinct non-empty set, with its `node` id and its representative document in `first`.
        members: the nodes that may have a match in a `bucket`, with their `signatures` count and `reach` there.
    """

    def __init__(self, documents: DataFrame, similarity: SimilarityConfig, tile: int):
        self._similarity, self._tile = similarity, tile
        texts = documents.select(row_key(), "doc_id", sanitized_text())
        signature_generator = PrefixSignatureGenerator.counted_over(
            documents, similarity
        )
        self.rows = materialize(
            annotate(texts, signature_generator.describe, _SHINGLE_SET_SCHEMA).drop(
                "text"
            )
        )

        shingle_sets = self.rows.filter(F.col("size") > 0).groupBy(
            "fingerprint", "size", "spare"
        )
        shingle_sets = shingle_sets.agg(
            F.min(_precedence()).alias("first"), F.first("postings").alias("postings")
        )
        self.nodes = materialize(
            shingle_sets.withColumn("node", F.monotonically_increasing_id())
        )
        postings = self.nodes.select(
            "node", "size", "spare", F.inline("postings").alias("bucket", "reach")
        )
        members = materialize(
            _filter_by_signature_overlap(
                _find_candidate_buckets(
                    postings.withColumn("signatures", F.lit(1)), similarity
                )
            )
        )
        # Merge again: buckets that differed only by a pruned member are now identical.
        members = materialize(
            _find_candidate_buckets(members, similarity).drop("nodes")
        )
        self.members = materialize(self._near_another_in_size(members))

        shared_counts = self.members.groupBy("node").agg(
            F.sum("signatures").alias("shared")
        )
        candidate_nodes = self.nodes.join(shared_counts, "node").filter(
            F.col("shared") > F.col("spare")
        )
        candidate_nodes = candidate_nodes.select("node", "first.row_key")
        # Deduplicate identical rows so that each text is fetched only once.
        self._texts = materialize(
            texts.join(candidate_nodes, "row_key")
            .dropDuplicates(["row_key"])
            .select("node", "text")
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs between each bucket's leader and its other members.

        The leader has the smallest fraction of its tokens ahead of the bucket's signature. Among near-duplicates,
        this is the least edited one.
        """
        leader_rank = F.struct(
            (F.col("reach") / F.col("size")).alias("share"), *_MEMBER_COLUMNS
        )
        leaders = materialize(
            self.members.groupBy("bucket").agg(F.max(leader_rank).alias("a"))
        )
        bucket_pairs = self.members.select(
            "bucket", F.struct(*_MEMBER_COLUMNS).alias("b")
        ).join(leaders, "bucket")
        return self._candidates(bucket_pairs.filter(F.col("a.node") != F.col("b.node")))

    def pairs_across(self, members: DataFrame) -> DataFrame:
        """Return all candidate pairs whose nodes are not yet in the same `group`.

        Every such pair has a member outside its bucket's largest group. Only those members go on the left side of
        the join, so a bucket dominated by one group stays cheap regardless of its size.
        """
        group_counts = members.groupBy("bucket", "group").count()
        bucket_stats = group_counts.groupBy("bucket").agg(
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max_by("group", "count").alias("largest"),
        )
        members = members.join(
            materialize(bucket_stats.filter(F.col("outsiders") > 0)), "bucket"
        )
        members = members.withColumn("is_outsider", F.col("group") != F.col("largest"))
        member = F.struct(*_MEMBER_COLUMNS, "group", "is_outsider")
        n_tile_rows, n_tile_columns = (
            F.ceil(F.col(count_col) / self._tile)
            for count_col in ("outsiders", "members")
        )
        tile_row, tile_column = (
            F.pmod(F.xxhash64("node"), count) for count in (n_tile_rows, n_tile_columns)
        )
        all_tile_rows, all_tile_columns = (
            F.explode(F.sequence(F.lit(0), count - 1))
            for count in (n_tile_rows, n_tile_columns)
        )

        join_keys = ["bucket", "row", "column"]
        left = (
            members.filter("is_outsider")
            .select("bucket", tile_row, all_tile_columns, member)
            .toDF(*join_keys, "a")
        )
        right = members.select("bucket", all_tile_rows, tile_column, member).toDF(
            *join_keys, "b"
        )
        is_canonical_pair = ~F.col("b.is_outsider") | (
            F.col("a.node") < F.col("b.node")
        )
        return self._candidates(
            left.join(right, join_keys).filter(
                (F.col("a.group") != F.col("b.group")) & is_canonical_pair
            )
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) whose texts meet the similarity threshold."""
        similarity = self._similarity

        @F.arrow_udf("boolean")
        def is_similar(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            return pa.array(
                [
                    is_match
                    for chunk in iter_chunks(texts_a)
                    for is_match in similarity.links(texts_a[chunk], texts_b[chunk])
                ]
            )

        for side in "ab":
            pairs = pairs.join(self._texts.toDF(side, f"text_{side}"), side)
        return pairs.filter(is_similar("text_a", "text_b")).select("a", "b")

    def _near_another_in_size(self, members: DataFrame) -> DataFrame:
        """Keep members that share a size band with another member of the same bucket."""
        banded = members.withColumn(
            "band", F.explode(F.array(*_size_bands(self._similarity)))
        )
        shared_bands = materialize(
            banded.groupBy("bucket", "band").count().filter(F.col("count") > 1)
        )
        return (
            banded.join(shared_bands, ["bucket", "band"], "left_semi")
            .drop("band")
            .distinct()
        )

    def _candidates(self, bucket_pairs: DataFrame) -> DataFrame:
        """Apply the positional filter, then keep pairs that share more than `spare` signatures across buckets."""
        spare = F.least("a.spare", "b.spare")
        can_meet_threshold = self._similarity.is_enough(
            F.least("a.reach", "b.reach") + spare, F.col("a.size") + F.col("b.size")
        )
        pair_key = F.least("a.node", "b.node").alias("a"), F.greatest(
            "a.node", "b.node"
        ).alias("b")
        has_enough_signatures = F.sum(F.least("a.signatures", "b.signatures")) > F.min(
            spare
        )
        return (
            bucket_pairs.filter(can_meet_threshold)
            .groupBy(*pair_key)
            .agg(has_enough_signatures.alias("enough"))
            .filter("enough")
            .drop("enough")
        )


def _size_bands(similarity: SimilarityConfig) -> tuple[Column, Column]:
    """Return the logarithmic band of a set's `size` and the next band up.

    Bands are wider than the size ratio the threshold allows, so matching sets always share one.
    """
    band = F.floor(F.log(100.5 / similarity.percent, "size"))
    return band, band + 1


def _filter_by_signature_overlap(members: DataFrame) -> DataFrame:
    """Keep members that could share more than `spare` signatures with a single other member, as a match requires.

    Two nodes share at most one bucket of size two. Any other signatures they share are in buckets of three or more.
    """
    node_window = Window.partitionBy("node")
    pair_signatures = F.when(F.col("nodes") == 2, F.col("signatures"))
    larger_bucket_signatures = F.sum(
        F.when(F.col("nodes") > 2, F.col("signatures")).otherwise(0)
    ).over(node_window)
    max_overlap = larger_bucket_signatures + F.coalesce(
        pair_signatures, F.max(pair_signatures).over(node_window), F.lit(0)
    )
    return (
        members.withColumn("enough", max_overlap > F.col("spare"))
        .filter("enough")
        .drop("enough", "nodes")
    )


def _find_candidate_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that may hold two similarly sized sets, with the bucket size in `nodes`.

    Buckets are rekeyed by a hash of their members, which merges identical buckets. A hash collision only adds
    pairs to verify.
    """
    bucket_hash = F.bit_xor(F.xxhash64("node"))
    # Each node sets one bit for each of its two bands, so a shared band leaves fewer than two set bits per node.
    one = F.lit(1).cast("long")
    lower_bit, upper_bit = (
        F.call_function("shiftleft", one, (band % 64).cast("int"))
        for band in _size_bands(similarity)
    )
    n_bands = F.bit_count(F.bit_or(lower_bit.bitwiseOR(upper_bit)))
    bucket_stats = members.groupBy("bucket").agg(
        bucket_hash.alias("name"), F.count("*").alias("nodes"), n_bands.alias("bands")
    )
    candidate_members = members.join(
        materialize(
            bucket_stats.filter(F.col("bands") < 2 * F.col("nodes")).drop("bands")
        ),
        "bucket",
    )
    return candidate_members.groupBy(
        F.col("name").alias("bucket"), "node", "size", "spare"
    ).agg(
        F.sum("signatures").alias("signatures"),
        F.max("reach").alias("reach"),
        F.max("nodes").alias("nodes"),
    )
