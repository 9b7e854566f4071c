"""Prefix filtering with token combinations: each set gets a few signatures, and similar sets share at least one.

A set's tokens are its hashed shingles, sorted in a global order with rare tokens first. If a match may be missing
up to `slack` tokens, a prefix of slack + 1 tokens is enough when they are indexed individually, as rare tokens are.
A frequent token would produce far too many candidates, so frequent tokens are indexed in pairs and very frequent
ones in triples. The prefix is extended to compensate: given n tokens combined k at a time, a set that shares no
combination is missing at least n - k + 1 of them. See Wang et al., "Local similarity search for
unstructured text", SIGMOD 2016.

Tokens are hash-partitioned and combined only within a partition. Larger sets use more partitions, which keeps the
signature count proportional to set size. Every prefix also includes a few spare tokens. Matching sets then share
that many additional signatures, which false positives rarely do (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swipelake.llm.common.arrays import (
    expand_indices,
    lengths_to_offsets,
    find_run_starts,
    splitmix64,
)
from swipelake.llm.common.tasks import Batches, sum_partition_arrays, sanitized_text
from swipelake.llm.common.words import (
    WHITESPACE_TABLE,
    Words,
    iter_chunks,
    hash_windows,
)

# Maximum estimated document frequency at which a token is indexed individually.
_RARE_THRESHOLD = 64

# A token is indexed in triples if its count exceeds twice the median by more than this.
_VERY_FREQUENT_THRESHOLD = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and Jaccard threshold settings that determine whether two texts match.

    Attributes:
        words: number of words per shingle. Words are split on ASCII whitespace, and A-Z are lowercased. A shorter
            text yields one shingle, and a text with no words yields none.
        percent: minimum Jaccard similarity of two shingle sets, as a percentage.
        counters: size of the shingle frequency table. Affects performance, but never the results.
    """

    words: int = 5
    percent: int = 80
    counters: int = 1 << 22

    def __post_init__(self):
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or self.counters.bit_count() != 1
        ):
            raise ValueError(
                "words must be positive, percent from 1 to 100, and counters a power of two"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text, in ascending order."""
        words = Words(texts, WHITESPACE_TABLE)
        hashes = words.hashes()
        shingles = hash_windows(hashes, self.words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= self.words:
                tokens = np.sort(shingles[start : end - self.words + 1])
                yield tokens[find_run_starts(tokens)]
            else:
                yield hash_windows(hashes[start:end], max(end - start, 1))

    def links(self, texts_a: pa.Array, texts_b: pa.Array) -> list[bool]:
        """Compare two arrays of texts element-wise and return whether each pair meets the threshold."""
        pairs = zip(self.sets(texts_a), self.sets(texts_b))
        sizes = (
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in pairs
        )
        return [
            overlap > 0 and self.is_enough(overlap, total_size)
            for overlap, total_size in sizes
        ]

    def is_enough(self, overlap, total_size):
        """Check the Jaccard threshold, given two sets' overlap and the sum of their sizes. Also accepts Columns."""
        return (100 + self.percent) * overlap >= self.percent * total_size

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any matching set, which is also the minimum size of such a set."""
        return -(-self.percent * size // 100)

    def spare(self, size: int) -> int:
        """Return the number of spare prefix tokens, capped to leave 3/4 of the minimum overlap for combinations."""
        min_overlap = self.least_overlap(size)
        return max(min(2 + (size - min_overlap) // 32, min_overlap // 4 - 1), 0)

    def cells(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index in the frequency table."""
        return (tokens & (self.counters - 1)).view(np.int64)


class PrefixSignatureGenerator:
    """Generates prefix signatures from a count table that never underestimates a token's document frequency."""

    def __init__(self, similarity: SimilarityConfig, counts: np.ndarray):
        self._similarity = similarity
        self._counts = counts.astype(np.min_scalar_type(counts.max()))
        self._very_frequent = 2 * int(np.median(counts)) + _VERY_FREQUENT_THRESHOLD

    @classmethod
    def counted_over(
        cls, documents: DataFrame, similarity: SimilarityConfig
    ) -> PrefixSignatureGenerator:
        """Build a generator by counting all documents' shingles in a fixed-size table that is safe to broadcast.

        As the corpus outgrows the table, fewer tokens can be identified as rare and more are indexed in pairs.
        """

        def count_shingles(batches: Batches) -> np.ndarray:
            counts = np.zeros(similarity.counters, np.int32)
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    tokens = np.concatenate(list(similarity.sets(batch["text"][chunk])))
                    np.add.at(counts, similarity.cells(tokens), np.int32(1))
            return counts

        return cls(
            similarity,
            sum_partition_arrays(
                documents.select(sanitized_text()), count_shingles, similarity.counters
            ),
        )

    def describe(self, texts: pa.Array) -> tuple[list, list, list, pa.Array]:
        """Return the size, spare token count, 128-bit fingerprint and `signatures` of each text's shingle set."""
        shingle_sets = list(self._similarity.sets(texts))
        signatures, overlap_bounds = zip(*map(self.signatures, shingle_sets))
        fields = np.concatenate(signatures).view(np.int64), np.concatenate(
            overlap_bounds
        )
        offsets = lengths_to_offsets(
            [len(set_signatures) for set_signatures in signatures]
        ).astype(np.int32)
        postings = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["signature", "reach"])
        )
        sizes = [len(tokens) for tokens in shingle_sets]
        fingerprints = [hashlib.sha256(tokens).digest()[:16] for tokens in shingle_sets]
        return sizes, list(map(self._similarity.spare, sizes)), fingerprints, postings

    def signatures(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures and the overlap upper bound (`reach`) of each.

        The bound is the maximum overlap with a set that shares no earlier signature.
        Each shared earlier signature raises it by at most one.
        """
        size = len(tokens)
        min_match_size = self._similarity.least_overlap(size)
        required_misses = min(
            size - min_match_size + 1 + self._similarity.spare(size), size
        )
        counts = self._counts[self._similarity.cells(tokens)]
        order = counts.argsort(kind="stable")
        n_rare = min(np.count_nonzero(counts <= _RARE_THRESHOLD), required_misses)

        signatures = [tokens[order[:n_rare]]]
        overlap_bounds = [size - np.arange(n_rare)]
        if n_rare < required_misses:
            frequent_indices = order[n_rare:]
            arities = np.where(counts[frequent_indices] > self._very_frequent, 3, 2)
            # Two sets are matched using the smaller set's partition count, so cover every possible count.
            n_partitions = self._lanes(min_match_size)
            while n_partitions <= self._lanes(size):
                for hashes, miss_counts in _hash_prefix_combinations(
                    tokens[frequent_indices],
                    arities,
                    n_partitions,
                    required_misses - n_rare,
                ):
                    signatures.append(hashes)
                    overlap_bounds.append(size - n_rare - miss_counts)
                n_partitions = max(2 * n_partitions, 1)
        return np.concatenate(signatures), np.concatenate(overlap_bounds)

    def _lanes(self, size: int) -> int:
        """Return the number of token partitions: about one per token of slack, rounded down to a power of two.

        A partition of pairs and one of triples together extend the prefix by up to three tokens, which the set
        must contain. Returns 0 if the set is too small to extend its prefix.
        """
        percent = self._similarity.percent
        return (1 << (size * min(100 - percent, percent // 4) // 100).bit_length()) // 2


def _hash_prefix_combinations(
    tokens: np.ndarray, arities: np.ndarray, n_partitions: int, required_misses: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashed token combinations of a prefix, along with their miss counts.

    Uses the shortest prefix for which a set that shares no combination must be missing `required_misses` tokens.
    A combination's miss count is the number of tokens a set must be missing if it shares none that end earlier.
    """
    if not n_partitions:
        yield tokens[:required_misses], np.arange(required_misses)
        return
    max_prefix_length = required_misses + 3 * n_partitions
    tokens = tokens[:max_prefix_length]
    arities = arities[:max_prefix_length]
    partition_ids = (
        arities * n_partitions + (tokens >> 32).view(np.int64) % n_partitions
    )
    partition_order = partition_ids.argsort(kind="stable")
    sorted_positions = partition_order.argsort()
    rank_in_partition = sorted_positions - np.searchsorted(
        partition_ids[partition_order], partition_ids
    )
    ends_combination = rank_in_partition >= arities - 1
    miss_counts = ends_combination.cumsum() - ends_combination

    # Build combinations backwards from their last token, extending with each earlier token in the partition.
    last = first = np.flatnonzero(ends_combination & (miss_counts < required_misses))
    hashes = tokens[last] + np.uint64(n_partitions)
    for arity in (2, 3):
        parent_indices, lookback = expand_indices(rank_in_partition[first])
        last = last[parent_indices]
        first = partition_order[sorted_positions[first][parent_indices] - 1 - lookback]
        hashes = splitmix64(hashes)[parent_indices] + tokens[first]
        is_complete = arities[last] == arity
        yield hashes[is_complete], miss_counts[last[is_complete]]
        last = last[~is_complete]
        first = first[~is_complete]
        hashes = hashes[~is_complete]
