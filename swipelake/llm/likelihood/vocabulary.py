"""Map corpus words to the fixed-size symbol vocabulary that the network reads and predicts.

The most frequent words each get a dedicated symbol. All others are bucketed by suffix, which is a strong signal of
a word's language and role. A hash of the whole word selects a variant of the bucket's symbol, so the network can
distinguish words with the same suffix. A word's probability is the probability of its symbol variant times the
word's share of that variant's occurrences in the corpus. Singletons (words that occur once) are pooled into one
share and pay a per-byte out-of-vocabulary (OOV) penalty. As a result, a word's only occurrence never inflates its
own probability, and gibberish scores poorly.

Counts are kept for every repeated word: frequent words in memory (the head), the rest in a DataFrame (the tail).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import lengths_to_offsets, count_unique_values
from swipelake.llm.common.tasks import (
    Batches,
    distribute_library,
    repartition_if_small,
    sanitized_text,
)
from swipelake.llm.common.words import WHITESPACE_TABLE, Words, iter_chunks
from swipelake.workspace import materialize, working_tables

# Symbols below this value are suffix buckets. The next marks a text boundary, and the rest are frequent words.
NUM_SUFFIX_BUCKETS = 256
BOUNDARY_SYMBOL = NUM_SUFFIX_BUCKETS

# Roughly the per-character entropy of natural text.
_OOV_NATS_PER_BYTE = 3

# Fixed-point scale that makes sums of log-probabilities independent of aggregation order.
_UNITS_PER_NAT = 1 << 24

OOV_WORDS_TYPE = "array<struct<key: long, occurrences: int, bytes: int>>"


def compute_word_keys(words: Words) -> np.ndarray:
    """Hash each word to a key whose lowest byte depends only on the word's last two bytes."""
    data = np.frombuffer(words.data, np.uint8)
    suffix_buckets = data[words.ends - 2] * 29 + data[words.ends - 1]
    return (words.hashes() << 8 | suffix_buckets).view(np.int64)


@dataclass(frozen=True)
class Vocabulary:
    """The head words' `keys`, with a symbol and a log-share for each head word, followed by those for each class.

    A class is a (suffix bucket, variant) pair, computed as the word key modulo the number of classes. Variants are
    treated as symbols here and are numbered as described in `NetworkShape`.

    Attributes:
        symbol_counts: corpus frequency of each symbol.
        tail: `key` and `count` of each repeated word outside the head, or None if there are none.
    """

    keys: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray
    symbol_counts: np.ndarray
    tail: DataFrame | None = None

    @classmethod
    def counted_over(
        cls, documents: DataFrame, symbols: int, max_words: int, variants: int = 1
    ) -> Vocabulary:
        """Build a vocabulary from corpus word counts, splitting repeated words into a frequent head and a `tail`.

        The head is capped at `max_words`, but always includes every word that has a dedicated symbol.
        """
        num_classes = NUM_SUFFIX_BUCKETS * variants
        with working_tables() as tables:
            word_counts = materialize(_count_words(documents))
            head, tail = _split_head_and_tail(
                word_counts.where(F.col("count") > 1),
                symbols - BOUNDARY_SYMBOL - 1,
                max_words,
            )
            singleton_counts = _count_occurrences_by_class(
                word_counts.where(F.col("count") == 1), num_classes
            )
            if tail is not None:
                # Exclude the tail from cleanup: the model needs it for the lifetime of the application.
                tail = materialize(tail)
                tables.pop()

        # Add one pseudo-count per class to reserve probability mass for unseen words.
        frequencies = np.append(head["count"], singleton_counts + 1)
        keys = head["key"].to_numpy()
        word_symbols = BOUNDARY_SYMBOL + 1 + np.arange(len(keys))
        class_symbols = np.r_[
            :NUM_SUFFIX_BUCKETS, symbols : symbols + num_classes - NUM_SUFFIX_BUCKETS
        ]
        symbol_ids = np.append(
            np.where(
                word_symbols < symbols, word_symbols, class_symbols[keys % num_classes]
            ),
            class_symbols,
        )
        symbol_counts = np.bincount(symbol_ids, frequencies, symbols)
        if tail is not None:
            symbol_counts[class_symbols] += _count_occurrences_by_class(
                tail, num_classes
            )
        log_shares = np.log(frequencies / symbol_counts[symbol_ids]).astype(np.float32)
        return cls(
            pd.Index(keys), symbol_ids.astype(np.int32), log_shares, symbol_counts, tail
        )

    @property
    def classes(self) -> int:
        return len(self.symbols) - len(self.keys)

    @property
    def _variant_nats(self) -> float:
        """Information carried by a word's variant, deducted from the OOV penalty to avoid double counting."""
        return math.log(self.classes / NUM_SUFFIX_BUCKETS)

    def head(self) -> Vocabulary:
        """Return a copy that can be sent to tasks. It treats tail words as OOV, which `tail_gains` corrects for."""
        return replace(self, tail=None)

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and log-share, applying the OOV penalty to words outside the head."""
        keys = compute_word_keys(words)
        indices = self.keys.get_indexer(keys)
        oov_bytes = (words.ends - words.starts) * (indices < 0)
        indices = np.where(indices < 0, len(self.keys) + keys % self.classes, indices)
        oov_penalty = np.maximum(_OOV_NATS_PER_BYTE * oov_bytes - self._variant_nats, 0)
        return self.symbols[indices], self.log_shares[indices] - oov_penalty

    def unlisted(self, words: Words) -> pa.Array:
        """Return each text's distinct words that are not in the head, as `OOV_WORDS_TYPE`."""
        keys = compute_word_keys(words)
        oov_indices = np.flatnonzero(self.keys.get_indexer(keys) < 0)
        codes, unique_keys = pd.factorize(keys[oov_indices])
        lengths = np.empty(len(unique_keys), np.int32)
        lengths[codes] = words.ends[oov_indices] - words.starts[oov_indices]
        pair_ids, occurrences = count_unique_values(
            words.owners()[oov_indices] * len(unique_keys) + codes
        )
        text_indices, codes = np.divmod(pair_ids, len(unique_keys))
        fields = unique_keys[codes], occurrences.astype(np.int32), lengths[codes]
        offsets = lengths_to_offsets(
            np.bincount(text_indices, minlength=len(words.counts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, ["key", "occurrences", "bytes"])
        )

    def tail_gains(self, texts: DataFrame) -> DataFrame:
        """Compute each text's log-probability `gain` from scoring tail words by their counts instead of as OOV.

        `texts` must have a unique `id` and an `unlisted` column of OOV words. Texts with no tail words are omitted.
        """
        log_singleton_counts = (
            np.log(self.symbol_counts[self.symbols[-self.classes :]])
            + self.log_shares[-self.classes :]
        )
        class_lookup = texts.sparkSession.createDataFrame(
            pa.table(
                {"class": range(self.classes), "log_singles": log_singleton_counts}
            )
        )
        oov_penalty = F.greatest(
            F.col("bytes").cast("long") * _OOV_NATS_PER_BYTE - self._variant_nats,
            F.lit(0.0),
        )
        gain_per_occurrence = F.log("count") - F.col("log_singles") + oov_penalty
        gain_units = F.rint(gain_per_occurrence * _UNITS_PER_NAT).cast("long") * F.col(
            "occurrences"
        )
        tail_words = texts.select("id", F.inline("unlisted")).join(self.tail, "key")
        tail_words = tail_words.join(
            F.broadcast(class_lookup),
            F.pmod("key", F.lit(self.classes)) == F.col("class"),
        )
        return tail_words.groupBy("id").agg(
            (F.sum(gain_units) / _UNITS_PER_NAT).alias("gain")
        )


def _count_words(documents: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            keys = [
                compute_word_keys(Words(batch["text"][chunk], WHITESPACE_TABLE))
                for chunk in iter_chunks(batch["text"])
            ]
            yield pa.record_batch(
                list(count_unique_values(np.concatenate(keys))), names=["key", "count"]
            )

    distribute_library(documents.sparkSession)
    partial_counts = repartition_if_small(
        documents.select(sanitized_text())
    ).mapInArrow(count_per_batch, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_occurrences_by_class(word_counts: DataFrame, num_classes: int) -> np.ndarray:
    totals = dict(
        word_counts.groupBy(F.pmod("key", F.lit(num_classes))).sum("count").collect()
    )
    return np.array([totals.get(class_id, 0) for class_id in range(num_classes)])


def _split_head_and_tail(
    word_counts: DataFrame, min_words: int, max_words: int
) -> tuple[pa.Table, DataFrame | None]:
    """Return the most frequent words by descending count, and the remaining words (None if there are none)."""
    key, count = F.col("key"), F.col("count")
    head = word_counts.where(
        count >= _find_count_cutoff(word_counts, max_words)
    ).toArrow()
    if len(head) < min_words:
        head = word_counts.orderBy(count.desc(), key).limit(min_words).toArrow()
    head = head.sort_by([("count", "descending"), ("key", "ascending")])
    tail = word_counts
    if len(head):
        last_key = head["key"][-1].as_py()
        last_count = head["count"][-1].as_py()
        tail = word_counts.where(
            (count < last_count) | ((count == last_count) & (key > last_key))
        )
    return head, None if tail.isEmpty() else tail


def _find_count_cutoff(word_counts: DataFrame, max_words: int) -> int:
    """Return the minimum count that selects at most `max_words` words. Ties are all included or all excluded."""
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    histogram = word_counts.groupBy("count").agg(F.count("*")).collect()
    remaining = max_words
    for count, num_words in sorted(histogram, reverse=True):
        remaining -= num_words
        if remaining < 0:
            return count + 1
    return 2
