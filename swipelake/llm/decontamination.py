"""Detect and remove benchmark contamination in training documents.

The word n-grams (windows) of all benchmark items are broadcast as a hash index. Every document window is
looked up in the index, and each match is verified against the window's text to rule out hash collisions.
Words consist of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. No text is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipelake.llm.common.arrays import expand_indices, lengths_to_offsets
from swipelake.llm.common.spans import replace_spans
from swipelake.llm.common.tasks import annotate
from swipelake.llm.common.words import ALPHANUMERIC_TABLE, Words, hash_windows
from swipelake.workspace import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 128 << 20

_FINDINGS_SCHEMA = "n_words long, item_ids array<string>, spans array<struct<start: long, end: long, first: long, last: long>>"

# Index overhead per window, excluding its text and item ID: hash, offsets and its share of the Bloom filter.
_ENTRY_BYTES = 64
_FILTER_CELLS_PER_WINDOW = 16


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter. The added columns are
    `n_words`; `n_hit`, the number of words covered by a matching window; `item_ids`, the matched item IDs as
    sorted strings; and `spans`, the contiguous matched ranges, with code point offsets `start` and `end` and word
    indices `first` and `last`. Existing columns with these names are replaced.

    Texts are never truncated, and null texts have no words. Every row is annotated, including duplicates.
    Benchmark rows that share an ID form one item. Rows with a null ID still match but are omitted from `item_ids`.
    An empty benchmark produces no matches.

    If the windows exceed `broadcast_bytes`, they are split into shards of about that size, with one pass per shard.
    """
    windows_df = materialize(_windows(benchmark, window_size))
    entry_bytes = (
        F.octet_length("words")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _ENTRY_BYTES
    )
    num_shards = math.ceil(
        (windows_df.agg(F.sum(entry_bytes)).first()[0] or 1) / broadcast_bytes
    )

    annotated_df = documents.select("text", F.struct("*").alias("row"))
    for shard_index in range(num_shards):
        # Include the item ID in the shard key to avoid skew from windows shared by many items.
        shard_df = windows_df.filter(
            F.pmod(F.xxhash64("hash", "item_id"), F.lit(num_shards)) == shard_index
        )
        entries_df = shard_df.groupBy("hash", "width", "words").agg(
            F.collect_set("item_id").alias("item_ids")
        )
        scan = _WindowIndex(entries_df.toArrow()).scan
        if shard_index == 0:
            annotated_df = annotate(annotated_df, scan, _FINDINGS_SCHEMA)
        else:
            previous_df = materialize(annotated_df).withColumnsRenamed(
                {"item_ids": "earlier_ids", "spans": "earlier_spans"}
            )
            annotated_df = annotate(previous_df, scan, _FINDINGS_SCHEMA).withColumns(
                {
                    "item_ids": F.array_union("earlier_ids", "item_ids"),
                    "spans": _merge_spans("earlier_spans", "spans"),
                }
            )
            annotated_df = annotated_df.drop("earlier_ids", "earlier_spans")

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    added_cols = {
        "n_words": F.col("n_words"),
        "n_hit": n_hit,
        "item_ids": F.sort_array("item_ids"),
        "spans": F.col("spans"),
    }
    passthrough_cols = {
        name: F.col("row")[name] for name in documents.drop(*added_cols).columns
    }
    return annotated_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `documents` that contain no benchmark window, unchanged."""
    annotated_df = find_contamination(
        documents.select("text", F.struct("*").alias("row")), benchmark, window_size
    )
    return annotated_df.filter(F.col("n_hit") == 0).select("row.*")


def remove_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    marker: str = "[removed]",
) -> DataFrame:
    """Run `find_contamination` and replace each matched span in the text with `marker`.

    The marker prevents the words on either side of a removed span from forming a new window.
    """
    annotated_df = find_contamination(documents, benchmark, window_size)
    return annotated_df.withColumn("text", replace_spans("spans", lambda _: marker))


def _windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per item and window, with `item_id`, `hash`, `width` and the space-separated `words`."""

    def extract_windows(texts: pa.Array) -> list[list]:
        words = Words(texts, ALPHANUMERIC_TABLE)
        word_hashes, windows_per_text = words.hashes(), []
        for offset, num_words in zip(words.offsets.tolist(), words.counts.tolist()):
            width = min(window_size, max(num_words, 1))
            indexed_hashes = enumerate(
                hash_windows(word_hashes[offset : offset + num_words], width)
                .view(np.int64)
                .tolist(),
                offset,
            )
            windows_per_text.append(
                [
                    (
                        window_hash,
                        width,
                        _get_window_text(words, first, first + width - 1),
                    )
                    for first, window_hash in indexed_hashes
                ]
            )
        return [windows_per_text]

    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    annotated_df = annotate(
        items_df,
        extract_windows,
        "windows array<struct<hash: long, width: int, words: binary>>",
    )
    return annotated_df.select("item_id", F.inline("windows"))


class _WindowIndex:
    """Benchmark windows sorted by hash, with a single-hash Bloom filter that rejects most non-matches."""

    def __init__(self, entries: pa.Table):
        entries = entries.sort_by("hash")
        self._hashes = entries["hash"].to_numpy()
        self._words, self._item_ids = (
            entries[name].combine_chunks() for name in ("words", "item_ids")
        )
        self._widths = pc.unique(entries["width"]).to_pylist()
        self._filter = np.zeros(
            1 << (_FILTER_CELLS_PER_WINDOW * len(entries)).bit_length(), bool
        )
        self._filter[self._cells(self._hashes)] = True

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        """Return the word count, matched item IDs and matched spans for each text."""
        words = Words(texts, ALPHANUMERIC_TABLE)
        matches_by_text = defaultdict(list)
        for text_index, *match in self._occurrences(words):
            matches_by_text[text_index].append(match)

        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for text_index, matches in matches_by_text.items():
            first_indices, last_indices, entry_indices = np.array(sorted(matches)).T
            item_ids[text_index] = (
                self._item_ids.take(np.unique(entry_indices))
                .flatten()
                .unique()
                .to_pylist()
            )
            spans[text_index] = _build_spans(
                words, text_index, first_indices, last_indices
            )
        return words.counts, item_ids, spans

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the (text, first word, last word, entry) indices of each verified match."""
        word_hashes = words.hashes()
        text_indices = words.owners()
        for width in self._widths:
            hashes = hash_windows(word_hashes, width).view(np.int64)
            first_indices = np.flatnonzero(self._filter[self._cells(hashes)])
            first_indices = first_indices[
                text_indices[first_indices] == text_indices[first_indices + width - 1]
            ]
            low, high = (
                np.searchsorted(self._hashes, hashes[first_indices], side)
                for side in ("left", "right")
            )
            candidates, entry_offsets = expand_indices(high - low)
            first_indices, entry_indices = (
                first_indices[candidates],
                low[candidates] + entry_offsets,
            )
            for first, entry_index, window_text in zip(
                first_indices.tolist(),
                entry_indices.tolist(),
                self._words.take(entry_indices).to_pylist(),
            ):
                if _get_window_text(words, first, first + width - 1) == window_text:
                    yield text_indices[first], first, first + width - 1, entry_index

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & (len(self._filter) - 1)


def _get_window_text(words: Words, first: int, last: int) -> bytes:
    return b" ".join(words.data[words.starts[first] : words.ends[last]].split())


def _build_spans(
    words: Words, text_index: int, first_indices: np.ndarray, last_indices: np.ndarray
) -> list[tuple]:
    """Merge a text's overlapping or adjacent matches into spans. Matches must be sorted by first word index."""
    last_indices = np.maximum.accumulate(last_indices)
    has_gap = first_indices[1:] > last_indices[:-1] + 1
    first_indices = first_indices[np.r_[True, has_gap]]
    last_indices = last_indices[np.r_[has_gap, True]]

    text_start, text_end = words.text_starts[text_index : text_index + 2]
    # Every UTF-8 byte starts a code point, except continuation bytes (10xxxxxx).
    char_offsets = lengths_to_offsets(
        np.frombuffer(words.data, np.uint8)[text_start:text_end] >> 6 != 0b10
    )
    starts = char_offsets[words.starts[first_indices] - text_start]
    ends = char_offsets[words.ends[last_indices] - text_start]
    columns = (
        starts,
        ends,
        first_indices - words.offsets[text_index],
        last_indices - words.offsets[text_index],
    )
    return list(zip(*(column.tolist() for column in columns)))


def _merge_spans(left_col: str, right_col: str) -> Column:
    """Combine the span arrays from two passes, merging overlapping or adjacent spans."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        merged_span = previous
        for name in ("end", "last"):
            merged_span = merged_span.withField(
                name, F.greatest(previous[name], span[name])
            )
        merged_acc = F.array_append(F.slice(acc, 1, F.size(acc) - 1), merged_span)
        return F.when(span["first"] <= previous["last"] + 1, merged_acc).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.sort_array(F.concat(left_col, right_col)),
        F.slice(left_col, 1, 0),
        merge_or_append,
    )
