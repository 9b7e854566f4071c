"""Encode texts with the tokenizers library, caching results to avoid re-tokenizing repeated words.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across those boundaries. A text
can therefore be split wherever the pattern guarantees a boundary, and concatenating the token ids of its segments
gives exactly the ids of the full text. For any other kind of tokenizer, texts are passed through unsplit.
"""

import json
import os
import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swipelake.llm.common.arrays import lengths_to_offsets

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Per-worker cache limit, in bytes of text segments and token ids. The cache is cleared once it exceeds this.
_MEMORY_BYTES = 48 << 20
_PIECES_PER_CALL = 1024


class TextEncoder:
    """Encodes texts without adding special tokens. Can be broadcast, so executors do not need the tokenizer file."""

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._splits = _build_safe_split_table(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids."""
        text_bytes = b"".join(texts.cast(pa.large_binary()).to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        segment_offsets = self._cut(np.frombuffer(text_bytes, np.uint8), text_offsets)
        segments = pa.LargeStringArray.from_buffers(
            len(segment_offsets) - 1, *map(pa.py_buffer, (segment_offsets, text_bytes))
        )
        segments = segments.dictionary_encode()
        token_ids = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[
                np.searchsorted(segment_offsets, text_offsets)
            ],
        )

    def _cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        prev_bytes = data[:-1].astype(np.uint16)
        # Two-byte characters from U+00C0 up are never whitespace, but not all are letters. Treat them as punctuation.
        prev_bytes[1:][(data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)] = ord(".")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._splits.ravel()[prev_bytes << 8 | data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Looking up cached segments in the requested ones needs a much smaller hash table than the reverse.
        request_indices = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )

        uncached = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _PIECES_PER_CALL]
            for start in range(0, len(uncached), _PIECES_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._ask_tokenizer, batches)])
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        return self._ids.take(cache_indices)

    def _ask_tokenizer(self, segments: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            segments.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _build_safe_split_table(config: dict) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs between which the tokenizer always starts a new token."""
    split_table = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_standard_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    is_context_sensitive = any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word")
    )
    if (
        not is_standard_byte_level
        or is_context_sensitive
        or config.get("normalizer")
        or config["model"].get("dropout")
    ):
        return split_table

    letters = list(string.ascii_letters.encode())
    digits_and_punctuation = list((string.digits + string.punctuation).encode())
    split_table[np.ix_(letters + digits_and_punctuation, list(b" \t\r\n"))] = True
    split_table[np.ix_(letters, digits_and_punctuation)] = True
    for token in added_tokens:
        for byte_pair in pairwise(token["content"].encode()):
            split_table[byte_pair] = False
    return split_table
