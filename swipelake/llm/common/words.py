"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipelake.llm.common.arrays import expand_indices, lengths_to_offsets, splitmix64

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_translation_table(separators: bytes) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps separators to spaces."""
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace or on any non-alphanumeric ASCII character, respectively.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of about `chunk_bytes`. Texts are never split, so a long one can exceed that size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


class Words:
    """A batch of non-null texts tokenized into words.

    Attributes:
        data: the concatenated UTF-8 texts, normalized by the translation table.
        starts, ends: the byte offsets of each word in `data`.
        text_starts: the byte offset of each text in `data`.
        offsets: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        # Pad the buffer so an 8-byte read from any position in a word stays in bounds.
        self.data = b" ".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8]
        ).translate(translation_table)
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.text_starts = 1 + lengths_to_offsets(
            pc.binary_length(texts).to_numpy() + 1
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return each word as a string with a trailing space."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends + 1]), len(self.data)
        )
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(self.data)
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_word_indices = np.flatnonzero(lengths > 8)
        rows, block_indices = expand_indices((lengths[long_word_indices] - 1) // 8)
        word_indices = long_word_indices[rows]
        byte_offsets = 8 * (block_indices + 1)
        blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            splitmix64(splitmix64(blocks) + byte_offsets.view(np.uint64)),
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of `width` words, indexed by first word. Windows may span texts."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return hashes
