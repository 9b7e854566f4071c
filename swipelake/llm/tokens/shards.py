"""Read and write shards: binary files that store the token ids of consecutive documents.

    blocks            the concatenated token ids of all documents, encoded with `pfor`
    block offsets     int64, one per block plus the end offset
    id offsets        int64, the index of each document's first token, plus the total token count
    doc_ids           int64, one per document
    null mask         one byte per document: 1 where doc_id is null
    footer            the block and document counts as int64, then the format name

All values are little-endian. The block offsets allow reading any range of token ids without scanning the file.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from swipelake.llm.common.arrays import lengths_to_offsets, find_run_starts
from swipelake.llm.tokens import pfor

_FORMAT_NAME = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_IDS_PER_READ = 1 << 19


class ShardWriter:
    """Writes blocks as they fill up, so only the index is held in memory."""

    def __init__(self, file: pa.NativeFile, percentile: float = pfor.PERCENTILE):
        self._file = file
        self._percentile = percentile
        self._unwritten = np.zeros(0, np.uint32)
        self._block_sizes = []
        self._lengths = []
        self._doc_ids = []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and per-document token counts."""
        self._doc_ids.append(doc_ids.cast(pa.int64()))
        self._lengths.append(lengths)
        token_ids = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            token_ids, [len(token_ids) - len(token_ids) % pfor.BLOCK_SIZE]
        )
        for start in range(0, len(full_blocks), _IDS_PER_READ):
            self._write_blocks(full_blocks[start : start + _IDS_PER_READ])

    def finish(self) -> tuple[int, int]:
        """Write the last block and the index, and return the document and token counts. Requires a prior `add` call."""
        self._write_blocks(self._unwritten)
        block_offsets, id_offsets = (
            lengths_to_offsets(np.concatenate(parts))
            for parts in (self._block_sizes, self._lengths)
        )
        doc_ids = pa.concat_arrays(self._doc_ids)
        self._file.write(
            np.concatenate(
                [block_offsets, id_offsets, doc_ids.fill_null(0).to_numpy()]
            ).astype("<i8")
        )
        self._file.write(doc_ids.is_null().cast(pa.uint8()).to_numpy())
        self._file.write(
            _FOOTER.pack(len(block_offsets) - 1, len(doc_ids), _FORMAT_NAME)
        )
        return len(doc_ids), int(id_offsets[-1])

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, sizes = pfor.encode(token_ids, self._percentile)
        self._file.write(data)
        self._block_sizes.append(sizes)


class ShardReader:
    """Random access to the token ids of an open shard. Does not require Spark, so training jobs can use it too."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = max(file.size() - _FOOTER.size, 0)
        n_blocks, n_documents, format_name = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset).ljust(_FOOTER.size)
        )
        if format_name != _FORMAT_NAME:
            raise ValueError("not a complete shard of token ids")
        n_index_entries = n_blocks + 2 * n_documents + 2
        index = file.read_at(
            8 * n_index_entries + n_documents,
            footer_offset - 8 * n_index_entries - n_documents,
        )
        sections = np.split(
            np.frombuffer(index, "<i8", n_index_entries),
            [n_blocks + 1, n_blocks + n_documents + 2],
        )
        self._block_offsets, self.id_offsets, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * n_index_entries)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the shard-relative range [`start`, `stop`)."""
        if not 0 <= start <= stop <= self.id_offsets[-1]:
            raise IndexError(f"the shard has {self.id_offsets[-1]} ids")
        first_block, offset_in_block = divmod(start, pfor.BLOCK_SIZE)
        offsets = self._block_offsets[first_block : (stop - 1) // pfor.BLOCK_SIZE + 2]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return pfor.decode(data, offsets[:-1] - offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in batches of (doc_ids, shard-relative token offsets, token ids)."""
        batch_starts = find_run_starts(self.id_offsets[:-1] // _IDS_PER_READ).tolist()
        for start, end in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.id_offsets[start : end + 1]
            yield self.doc_ids[start:end], offsets, self.ids(offsets[0], offsets[-1])
