"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Each block of 128 values is stored as:

    minimum       4 bytes    subtracted from every value to give its delta
    width         1 byte     bit width of the delta at the chosen percentile
    exceptions    1 byte     number of deltas that exceed that width
    patch_width   1 byte     additional bits needed for the largest delta
    the low `width` bits of each delta, bit-packed
    the position of each exception, one byte each
    the high bits of each exception, padded to whole bytes

All values are little-endian. Each block can be decoded independently given its start offset.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from swipelake.llm.common.arrays import expand_indices, lengths_to_offsets

BLOCK_SIZE = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_width", "u1")]
)


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. The last block is padded by repeating the last value."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    deltas = blocks - sorted_blocks[:, :1]

    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = sorted_blocks[:, 0]
    headers["width"] = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1]
        - sorted_blocks[:, 0]
    )
    headers["patch_width"] = (
        _bit_length(sorted_blocks[:, -1] - sorted_blocks[:, 0]) - headers["width"]
    )
    patches = deltas >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(patches != 0), BLOCK_SIZE)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))

    sizes = _packed_end(headers) + headers["exceptions"] * (1 + _patch_bytes(headers))
    block_offsets = lengths_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width, block_mask in _group_by_width(headers):
        windows = sliding_window_view(data, BLOCK_SIZE * width // 8, writeable=True)
        windows[block_offsets[block_mask] + _HEADER_DTYPE.itemsize] = _pack_bits(
            deltas[block_mask], width
        )

    _, position_offsets, patch_offsets, patch_bytes = _exception_layout(
        headers, block_offsets
    )
    data[position_offsets] = positions
    for byte in range(4):
        has_byte = patch_bytes > byte
        data[patch_offsets[has_byte] + byte] = (
            patches[block_indices[has_byte], positions[has_byte]] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at `block_offsets` in the byte array `data`."""
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), np.uint32)
    for width, block_mask in _group_by_width(headers):
        windows = sliding_window_view(data, BLOCK_SIZE * width // 8)
        deltas[block_mask] = _unpack_bits(
            windows[block_offsets[block_mask] + _HEADER_DTYPE.itemsize], width
        )

    block_indices, position_offsets, patch_offsets, patch_bytes = _exception_layout(
        headers, block_offsets
    )
    patches = np.zeros(len(block_indices), np.uint32)
    for byte in range(4):
        has_byte = patch_bytes > byte
        patches[has_byte] |= (
            data[patch_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_indices, data[position_offsets]] |= (
        patches << headers["width"][block_indices]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each value, vectorized over groups of 32 values, which fill exactly `width` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, 32).T) & ((1 << width) - 1)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> (32 - shift)
    return words.T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane in range(32):
        word, shift = divmod(lane * width, 32)
        lanes[lane] = words[word] >> shift
        if shift + width > 32:
            lanes[lane] |= words[word + 1] << (32 - shift)
    return (lanes & ((1 << width) - 1)).T.reshape(len(packed), BLOCK_SIZE)


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (width, headers["width"] == width)
        for width in np.unique(headers["width"]).tolist()
        if width
    ]


def _exception_layout(
    headers: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, the byte offsets of its position and patch, and its patch size in bytes."""
    counts = headers["exceptions"].astype(np.int64)
    block_indices, ranks = expand_indices(counts)
    section_offsets = (block_offsets + _packed_end(headers))[block_indices]
    patch_bytes = _patch_bytes(headers)[block_indices]
    return (
        block_indices,
        section_offsets + ranks,
        section_offsets + counts[block_indices] + ranks * patch_bytes,
        patch_bytes,
    )


def _packed_end(headers: np.ndarray) -> np.ndarray:
    return _HEADER_DTYPE.itemsize + headers["width"].astype(np.int64) * BLOCK_SIZE // 8


def _patch_bytes(headers: np.ndarray) -> np.ndarray:
    return (headers["patch_width"].astype(np.int64) + 7) // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]
