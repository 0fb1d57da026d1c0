"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 128.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Block layout:

    base        4 bytes      block minimum, subtracted from every value to get its offset
    width       1 byte       bit width of the packed offsets, enough for the chosen percentile
    exceptions  1 byte       number of offsets that exceed the bit width
    high size   1 byte       bytes needed for the high bits of the largest exception
    planes      16 x width   bit planes: bit 0 of all offsets, then bit 1, and so on
    patches                  per exception, its position in the block (1 byte) and its high bits

Values are little-endian. Encoding and decoding are vectorized across all blocks in a call.
"""

from __future__ import annotations

import math

import numpy as np

from stayledger.llm.tasks import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
BIT_PLANE_DTYPE = np.dtype((np.void, BLOCK_SIZE // 8))
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_size", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size, padding a partial block with its last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    base = blocks.min(axis=1)
    blocks -= base[:, None]
    sorted_blocks = np.sort(blocks, axis=1)
    width = _bit_length(
        sorted_blocks[:, max(math.ceil(percentile / 100 * BLOCK_SIZE), 1) - 1]
    )
    high_size = (_bit_length(sorted_blocks[:, -1]) - width + 7) // 8
    block_idx, positions = np.nonzero(
        blocks > ((1 << width) - 1).astype(np.uint32)[:, None]
    )
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))
    headers = np.rec.fromarrays([base, width, n_exceptions, high_size], HEADER_DTYPE)

    sizes = (
        HEADER_DTYPE.itemsize
        + BIT_PLANE_DTYPE.itemsize * width
        + n_exceptions * (1 + high_size)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    _unaligned_view(data, HEADER_DTYPE)[starts] = headers
    byte_planes = _split_byte_planes(blocks.astype("<u4", copy=False), width.max())
    for bit in range(width.max()):
        planes = np.packbits(
            byte_planes[bit // 8] & (1 << bit % 8), bitorder="little"
        ).view(BIT_PLANE_DTYPE)
        _unaligned_view(data, BIT_PLANE_DTYPE)[
            _bit_plane_offsets(starts[width > bit], bit)
        ] = planes[width > bit]

    patch_starts = _patch_offsets(starts, headers)
    high_bits = blocks[block_idx, positions] >> width[block_idx]
    data[patch_starts] = positions
    for byte in range(high_size.max()):
        has_byte = high_size[block_idx] > byte
        data[patch_starts[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte
        ) & 0xFF
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets `starts` in `data`, returning 128 values per block."""
    headers = _unaligned_view(data, HEADER_DTYPE)[starts]
    width = headers["width"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), np.uint32)
    for first_bit in range(0, width.max(), 8):
        byte_plane = np.zeros(blocks.size, np.uint8)
        for bit in range(first_bit, min(first_bit + 8, width.max())):
            planes = np.zeros(len(starts), BIT_PLANE_DTYPE)
            has_bit = width > bit
            planes[has_bit] = _unaligned_view(data, BIT_PLANE_DTYPE)[
                _bit_plane_offsets(starts[has_bit], bit)
            ]
            byte_plane |= np.unpackbits(planes.view(np.uint8), bitorder="little") * (
                1 << bit % 8
            )
        blocks |= byte_plane.reshape(blocks.shape).astype(np.uint32) << first_bit

    block_idx = np.repeat(np.arange(len(starts)), headers["exceptions"])
    patch_starts = _patch_offsets(starts, headers)
    high_bits = np.zeros(len(block_idx), np.uint32)
    for byte in range(headers["high_size"].max()):
        has_byte = headers["high_size"][block_idx] > byte
        high_bits[has_byte] |= (
            data[patch_starts[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    blocks[block_idx, data[patch_starts]] |= high_bits << width[block_idx]
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _split_byte_planes(blocks: np.ndarray, n_bits: int) -> list[np.ndarray]:
    """Split values into enough byte planes to cover `n_bits`, least significant byte first."""
    return [
        blocks.view(np.uint8).ravel()[byte::4].copy()
        for byte in range((n_bits + 7) // 8)
    ]


def _unaligned_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view of `data` whose element `i` is the `dtype` value at byte offset `i`."""
    return np.ndarray(len(data) - dtype.itemsize + 1, dtype, data, strides=1)


def _bit_plane_offsets(starts: np.ndarray, bit: int | np.ndarray) -> np.ndarray:
    return starts + HEADER_DTYPE.itemsize + BIT_PLANE_DTYPE.itemsize * bit


def _patch_offsets(starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    counts = headers["exceptions"]
    base_offsets = np.repeat(
        _bit_plane_offsets(starts, headers["width"].astype(np.int64)), counts
    )
    return base_offsets + concat_ranges(0, counts) * np.repeat(
        1 + headers["high_size"], counts
    )
