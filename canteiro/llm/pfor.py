"""Vectorized patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 128 values as deltas from the block minimum::

    minimum u32 | bit width u8 | exception count u8 | patch size u8
    one 16-byte bit plane per bit of width, least significant bit first
    one position byte per exception
    one patch per exception: the high bits of its delta that exceed the width, in patch size bytes

The bit width is the smallest that fits a given percentile of the deltas. All numbers are little-endian.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK = 128
PERCENTILE = 90.0
_HEADER_BYTES = 7
_PLANE_BYTES = BLOCK // 8


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the bytes and block sizes. The last block is padded with the last value."""
    blocks = np.pad(values.astype("<u4"), (0, -len(values) % BLOCK), "edge").reshape(
        -1, BLOCK
    )
    minimum = blocks.min(axis=1, keepdims=True)
    deltas = blocks - minimum
    rank = max(math.ceil(BLOCK * percentile / 100) - 1, 0)
    width = _bit_length(np.partition(deltas, rank, axis=1)[:, rank])
    overflow = deltas >> width[:, None]
    block_idx, position = np.nonzero(overflow)
    exceptions = np.bincount(block_idx, minlength=len(blocks)).astype(np.uint8)
    header = np.column_stack(
        [
            minimum.view(np.uint8),
            width,
            exceptions,
            (_bit_length(overflow.max(axis=1)) + 7) // 8,
        ]
    )

    exception_mask, byte_mask = _block_layout(header)
    positions = np.zeros(exception_mask.shape, np.uint8)
    patches = np.zeros(exception_mask.shape, "<u4")
    positions[exception_mask], patches[exception_mask] = (
        position,
        overflow[block_idx, position],
    )
    octets = [
        (deltas >> shift).astype(np.uint8) for shift in range(0, int(width.max()), 8)
    ]
    planes = [
        np.packbits(octets[bit // 8] & 1 << bit % 8).reshape(-1, _PLANE_BYTES)
        for bit in range(width.max())
    ]
    return np.hstack([header, *planes, positions, patches.view(np.uint8)])[
        byte_mask
    ].tobytes(), byte_mask.sum(axis=1)


def decode_blocks(data: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all blocks in ``data``, given the byte offset at which each block starts."""
    encoded = np.frombuffer(data, np.uint8)
    header = encoded[block_offsets[:, None] + np.arange(_HEADER_BYTES)]
    exception_mask, byte_mask = _block_layout(header)
    padded = np.zeros(byte_mask.shape, np.uint8)
    padded[byte_mask] = encoded
    max_width = int(header[:, 4].max())
    section_ends = np.cumsum(
        [_HEADER_BYTES, max_width * _PLANE_BYTES, exception_mask.shape[1]]
    )
    _, planes, positions, patches = np.hsplit(padded, section_ends)

    octets = np.zeros((4, len(block_offsets) * BLOCK), np.uint8)
    for bit in range(max_width):
        plane = planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        octets[bit // 8] |= np.unpackbits(plane) * np.uint8(1 << bit % 8)
    deltas = np.stack(octets, axis=1).view("<u4").reshape(-1, BLOCK)
    block_idx = np.nonzero(exception_mask)[0]
    deltas[block_idx, positions[exception_mask]] |= (
        patches.copy().view("<u4")[exception_mask] << header[block_idx, 4]
    )
    return (deltas + header[:, :4].copy().view("<u4")).ravel()


def _block_layout(header: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the valid exceptions and stored bytes, with each section padded to its maximum across blocks."""
    width, exceptions, patch_size = header[:, 4:].astype(np.int16).T[:, :, None]
    valid = np.arange(exceptions.max(), dtype=np.int16) < exceptions
    plane_mask = (
        np.arange(width.max() * _PLANE_BYTES, dtype=np.int16) < width * _PLANE_BYTES
    )
    patch_mask = np.repeat(valid, 4, axis=1) & (
        np.arange(4 * valid.shape[1], dtype=np.int16) % 4 < patch_size
    )
    return valid, np.hstack(
        [np.ones(header.shape, bool), plane_mask, valid, patch_mask]
    )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.uint8)
