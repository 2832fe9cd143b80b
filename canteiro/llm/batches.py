"""Helpers for processing Arrow text batches as flat NumPy arrays in Python workers.

Variable-length lists are stored as one flat ``values`` array, plus ``offsets`` that mark the start of each list and
the end of the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20
# Chunk size that keeps the working arrays in the CPU cache.
_CACHE_BYTES = 2**17
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(len(indices))
    return indices


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``target_bytes`` to bound memory use per batch. Texts are never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(starts // target_bytes, prepend=-1)).tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each contains about ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret a string or binary array as ``dtype`` and return its flat values and offsets."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per list, containing the raw bytes of its values."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, after lowercasing A-Z and splitting on ASCII whitespace.

    Hashing of short words is vectorized, eight bytes at a time. The rare long words are hashed individually with xxHash.
    """
    hashes, offsets = zip(
        *(_hash_words(texts[rows]) for rows in iter_text_slices(texts, _CACHE_BYTES))
    )
    return np.concatenate(hashes), lengths_to_offsets(
        np.concatenate([np.diff(chunk) for chunk in offsets])
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = from_binary(pc.ascii_lower(texts))
    data, offsets = np.insert(
        data, np.append(offsets, [len(data)] * 7), ord(" ")
    ), offsets + np.arange(len(offsets))
    is_whitespace = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    starts, ends = (
        (np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = ends - starts
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = combine_hashes(
        lengths.view(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - byte_offset
        block = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = combine_hashes(
            combine_hashes(hashes[pending], np.uint64(0)), block
        )
        pending = pending[remaining_bytes > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return combine_hashes(
        combine_hashes(hashes, np.uint64(0)), np.uint64(0)
    ), np.searchsorted(starts, offsets)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit hashes element-wise. The result depends on argument order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed
