"""Shingling, MinHash signatures, and all-pairs comparison of a few hundred shingle sets within a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from canteiro.llm.batches import (
    combine_hashes,
    hash_words,
    lengths_to_offsets,
    concat_ranges,
)

HASHES = 128
_SHINGLES_PER_STEP = 1_024

# Takes the index of one member of a node and an array of candidate indices; returns a mask of the similar candidates.
Comparison = Callable[[int, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words, offsets = hash_words(texts)
    ngrams = [words]
    for shift in range(1, shingle_size):
        ngrams.append(combine_hashes(ngrams[-1][:-1], words[shift:]))
    lengths = np.clip(np.diff(offsets), 1, shingle_size)
    return [
        _distinct(ngrams[n - 1][start : end - n + 1])
        for start, end, n in zip(offsets, offsets[1:], lengths)
    ]


class MinHasher:
    """MinHash using ``HASHES`` independent multiplicative permutations of each shingle's 32 best-mixed bits."""

    def __init__(self, seed: int):
        self._factors = (
            np.random.default_rng(seed).integers(
                2**32, size=(HASHES, 1), dtype=np.uint32
            )
            | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return the MinHash signature of a non-empty shingle set: its minimum under each permutation."""
        hashes32 = (combine_hashes(shingles, shingles) >> np.uint64(32)).astype(
            np.uint32
        )
        chunk_starts = range(0, len(hashes32), _SHINGLES_PER_STEP)
        minima = [
            (self._factors * hashes32[start : start + _SHINGLES_PER_STEP]).min(axis=1)
            for start in chunk_starts
        ]
        return np.minimum.reduce(minima).astype("<u4").tobytes()


def signature_comparison(signatures: np.ndarray, min_matches: int) -> Comparison:
    """Build a comparison that passes when at least ``min_matches`` MinHash values are equal."""
    signatures = signatures.reshape(-1, HASHES)
    return (
        lambda i, candidates: (signatures[candidates] == signatures[i]).sum(
            axis=1, dtype=np.uint8
        )
        >= min_matches
    )


def jaccard_comparison(sets: list[np.ndarray], threshold_pct: int) -> Comparison:
    """Build a comparison that passes when the exact Jaccard similarity is at least ``threshold_pct`` percent."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    shingle_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()

    def compare(i: int, candidates: np.ndarray) -> np.ndarray:
        in_set = np.zeros(len(shingle_ids), bool)
        in_set[shingle_ids[offsets[i] : offsets[i + 1]]] = True
        matches = in_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        intersection = np.add.reduceat(
            matches, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return 100 * intersection >= threshold_pct * (
            sizes[i] + sizes[candidates] - intersection
        )

    return compare


def merge_similar_groups(group_ids: np.ndarray, *comparisons: Comparison) -> np.ndarray:
    """Merge the groups of any two members that pass all ``comparisons``, skipping pairs already in the same group."""
    group_ids = group_ids.copy()
    for i in range(len(group_ids) - 1):
        candidates = i + 1 + np.flatnonzero(group_ids[i + 1 :] != group_ids[i])
        for is_similar in comparisons:
            if len(candidates):
                candidates = candidates[is_similar(i, candidates)]
        if len(candidates):
            merge_mask = np.zeros(len(group_ids), bool)
            merge_mask[group_ids[candidates]] = True
            group_ids[merge_mask[group_ids]] = group_ids[i]
    return group_ids


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
