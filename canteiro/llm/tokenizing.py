"""Tokenize text with a ``tokenizers`` file, caching words per worker so the library is only called on cache misses."""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from canteiro.llm.batches import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

T = TypeVar("T")

ENCODE_BYTES = 2**20
_MEMO_BYTES = 12 * 2**20
_CHUNKS_PER_CALL = 4_096

# Possible UTF-8 lead bytes of ASCII and non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# An optional space followed by Latin, Greek or Cyrillic letters, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_per_worker(
    spark: SparkSession, path: str, factory: Callable[[bytes], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` on a vocabulary file's bytes, once per worker.

    The file (a few megabytes) is broadcast, so executors need no local copy. Workers retain broadcasts between
    tasks, so the instance and its caches are reused.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": Path(path).read_bytes()})

    def get_instance() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["vocabulary"])
        return broadcast.value["built"]

    return get_instance


class ChunkCache:
    """Maps texts to integer sequences chunk by chunk, caching recent results up to roughly ``max_bytes``.

    ``compute`` receives the uncached chunks in sorted order and returns a sequence of integers for each.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Sequence[int]]], max_bytes: int
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def expand(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split UTF-8 texts before each byte set in ``split_mask``; return the mapped values and per-text offsets."""
        split_mask = np.append(split_mask, True)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        chunks = pc.dictionary_encode(to_binary(data, bounds).view(pa.string()))
        entries = self._find(chunks.dictionary)[chunks.indices.to_numpy()]
        starts = self._offsets[entries]
        lengths = self._offsets[entries + 1] - starts
        return (
            self._values[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(bounds, offsets)],
        )

    def _find(self, chunks: pa.Array) -> np.ndarray:
        if self._chunks.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        positions = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        entries = np.full(len(chunks), -1)
        entries[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(entries < 0)
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        entries[misses] = len(self._chunks) + np.arange(len(misses))
        self._learn(chunks.take(misses))
        return entries

    def _learn(self, chunks: pa.Array) -> None:
        values, offsets = [self._values], [self._offsets]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = (
                chunks[start : start + _CHUNKS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_values, end_offsets = [], []
            for chunk_values in self._compute(batch):
                batch_values += chunk_values
                end_offsets.append(len(batch_values))
            values.append(np.array(batch_values, np.int32))
            offsets.append(offsets[-1][-1] + np.array(end_offsets))
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._values, self._offsets = np.concatenate(values), np.concatenate(offsets)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.string())
        self._values, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)


class DocumentEncoder:
    """Encodes each text to the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    With a plain byte-level tokenizer, no token crosses the start of a word, or its end before a comma or period, so
    texts are split at those boundaries and the chunks are cached. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, vocabulary: bytes, end_id: int):
        self._tokenizer = tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._plain = (
            tokenizer.normalizer is None
            and type(pre_tokenizer).__name__ == "ByteLevel"
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                re.search(r"[\s,.]", t.content) or t.lstrip or t.rstrip or t.single_word
                for t in added_tokens
            )
        )
        self._opens_word = ~np.isin(
            np.arange(256),
            [*_SPACE_LEAD_BYTES, *(t.content.encode()[0] for t in added_tokens)],
        )
        self._alphabet = _byte_alphabet()
        self._memo = ChunkCache(self._ids, _MEMO_BYTES)
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids (little-endian uint32) and per-text offsets."""
        data, offsets = from_binary(texts)
        ids, offsets = self._memo.expand(data, offsets, self._safe_cuts(data, offsets))
        # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return np.insert(
            ids.astype("<u4"), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data), bool)
        if self._plain:
            is_separator = (data == ord(" ")) | (data == ord("\n"))
            is_separator[offsets[offsets > 0] - 1] = False
            positions = np.flatnonzero(is_separator)
            positions = positions[self._opens_word[data[positions + 1]]]
            split_mask[positions] = split_mask[
                positions[data[positions] == ord("\n")] + 1
            ] = True
            is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            split_mask[1:] |= is_ascii_letter[:-1] & (
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
        return split_mask

    def _ids(self, chunks: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        is_word = _PLAIN_WORD_PATTERN.fullmatch
        for chunk in chunks:
            if self._plain and is_word(chunk):
                byte_level_text, _ = codecs.charmap_decode(
                    chunk.encode(), "strict", self._alphabet
                )
                yield [token.id for token in tokenize(byte_level_text)]
            else:
                yield self._tokenizer.encode(chunk, add_special_tokens=False).ids


def _byte_alphabet() -> str:
    """Return the byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest to U+0100 onwards."""
    placeholders = map(chr, range(0x100, 0x200))
    return "".join(
        c if c.isprintable() and c != " " else next(placeholders)
        for c in map(chr, range(0x100))
    )
