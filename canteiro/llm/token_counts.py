"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

Truncating a text can change its last tokens, so prefix counts cannot be derived from the offsets of a single encoding.
However, a sequence of pieces is a valid BPE encoding if and only if every adjacent pair, encoded in isolation, yields
the same pair. So exactly one of the pieces that end a prefix can follow the last piece of the preceding prefix, and

    count[end] = count[end - len(piece)] + tokens(piece)

With these counts stored, truncation and token budget checks become array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    element_at,
    get,
    least,
    left,
    lit,
    reverse,
    size,
    transform,
    when,
)

from canteiro.llm.batches import from_binary, iter_text_slices
from canteiro.llm.documents import valid_text_or_empty
from canteiro.llm.tokenizing import ChunkCache, load_per_worker

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# An out-of-vocabulary character. Text after it is encoded as if in isolation, but without a leading space.
_BARRIER = "\U0010ffff"
_CACHED_STEPS = 2**17
_MEMO_BYTES = 32 * 2**20


def with_prefix_counts(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``prefix_counts``, where element ``i`` (0-based) is the number of tokens in the first ``i`` characters.

    BOS and EOS tokens are not counted. Null or empty text yields ``[0]``. Rows are processed independently, so
    duplicates and other columns are preserved. Raises ``ValueError`` if the recurrence does not hold for the model.
    """
    get_counter = load_per_worker(docs.sparkSession, model_file, PrefixCounter)
    get_counter().verify()

    @arrow_udf("array<int>")
    def prefix_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            get_counter().count(texts[row_slice])
            for texts in batches
            for row_slice in iter_text_slices(texts)
        )

    return docs.withColumn(
        "prefix_counts", prefix_counts(valid_text_or_empty(text_col))
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return get(counts, least(lit(n_chars), size(counts) - 1).cast("int")).cast("long")


def longest_prefix_within(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most ``budget`` tokens, or null for a negative budget.

    Adding a character can lower the token count, so the result may extend past the first prefix that is over budget.
    """
    pos_from_end = array_position(
        reverse(transform(counts, lambda count: count <= budget)), True
    )
    return size(counts) - when(total_tokens(counts) <= budget, 1).when(
        lit(budget) >= 0, pos_from_end
    )


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` that encodes to at most ``budget`` tokens."""
    return left(text, longest_prefix_within(counts, budget).cast("int"))


class PrefixCounter:
    """Computes prefix token counts. Pieces never span words, so the recurrence runs once per distinct word."""

    def __init__(self, model: bytes):
        self._model = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(processor.get_piece_size())
            if not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_byte(piece_id)
            )
        }
        self._openings = {
            piece[:end] for piece in self._ids for end in range(1, len(piece) + 1)
        }
        self._barrier_tokens = len(processor.encode(_BARRIER))
        self._advance = lru_cache(_CACHED_STEPS)(self._pieces_ending)
        self._cost = lru_cache(2 * _CACHED_STEPS)(self._tokens_after)
        self._memo = ChunkCache(self._increments, _MEMO_BYTES)

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts. The empty prefix uses the slot of the model's leading space."""
        data, offsets = from_binary(pc.replace_substring(texts, _SPACE_MARK, " "))
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        is_space = data == ord(" ")
        increments, offsets = self._memo.expand(
            data, offsets, is_space & ~np.roll(is_space, 1)
        )
        increments[offsets[1:-1]] -= np.add.reduceat(increments, offsets[:-1])[:-1]
        counts = np.cumsum(increments, dtype=np.int32)
        counts[offsets[:-1]] = 0
        return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)

    def verify(self) -> None:
        """Raise ``ValueError`` if the model normalizes its input, lacks byte fallback or has pieces that span words."""
        probe = (
            " Two  words,\t\N{LATIN SMALL LIGATURE FI}ne\n1234 \U0001d11e\U0001d11e "
        )
        expected = [
            len(self._model.encode(probe[:end])) for end in range(len(probe) + 1)
        ]
        if (
            any(" " in piece.lstrip(" ") for piece in self._ids)
            or self.count(pa.array([probe]))[0].as_py() != expected
        ):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback that leaves its input as it is"
            )

    def _increments(self, words: list[str]) -> Iterator[list[int]]:
        """Yield each word's per-character token count deltas. Sorted words reuse the table rows of a common prefix."""
        advance, cost = self._advance, self._cost
        # One entry per prefix: (longest suffix that can still extend to a piece, last piece, token count).
        table = [("", "", 0)]
        increments = []
        prev_word = ""
        for word in words:
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del table[common_prefix_len + 1 :]
            increments = increments[:common_prefix_len]
            prev_word = word
            suffix, _, count = table[-1]
            for next_char in word[common_prefix_len:]:
                suffix, pieces = advance(suffix, next_char)
                for piece in pieces:
                    _, prev_piece, prev_count = table[-len(piece)]
                    if n_tokens := cost(prev_piece, piece):
                        break
                else:
                    raise ValueError(
                        f"the model does not encode {word!r} by merging pairs"
                    )
                increments.append(prev_count + n_tokens - count)
                count = prev_count + n_tokens
                table.append((suffix, piece, count))
            yield increments

    def _pieces_ending(self, suffix: str, char: str) -> tuple[str, tuple[str, ...]]:
        """Return the longest extendable suffix after appending ``char``, and the pieces ending there, longest first."""
        candidates = [
            tail
            for start in range(len(suffix))
            if (tail := suffix[start:] + char) in self._openings
        ]
        return (candidates or [char])[0], (
            *(tail for tail in candidates if tail in self._ids),
            char,
        )

    def _tokens_after(self, prev_piece: str, piece: str) -> int:
        """Count the tokens ``piece`` adds (several with byte fallback); 0 if it cannot follow ``prev_piece``."""
        piece_ids = self._spelling(piece)
        return (
            len(piece_ids)
            if self._encode(prev_piece + piece)
            == self._spelling(prev_piece) + piece_ids
            else 0
        )

    def _spelling(self, piece: str) -> list[int]:
        return [self._ids[piece]] if piece in self._ids else self._encode(piece)

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(_BARRIER + text)[self._barrier_tokens :]
