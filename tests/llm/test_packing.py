"""Test minimum bin slack packing against brute-force search, and packed sequences against the tokenizer."""

import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from canteiro.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    plan_bins,
)
from canteiro.llm.queries import packed_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, collect_rows, read_table_rows


def expected_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def count_tokens_per_sequence(packed) -> Counter:
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed.select(["sequence_id", "offset", "length"]))
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return token_counts


@given(st.lists(st.integers(1, 20), max_size=11))
@settings(deadline=None, database=None)
def test_each_bin_minimizes_slack_over_remaining_pieces(lengths):
    remaining = list(lengths)
    for combination, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            sums = (
                sum(subset)
                for size in range(len(remaining) + 1)
                for subset in combinations(remaining, size)
            )
            assert sum(Counter(combination).elements()) == max(
                total for total in sums if total <= 20
            )
            for length in Counter(combination).elements():
                remaining.remove(length)
    assert not remaining


def test_plan_bins_beats_first_fit_decreasing():
    assert list(plan_bins({4: 2, 3: 4}, 10)) == [({4: 1, 3: 2}, 2)]


def test_plan_size_does_not_grow_with_corpus_size():
    assert (
        len(
            list(
                plan_bins({length: 10**9 + length**2 for length in range(1, 257)}, 256)
            )
        )
        < 600
    )


def test_sequences_contain_each_piece_at_its_offset(spark, tokenizer_file, encode):
    packed = pack_pieces(
        split_into_pieces(
            make_documents_df(spark, EDGE_CASE_ROWS),
            tokenizer_file,
            end_id=0,
            capacity=64,
        ),
        capacity=64,
    )
    table = packed.toArrow()
    assert_rows(
        table.drop(["sequence_id", "offset"]),
        expected_chunks(EDGE_CASE_ROWS, encode, 64),
    )
    assert max(count_tokens_per_sequence(table).values()) == 64
    sequences = dict(
        collect_rows(assemble_sequences(packed).select("sequence_id", "ids"))
    )
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in table.to_pylist()
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = make_documents_df(spark, [(1, "a")] * 5).withColumns(
        {"length": lit(4), "offset": lit("old")}
    )
    packed = pack_pieces(pieces, capacity=8, identity=["doc_id"])
    assert packed.columns == [*pieces.columns, "sequence_id"]
    assert sorted(count_tokens_per_sequence(packed).values()) == [4, 8, 8]
    with pytest.raises(ValueError, match="5 pieces"):
        pack_pieces(pieces, capacity=3, identity=["doc_id"])


def test_packed_pieces_uses_near_optimal_sequence_count(spark, sample_dir, encode):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    packed = packed_pieces(spark, sample_dir).toArrow()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_chunks(rows, encode, 2048)
    ]
    assert_rows(packed.drop(["sequence_id", "offset"]), expected)
    token_counts = count_tokens_per_sequence(packed)
    assert (
        max(token_counts.values()) == 2048
        and len(token_counts) <= math.ceil(token_counts.total() / 2048) + 1
    )
