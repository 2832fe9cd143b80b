"""Test token IDs, prefix counts and token files against the tokenizer libraries and with round-trip checks."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from canteiro.llm import pfor, queries, token_counts
from canteiro.llm.batches import lengths_to_offsets
from canteiro.llm.token_files import TokenFile, read_token_files, write_token_files
from canteiro.llm.tokenizing import DocumentEncoder, tokenizer_path
from canteiro.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, nulls_last
from tests.support import assert_rows, collect_rows, read_table_rows

FRAGMENTS = [
    *"  \n\n\t\r,.'<1aéЖ中\0\x1c\x85\xa0 ▁�\U0001f600",
    "the",
    "ing",
    "'s",
    "<s>",
    "<|endoftext|>",
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def count(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text or ""))


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr("canteiro.llm.tokenizing._MEMO_BYTES", 2_000)
    vocabulary = Path(tokenizer_path(name)).read_bytes()
    encoder = DocumentEncoder(vocabulary, end_id=7)
    reference_tokenizer = Tokenizer.from_buffer(vocabulary)

    @given(TEXT_LISTS)
    @settings(deadline=None, database=None, max_examples=200)
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    check()


def test_prefix_counts_match_encoding_each_prefix_separately(model_file, count):
    counter = token_counts.PrefixCounter(Path(model_file).read_bytes())

    @given(TEXT_LISTS)
    @settings(deadline=None, database=None, max_examples=200)
    def check(texts):
        texts = [*texts, " " * 40 + "a" * 20]
        expected = [
            [count(text[:end]) for end in range(len(text) + 1)] for text in texts
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected

    check()


def test_token_budget_functions_use_precomputed_prefix_counts(spark, model_file, count):
    counts = col("prefix_counts")
    result_df = token_counts.with_prefix_counts(
        make_documents_df(spark, EDGE_CASE_ROWS), model_file
    ).select(
        "doc_id",
        token_counts.total_tokens(counts),
        token_counts.tokens_in_prefix(counts, 9),
        token_counts.truncate_to_budget(col("text"), counts, 3),
        token_counts.longest_prefix_within(counts, -1),
    )

    def truncate(text):
        return text and max(
            (text[:end] for end in range(80) if count(text[:end]) <= 3), key=len
        )

    assert_rows(
        result_df,
        [
            (n, count(text), count((text or "")[:9]), truncate(text), None)
            for n, text in EDGE_CASE_ROWS
        ],
    )


def test_token_budgets(spark, sample_dir, count):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_rows(queries.token_budgets(spark, sample_dir))
    expected = [
        (n, len(text.encode()), count(text), count(text) > 4096)
        for n, text in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert all(
        count(texts[n][:prefix_len]) <= 4096 < count(texts[n][: prefix_len + 1])
        for n, _, _, over_budget, prefix_len in actual
        if over_budget
    )


@given(
    st.lists(
        st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), min_size=1, max_size=60
    ),
    st.integers(1, 9),
    st.sampled_from([0.1, 50, 90, 100]),
)
@settings(deadline=None, database=None)
def test_pfor_blocks_round_trip(values, repeats, percentile):
    values = np.array(values * repeats, np.uint32)
    data, sizes = pfor.encode_blocks(values, percentile)
    assert (
        pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_pfor_patches_outlier_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128) % 8
    values[5] += 2**18
    _, (size,) = pfor.encode_blocks(values)
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 1 + 2
    assert size == header_bytes + bit_plane_bytes + exception_bytes


def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_file, encode
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest = write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), tmp_path, tokenizer_file, end_id=2
        ).collect()
    token_stream, expected = [], []
    for doc_id, text in sorted(
        EDGE_CASE_ROWS, key=lambda row: (nulls_last(row[0]), row[1] or "")
    ):
        ids = [*encode(text), 2]
        expected.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += ids
    assert len(manifest) > 3
    assert_rows(read_token_files(spark, tmp_path), expected)

    largest_file = max(manifest, key=lambda file: file.n_tokens)
    with open(tmp_path / largest_file.name, "rb") as handle:
        assert (
            TokenFile(handle).tokens(1_000, 1_300).tolist()
            == token_stream[largest_file.start + 1_000 :][:300]
        )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, EDGE_CASE_ROWS), tmp_path, tokenizer_file, end_id=2
        )


def test_stored_tokens(spark, sample_dir, encode):
    start, expected = 0, []
    for row in sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_tokens(spark, sample_dir), expected)
