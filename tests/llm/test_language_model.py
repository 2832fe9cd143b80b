"""Test the Gibbs step against enumerated seating arrangements and check that the trained model is normalized."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from canteiro.llm import seating
from canteiro.llm.lm_scoring import score_documents
from canteiro.llm.pitman_yor import Sampler, train_language_model
from canteiro.llm.queries import language_model_scores
from canteiro.llm.seating import RestaurantParams
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_rows, collect_rows, read_table_rows

RESTAURANT = RestaurantParams(discount=0.7, strength=2.0)
SHORT_CHAIN = {"burn_in": 0, "samples": 2}


def sample_table_counts(customers, other_tables, parent_prob, size=20_000):
    constant_arrays = (
        np.full(size, value) for value in (customers, other_tables, parent_prob)
    )
    return RESTAURANT.draw_tables(*constant_arrays, np.random.default_rng(1))


def expected_unigram_metrics(train_counts, text):
    tokens = [*split_words(text), None]
    total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    base_score = math.fsum(
        math.log10((train_counts[token] + 0.5) / total) for token in tokens
    )
    return (
        len(tokens),
        sum(token in train_counts for token in tokens),
        pytest.approx(base_score, rel=1e-10),
    )


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(text), None])


def test_sampled_table_counts_match_enumerated_distribution():
    weights = Counter()

    def enumerate_seatings(sizes, remaining, weight):
        if not remaining:
            weights[len(sizes)] += weight
            return
        enumerate_seatings(
            [*sizes, 1], remaining - 1, weight * (2.0 + 0.7 * (3 + len(sizes))) * 0.3
        )
        for i, size in enumerate(sizes):
            enumerate_seatings(
                [*sizes[:i], size + 1, *sizes[i + 1 :]],
                remaining - 1,
                weight * (size - 0.7),
            )

    enumerate_seatings([], 6, 1.0)
    expected = [weights[num_tables] / weights.total() for num_tables in range(7)]
    assert np.bincount(sample_table_counts(6, 3, 0.3)) / 20_000 == pytest.approx(
        expected, abs=0.012
    )


@pytest.mark.parametrize(
    "others, parent", [(5_000, 0.05), (200, 0.05), (10, 0.9), (10, 0.001), (10**7, 0.5)]
)
def test_large_count_approximation_is_close_to_exact_sampling(
    monkeypatch, others, parent
):
    exact = sample_table_counts(500, others, parent, 2_000)
    monkeypatch.setattr(seating, "_TABULATED", 64)
    approximate = sample_table_counts(500, others, parent, 2_000)
    assert approximate.mean() == pytest.approx(
        exact.mean(), abs=0.5 + 0.4 * exact.std()
    )
    assert approximate.std() == pytest.approx(exact.std(), abs=0.5, rel=0.15)


def test_text_probabilities_sum_to_one(spark):
    words = ["w0", "w1", "w2", "w3", "unknown"]
    train_rows = [
        (n, f"w0 w1 {generate_text(n, n % 5, vocabulary=4)}") for n in range(700)
    ]
    model = train_language_model(
        make_documents_df(spark, train_rows), Sampler(shard_bytes=3_000, **SHORT_CHAIN)
    )
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = dict(
        collect_rows(
            score_documents(make_documents_df(spark, enumerate(texts)), model).select(
                "doc_id", "score"
            )
        )
    )
    probs = 10 ** np.array([scores[n] for n in range(len(texts))])
    p_empty = probs[0]
    p_one_word = probs[1:6]
    p_two_words = probs[6:].reshape(5, 5)
    # In a bigram model, appending b to a text that ends in a multiplies its probability by p("a b") / p("a").
    p_nonempty = p_one_word @ np.linalg.inv(
        np.eye(5) - p_two_words / p_one_word[:, None]
    )
    assert model.shards == 3 and p_empty + p_nonempty.sum() == pytest.approx(
        1, abs=1e-5
    )
    assert p_two_words[0, 1] > 100 * p_two_words[1, 0]


def test_edge_case_scores_are_independent_of_partitioning(spark):
    sampler = Sampler(shard_bytes=100_000, burn_in=0, samples=1)
    rows = [*EDGE_CASE_ROWS, (50, "never seen twice.")]
    models = [
        train_language_model(
            make_documents_df(spark, EDGE_CASE_ROWS, partitions), sampler
        )
        for partitions in (1, 5)
    ]
    assert_rows(models[0].features, collect_rows(models[1].features))
    actual = collect_rows(score_documents(make_documents_df(spark, rows), models[0]))
    train_counts = count_tokens(text for _, text in EDGE_CASE_ROWS)
    expected = [
        (doc_id, *expected_unigram_metrics(train_counts, text)) for doc_id, text in rows
    ]
    assert sorted((row[:4] for row in actual), key=str) == sorted(expected, key=str)
    assert all(score < 0 and perplexity > 1 for *_, score, perplexity in actual)


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark):
    scored = score_documents(
        make_documents_df(spark, [(1, "any words")]),
        train_language_model(make_documents_df(spark, [])),
    )
    assert_rows(scored, [(1, 3, 0, 0.0, 0.0, 1.0)])


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    train_counts = count_tokens(
        text for doc_id, text in texts.items() if not held_out[doc_id]
    )
    actual = language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == held_out and len(
        actual
    ) == len(texts)
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_metrics(
            train_counts, texts[row.doc_id]
        )
    assert {row.train_tokens for row in actual} == {train_counts.total()}
    assert (
        np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.85
    )
