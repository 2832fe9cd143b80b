"""Test exact, line-level and near deduplication against brute-force pairwise comparison and reference SQL."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations, product

import pytest

from canteiro.llm import near_dedup, queries
from canteiro.llm.exact_dedup import find_exact_copies
from canteiro.llm.line_dedup import remove_repeated_lines
from canteiro.llm.near_dedup import (
    ChosenPath,
    drop_near_duplicates,
    find_near_duplicates,
)
from canteiro.llm.shingles import HASHES
from canteiro.session import session_settings
from canteiro.sql_text import read_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    nulls_last,
    generate_text,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows

MANY_SMALL_BATCHES = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    "query",
    [queries.exact_copies, queries.texts_without_repeated_lines, queries.near_copies],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, read_sql(query.__name__, "llm")
    )


def test_exact_duplicate_group_can_span_range_partitions(spark):
    prefix = "the same long opening " * 5
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, prefix + ("hot" if n % 3 else str(n % 50))) for n in range(300)),
    ]
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]
    with session_settings(spark, MANY_SMALL_BATCHES):
        assert_rows(find_exact_copies(make_documents_df(spark, rows)), expected)


def expected_line_dedup(rows, percent):
    seen, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        lines = [] if text is None else text.split("\n")
        unique_lines = []
        for line in lines:
            words = set(split_words(line.lower()))
            unique_lines += [line] * (
                not any(is_similar(words, seen_words, percent) for seen_words in seen)
            )
            seen.append(words)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(unique_lines),
            len(lines),
            len(lines) - len(unique_lines),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize("percent, broadcast", [(80, "10m"), (50, "-1")])
def test_line_dedup_filters_have_no_false_negatives(spark, percent, broadcast):
    rng = random.Random(percent)
    boilerplate = generate_text(1, 30)

    def generate_line():
        small_vocab_text = generate_text(rng.random(), rng.randrange(14), vocabulary=14)
        return rng.choice(
            [
                small_vocab_text,
                small_vocab_text.upper(),
                apply_random_edits(boilerplate, rng, rng.randrange(16)),
            ]
        )

    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, "\n".join(generate_line() for _ in range(6))) for n in range(150)),
    ]
    docs = make_documents_df(spark, rows)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        deduped = remove_repeated_lines(docs, percent, rarity_bits=6)
        assert deduped.columns == [*docs.columns, "n_lines", "n_removed"]
        assert_rows(
            deduped.select("doc_id", "text", "n_lines", "n_removed"),
            expected_line_dedup(rows, percent),
        )


def test_line_dedup_threshold_is_exact_for_all_line_lengths(spark):
    rows = []
    for size in [*range(5, 130), 400, 3_000]:
        for case, (below_threshold, longer_first) in enumerate(
            product((0, 1), repeat=2)
        ):
            words = [f"s{size}c{case}w{n}" for n in range(size)]
            # The words unique to the longer line are its rarest, which is the worst case for every filter.
            pair = [" ".join(words[size // 5 + below_threshold :]), " ".join(words)]
            rows += enumerate(reversed(pair) if longer_first else pair, len(rows))
    deduped = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows(
        deduped.select("doc_id", "text", "n_lines", "n_removed"),
        expected_line_dedup(rows, 80),
    )


def expected_near_duplicates(rows):
    word_lists = [split_words(text) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if components[left] is not components[right] and is_similar(
            shingle_sets[left], shingle_sets[right], 75
        ):
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    min_ids = [
        min((rows[member][0] for member in component), key=nulls_last)
        for component in components
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for (doc_id, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_splitting_and_tiling_oversized_nodes_preserves_matches(spark, as_if_large):
    rng = random.Random(3)
    original = generate_text(2, 100)
    passage = generate_text(3, 60)
    variants = [apply_random_edits(original, rng, rng.randrange(6)) for _ in range(150)]
    shared_prefix_texts = [
        f"{passage} {generate_text(10 + n, rng.randrange(5, 40))}" for n in range(60)
    ]
    words = generate_text(4, 600).split()
    sliding_windows = [
        " ".join(words[start : start + 74]) for start in range(0, 500, 10)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*variants, *shared_prefix_texts, *sliding_windows], start=100),
    ]
    actual = find_near_duplicates(
        make_documents_df(spark, rows),
        ChosenPath(recall=0.999999, depth=2, leaf_size=24),
    )
    assert_rows(actual, expected_near_duplicates(rows))


def test_near_dedup_keeps_one_row_per_group_with_exact_threshold(spark):
    words = generate_text(5, 104, vocabulary=10**6).split()
    full_text = " ".join(words)
    at_threshold = " ".join(words[:79]).upper()
    below_threshold = " ".join(words[-78:])
    rows = [
        (2, full_text),
        (1, at_threshold),
        (3, below_threshold),
        (3, below_threshold),
        (4, ""),
        (5, None),
        (None, full_text),
    ]
    docs = make_documents_df(spark, rows)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_rows(
        deduped.select("doc_id", "text"),
        [(1, at_threshold), (3, below_threshold), (4, ""), (5, None)],
    )


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPath(recall=0.9).trees < ChosenPath().trees < ChosenPath(depth=20).trees
    )
    assert ChosenPath(min_percent=100).trees == 1
    with pytest.raises(ValueError):
        ChosenPath(recall=1)


@pytest.fixture(scope="module")
def mass_comparisons(spark):
    """Record the leaf row count and one signature row for each ``_compare`` call on 200 near-duplicates."""
    calls = []
    compare = near_dedup._compare
    original = generate_text(6, 300)

    def compare_spy(leaves, signatures, search_config):
        calls.append((leaves.count(), signatures.drop("member", "text").first()))
        return compare(leaves, signatures, search_config)

    docs = make_documents_df(spark, [(n, f"{original} ending{n}") for n in range(200)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(near_dedup, "_compare", compare_spy)
        assert_rows(
            find_near_duplicates(docs, ChosenPath(leaf_size=24)).select("component_id"),
            [(0,)] * 200,
        )
    return calls


def test_large_near_duplicate_cluster_is_not_recompared_in_every_tree(mass_comparisons):
    assert (
        sum(row_count for row_count, _ in mass_comparisons)
        < 200 * ChosenPath().trees / 2
    )


def test_leaf_signatures_use_one_byte_per_minhash_value(mass_comparisons):
    assert {
        sum(map(len, signature)) for _, signature in mass_comparisons if signature
    } == {HASHES}
