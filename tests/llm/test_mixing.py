"""Test source mixing targets against a reference allocation, and copy counts against the sampling rates."""

import math
from collections import Counter
from itertools import cycle

import pytest

from canteiro.llm.documents import word_count
from canteiro.llm.mixing import sample_copy_counts, mix_sources, plan_mix
from canteiro.llm.queries import source_mix, standard_mix
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, nulls_last, split_words
from tests.support import assert_rows, collect_rows, read_table_rows


def expected_targets(source_size_pairs):
    sizes = Counter()
    for source, size in source_size_pairs:
        sizes[source] += size
    weights, targets = dict(zip(sorted(sizes, key=nulls_last), cycle([5, 2, 1]))), {}
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            s: (sizes.total() - sum(targets.values())) * w / sum(uncapped.values())
            for s, w in uncapped.items()
        }
        if not (
            capped := {
                source: 3.0 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return sizes, targets | shares
        targets |= capped


def test_caps_small_sources_at_three_repeats_and_redistributes_excess(spark):
    counts = {"Z": 5, "a": 500, "b": 4_000, "é": 3_000, "": 900}
    rows = [
        (10_000 * n + i, "w " * 10, None, name)
        for n, name in enumerate(counts, 1)
        for i in range(counts[name])
    ]
    rows += [
        (99, None, None, "wordless"),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]
    sizes, targets = expected_targets(
        (source, len(split_words(text))) for _, text, _, source in rows
    )
    docs = make_documents_df(spark, rows)
    plan = standard_mix(docs, word_count("text"))
    assert_rows(
        plan.select("source", "source_size", "target"),
        [(s, sizes[s], targets[s]) for s in sizes],
    )

    sampled = collect_rows(
        sample_copy_counts(docs, plan).select("doc_id", "source", "copies")
    )
    for _, source, copies in sampled:
        rate = targets[source] / (sizes[source] or 1)
        assert math.floor(rate) <= copies <= math.ceil(rate)
    for name in counts:
        assert 10 * sum(
            copies for _, source, copies in sampled if source == name
        ) == pytest.approx(targets[name], 0.08)
    mixed = mix_sources(make_documents_df(spark, rows, partitions=7), plan)
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.select("doc_id", "source"),
        [row[:2] for row in sampled for _ in range(row[2])],
    )


def test_drops_unweighted_or_unplanned_sources_and_enforces_max_repeats(spark):
    schema = "source string, source_size long, weight double"
    sources = spark.createDataFrame(
        [("a", 10, 1.0), ("b", 10, 0.0), ("c", 10, None)], schema
    )
    plan = plan_mix(sources, share=5, max_repeats=2)
    assert_rows(
        plan.select("source", "target", "rate"),
        [("a", 20.0, 2.0), ("b", 0.0, 0.0), ("c", 0.0, 0.0)],
    )
    docs = make_documents_df(
        spark, [(n, "", None, source) for n, source in enumerate("abcd")]
    )
    assert_rows(mix_sources(docs, plan).select("source"), [("a",), ("a",)])


def test_source_mix(spark, sample_dir):
    docs = {
        row["doc_id"]: (row["source"], len(split_words(row["text"])))
        for row in read_table_rows(sample_dir, "documents")
    }
    sizes, targets = expected_targets(docs.values())
    actual = source_mix(spark, sample_dir).toArrow()
    assert_rows(
        actual.select(range(4)),
        [(n, size, sizes[s], targets[s]) for n, (s, size) in docs.items()],
    )
    assert sum(actual["taken"].to_pylist()) == pytest.approx(sizes.total(), rel=0.06)
