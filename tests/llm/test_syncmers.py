"""Test closed syncmers against a brute-force k-mer scan and verify their anchoring properties."""

import re

import pytest
import xxhash
from pyspark.sql.functions import col

from canteiro.llm.syncmers import (
    fingerprint,
    anchor_similarity,
    matching_positions,
    with_anchors,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import get_executed_plan, collect_rows


def expected_positions(text, k, s):
    data = (text or "").encode()
    hashes = [
        xxhash.xxh64_intdigest(data[pos : pos + s], seed=42) ^ 2**63
        for pos in range(len(data) - s + 1)
    ]
    windows = (hashes[pos : pos + k - s + 1] for pos in range(len(data) - k + 1))
    return [
        pos
        for pos, window in enumerate(windows)
        if window.index(min(window)) in (0, k - s)
    ] or [0]


@pytest.mark.parametrize("k, s", [(32, 6), (5, 2)])
def test_anchors_are_closed_syncmers(spark, k, s):
    anchored_df = with_anchors(make_documents_df(spark, EDGE_CASE_ROWS), k, s)
    assert (
        re.findall(
            "Python|Arrow|Pandas|ENSURE_REQUIREMENTS", get_executed_plan(anchored_df)
        )
        == []
    )
    actual = collect_rows(
        anchored_df.select("text", "anchors.positions", fingerprint(col("anchors")))
    )
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all(
        positions == expected_positions(text, k, s) for text, positions, _ in actual
    )
    pairs = {(text or "", digest) for text, _, digest in actual}
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_shared_passage_matches_at_correct_offset_regardless_of_context(spark):
    passage = generate_text(1, 200)
    prefix = generate_text(2, 77)
    pairs = [
        (passage, passage),
        (passage, prefix + passage + generate_text(3, 90)),
        (passage, prefix),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], "n int, one string, other string"
    )
    anchored_df = with_anchors(
        with_anchors(pairs_df, text_col="one", name="one"),
        text_col="other",
        name="other",
    ).sort("n")
    left, right = col("one"), col("other")
    identical, embedded, unrelated, empty = anchored_df.select(
        anchor_similarity(left, right), matching_positions(left, right)
    ).collect()
    assert (identical[0], unrelated[0], empty[0]) == (1, 0, 1) and 0.4 < embedded[
        0
    ] < 0.7
    assert len(embedded[1]) == len(identical[1]) and unrelated[1] == []
    assert {match.other_position - match.position for match in embedded[1]} == {
        len(prefix)
    }
