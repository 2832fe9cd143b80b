"""Test language identification against a reference out-of-place distance and check its held-out accuracy."""

import zlib
from collections import Counter

from canteiro.llm import language_id
from canteiro.llm.language_id import (
    identify_languages,
    filter_known_languages,
    learn_profiles,
)
from canteiro.llm.queries import predicted_languages
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_rows, collect_rows, read_table_rows

# Synthetic training texts. The two English labels tie on every text.
LABELLED = [
    (1, "The builders were working on the other house when the weather turned.", "en"),
    (
        2,
        "The builders were working on the other house when the weather turned.",
        "en-twin",
    ),
    (3, "Os pedreiros não estavam na construção quando a chuva começou.", "pt"),
    (4, "Строители работали в другом доме.", "ru"),
    (5, "Nobody says what this is in.", None),
    (6, None, "silent"),
]


def build_ngram_profile(text, size):
    words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
    ngrams = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    del ngrams[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(ngrams, key=lambda g: (-ngrams[g], len(g), g))[:size]
        )
    }


def test_predicts_language_with_nearest_profile(spark):
    profiles = {lang: build_ngram_profile(text, 60) for _, text, lang in LABELLED[:4]}

    def predict_language(text):
        if not (doc_profile := build_ngram_profile(text, 40)):
            return "und", 0.0
        distances = {
            lang: sum(
                abs(ranks[ngram] - rank) if ngram in ranks else 60
                for ngram, rank in doc_profile.items()
            )
            for lang, ranks in profiles.items()
        }
        return min(distances, key=distances.get), 1 - min(distances.values()) / (
            60 * len(doc_profile)
        )

    rows = [*EDGE_CASE_ROWS, *LABELLED, (20, "a outra construção"), (21, "ΑΓΝΩΣΤΗ")]
    actual = identify_languages(
        make_documents_df(spark, rows),
        learn_profiles(make_documents_df(spark, LABELLED), 60),
        40,
    )
    assert_rows(
        actual.select("doc_id", "lang_pred", "score"),
        [(row[0], *predict_language(row[1])) for row in rows],
    )


def test_ngram_counts_are_independent_of_window_size(monkeypatch):
    expected = language_id.count_ngrams(LABELLED[2][1])
    monkeypatch.setattr(language_id, "_WINDOW", 5)
    assert [part.tolist() for part in language_id.count_ngrams(LABELLED[2][1])] == [
        part.tolist() for part in expected
    ]


def test_filter_keeps_only_texts_matching_a_known_language(spark):
    docs = make_documents_df(
        spark, [(1, "the other weather"), (2, "中文字"), (3, "12345"), (4, None)]
    )
    assert_rows(
        filter_known_languages(
            docs, learn_profiles(make_documents_df(spark, LABELLED))
        ).select("doc_id"),
        [(1,)],
    )
    assert_rows(
        filter_known_languages(docs, learn_profiles(docs)).select("doc_id"),
        [(1,), (2,)],
    )
    assert_rows(
        identify_languages(docs, learn_profiles(docs)).select("lang_pred", "score"),
        [("und", 0.0)] * 4,
    )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    actual = collect_rows(predicted_languages(spark, sample_dir))
    assert sorted(row[:2] for row in actual) == [
        (n, zlib.crc32(str(n).encode()) % 4 == 2) for n in sorted(labels)
    ]
    correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in actual if held_out
    ]
    assert sum(correct) / len(correct) > 0.98
