"""Test the pipeline stages end to end, and every predefined query on an empty table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from canteiro.llm import queries
from canteiro.scratch import materialize
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows, collect_rows, run_side_by_side

QUERIES = [
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.texts_without_repeated_lines,
    queries.near_copies,
    queries.packed_pieces,
    queries.exact_copies,
    queries.token_budgets,
    queries.predicted_languages,
    queries.stored_tokens,
    queries.source_mix,
]


def test_each_stage_consumes_previous_stage_output(spark, encode):
    first = generate_text(1, 300)
    second = generate_text(2, 20)
    third = generate_text(3, 4_000)
    footer = "All rights were reserved."
    words = first.split()
    rewrapped = "\n".join(" ".join(words[i : i + 10]) for i in range(0, 290, 10))
    rows = [
        (1, f"{first}\n{footer}", "en", "large"),
        (2, f"{footer.upper()}\n{second}", None, "few"),
        (3, rewrapped, "en", "large"),
        (4, footer, "en", "large"),
        (5, "中文字", None, "large"),
        (6, None, "en", None),
        (7, "", None, None),
        (None, third, "en", None),
        (None, third, "en", None),
    ]
    docs = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        results[name] = docs = materialize(stage(spark, docs, "unused"), name)

    assert_rows(results["language_id"].select("doc_id"), zip([1, 2, 3, 4, None, None]))
    deduped = [rows[0][:2], (2, second), (3, rewrapped), (None, third), (None, third)]
    assert_rows(
        results["line_dedup"].select("doc_id", "text", "n_chars"),
        [(n, t, len(t)) for n, t in deduped],
    )
    assert_rows(results["near_dedup"].select("doc_id"), zip([1, 2, None]))
    mixed = collect_rows(results["source_mixing"].select("doc_id", "text"))
    assert sorted(doc_id for doc_id, _ in mixed if doc_id) == [1, 1, 1, 2, 2, 2]
    assert results["packing"].agg(F.sum("length")).first()[0] == sum(
        len(encode(text)) + 1 for _, text in mixed
    )


@pytest.fixture(scope="module")
def no_documents_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("no-documents")
    make_documents_df(spark, []).write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_table_returns_empty_result(spark, no_documents_dir, query):
    result = run_side_by_side(spark, no_documents_dir, *QUERIES)[query].result()
    assert result.num_rows == 0 and result.column_names[0] == "doc_id"
