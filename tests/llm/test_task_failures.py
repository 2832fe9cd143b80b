"""Test that operators that number rows or write files give the same results when every input task fails once."""

import pytest

from canteiro.llm.exact_dedup import find_exact_copies
from canteiro.llm.queries import pack_documents
from canteiro.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_rows, collect_rows
from tests.test_task_failures import fail_first_attempt


@pytest.fixture
def docs(spark):
    return make_documents_df(
        spark, [(n, generate_text(n % 40, 30 * (n % 40))) for n in range(100)]
    ).select("doc_id", "text")


@pytest.mark.parametrize("operator", [find_exact_copies, pack_documents])
def test_task_retries_do_not_change_results(docs, operator):
    assert_rows(
        fail_first_attempt(operator(fail_first_attempt(docs))),
        collect_rows(operator(docs)),
    )


def test_orphaned_files_from_failed_tasks_are_ignored(
    spark, docs, tmp_path, tokenizer_file
):
    manifest_entry = write_token_files(
        fail_first_attempt(docs), tmp_path, tokenizer_file, end_id=2
    ).first()
    (tmp_path / manifest_entry.name).with_stem("0000000-lost").write_bytes(
        (tmp_path / manifest_entry.name).read_bytes()
    )
    assert_rows(read_token_files(spark, tmp_path).select("doc_id"), zip(range(100)))
