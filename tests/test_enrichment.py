"""Test the lookup stages: which keys they request and how they handle interruptions and reruns."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from canteiro.plans.enrich import (
    TARGET_SCHEMAS,
    LookupCounts,
    enrich_new,
    refresh_stale,
    retry_failed,
)
from canteiro.plans.merges import commit_batches
from canteiro.plans.stages import STAGES, PipelineSettings, run_stages
from canteiro.sources.fetch import recorded_provider
from canteiro.sources.tables import read_table, create_scratch_store
from tests.support import assert_rows, collect_rows

A, B, C, D = (digit * 14 for digit in "1234")
MONDAY = datetime(2026, 3, 2)
FRIDAY = datetime(2026, 3, 6)


class FakeProvider:
    """Fake lookup provider that returns canned responses immediately and records the requested keys."""

    def __init__(self, **responses):
        self.answers, self.asked = responses, []

    def __call__(self, keys, _max_attempts):
        batch = [key for key, in collect_rows(keys)]
        self.asked += batch
        attempts = [(key, 1, *self.answers.get(key, (503, None))) for key in batch]
        return keys.sparkSession.createDataFrame(
            attempts, "cnpj string, attempt int, http_status int, body string"
        )


def make_partners_response(*names):
    return 200, '{"qsa": [%s]}' % ",".join(
        f'{{"nome_socio": "{name}"}}' for name in names
    )


def read_store_state(store):
    snapshot = store.snapshot()
    companies_df = snapshot.read("companies").select(
        "cnpj", "status_consulta", "data_consulta"
    )
    return sorted(collect_rows(companies_df)), sorted(
        collect_rows(snapshot.read("partners").select("cnpj", "nome_socio"))
    )


@pytest.fixture
def works(spark):
    return spark.createDataFrame(
        [(A,), (f" {A}",), (B,), (C,), (D,), ("123",), (None,)], "owner_id string"
    )


def test_interrupted_run_resumes_without_duplicate_lookups(store, works):
    provider = FakeProvider(
        **{
            A: make_partners_response("x", "x", "y"),
            B: (404, ""),
            D: make_partners_response("z"),
        }
    )

    def interrupt(completed, total):
        assert (completed, total) == (3, 4)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        enrich_new(
            store, works, provider, now=MONDAY, batch_size=3, on_progress=interrupt
        )
    assert enrich_new(store, works, provider, now=MONDAY) == LookupCounts(keys=1, ok=1)
    version = store.snapshot().version
    assert enrich_new(store, works, provider, now=FRIDAY) == LookupCounts()
    assert store.snapshot().version == version
    assert sorted(provider.asked) == [A, B, C, D]
    expected_companies = [
        (A, "ok", MONDAY),
        (B, "nao_encontrado", MONDAY),
        (C, "erro", MONDAY),
        (D, "ok", MONDAY),
    ]
    assert read_store_state(store) == (
        expected_companies,
        [(A, "x"), (A, "y"), (D, "z")],
    )


def test_only_successful_retry_replaces_partners(spark, store, works):
    stale_partners_df = spark.createDataFrame(
        [(1, key, "old") for key in (A, B, C)], ["batch_no", "cnpj", "nome_socio"]
    )
    commit_batches(store, {"partners": stale_partners_df}, "ignore")
    enrich_new(store, works, FakeProvider(**{D: (404, "")}), now=MONDAY)
    provider = FakeProvider(
        **{A: make_partners_response("new"), B: make_partners_response()}
    )
    assert retry_failed(store, provider, now=FRIDAY, batch_size=2) == LookupCounts(
        keys=3, ok=2, failed=1
    )
    assert sorted(provider.asked) == [A, B, C]
    expected_companies = [
        (A, "ok", FRIDAY),
        (B, "ok", FRIDAY),
        (C, "erro", FRIDAY),
        (D, "nao_encontrado", MONDAY),
    ]
    assert read_store_state(store) == (expected_companies, [(A, "new"), (C, "old")])


def test_failed_refresh_preserves_existing_data(store, works):
    enrich_new(
        store,
        works,
        FakeProvider(
            **{A: make_partners_response("x"), B: make_partners_response("y")}
        ),
        now=MONDAY,
    )
    initial_state = read_store_state(store)
    assert refresh_stale(store, FakeProvider(**{A: (404, "")}), before=FRIDAY).keys == 4
    assert (
        refresh_stale(
            store, FakeProvider(**{A: make_partners_response()}), before=MONDAY
        ).keys
        == 0
    )
    assert read_store_state(store) == initial_state


def test_multi_table_commit_is_atomic_on_write_failure(spark, store):
    companies_df = spark.createDataFrame(
        [(1, 1, A, "ok")], ["batch_no", "row_no", "cnpj", "status_consulta"]
    )
    failing_df = companies_df.withColumn(
        "nome_socio", raise_error("no space").cast("string")
    )
    with pytest.raises(PySparkException):
        commit_batches(
            store, {"companies": companies_df, "partners": failing_df}, "replace"
        )
    assert read_store_state(store) == ([], [])


def test_running_stages_individually_matches_full_run(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, "lookup_responses")
    kwargs = {
        "archives": read_table(spark, awkward_dir, "landed_archives"),
        "provider": recorded_provider(responses_df, 1),
        "retry_provider": recorded_provider(responses_df, 2),
        "settings": PipelineSettings(strict=False, now=MONDAY),
    }
    full_run_store, per_stage_store = (
        create_scratch_store(spark, awkward_dir, *TARGET_SCHEMAS) for _ in range(2)
    )
    counts = run_stages(full_run_store, **kwargs)
    assert {
        name: n
        for stage in STAGES
        for name, n in run_stages(per_stage_store, stage, **kwargs).items()
    } == counts
    assert counts["new_keys"] and counts["retried_keys"] > counts["new_failed"]
    for table in TARGET_SCHEMAS:
        assert_rows(
            per_stage_store.read(table), collect_rows(full_run_store.read(table))
        )


def test_rejects_invalid_arguments(store, works):
    invalid_calls = {
        "mode": lambda: commit_batches(store, {}, "merge"),
        "table": lambda: commit_batches(store, {"works": works}, "ignore"),
        "batch_size": lambda: enrich_new(store, works, FakeProvider(), batch_size=0),
        "max_attempts": lambda: retry_failed(store, FakeProvider(), max_attempts=0),
        "stage": lambda: run_stages(store, "load"),
        "provider": lambda: run_stages(store),
        "retry_attempts": lambda: PipelineSettings(retry_attempts=0),
    }
    for argument, call in invalid_calls.items():
        with pytest.raises(ValueError, match=argument):
            call()
