"""Tests for streaming restarts, batch replays and late-arriving data."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from canteiro.plans.enrich import (
    REPLAY_TIME,
    TARGET_SCHEMAS,
    companies_with_partner_counts,
    response_log_provider,
)
from canteiro.schemas import TABLES
from canteiro.sources.tables import read_table, create_scratch_store
from canteiro.sql_text import read_sql
from canteiro.streaming import monitors, tables
from canteiro.streaming.runner import (
    replay_table,
    start_foreach_batch,
    streaming_session,
)
from tests.support import assert_matches_sql, assert_rows, collect_rows

NOON = datetime(2026, 1, 5, 12)


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_response_row(key, attempt, offset_seconds, status, body=None):
    return key, 1, attempt, seconds_after_noon(offset_seconds), 100, status, None, body


@pytest.fixture
def deliver(spark, tmp_path):
    """Append and process input rows, then delete the last checkpoint commit and restart to replay that batch."""

    def process_and_replay(start_query, df):
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        stream = (
            streaming_session(spark, 2)
            .readStream.schema(df.schema)
            .parquet(str(tmp_path / "inbox"))
        )
        start_query(stream, tmp_path / "progress").awaitTermination()
        last_commit = max((tmp_path / "progress/commits").glob("[0-9]*"))
        for commit_file in (
            last_commit,
            last_commit.with_name(f".{last_commit.name}.crc"),
        ):
            commit_file.unlink(missing_ok=True)
        query = start_query(stream, tmp_path / "progress")
        query.awaitTermination()
        assert query.lastProgress["batchId"] == int(last_commit.name)
        return query

    return process_and_replay


@pytest.fixture
def answers(spark):
    return lambda *rows: spark.createDataFrame(list(rows), TABLES["lookup_responses"])


def test_replay_delivers_rows_exactly_once_across_batches_and_restart(spark):
    batches, batch_counts_at_start = [], []

    def start_query(stream, checkpoint):
        batch_counts_at_start.append(len(batches))
        return start_foreach_batch(
            stream, lambda batch_df: batches.append(collect_rows(batch_df)), checkpoint
        )

    replay_table(spark.range(0, 100, 1, 3), start_query)
    assert batch_counts_at_start == [0, 2] and len(batches) == 4
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(100)
    ]


def test_concurrent_replays_do_not_modify_shared_session_config(spark):
    def start_query(stream, checkpoint):
        return start_foreach_batch(
            stream.groupBy("id").count(), lambda batch_df: batch_df.count(), checkpoint
        )

    original_conf = spark.conf.getAll
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(replay_table, spark.range(50), start_query, state_partitions=n)
            for n in (1, 2)
        ]
        while wait(futures, timeout=0.01).not_done:
            assert spark.conf.getAll == original_conf
    assert [future.result() for future in futures] == [
        None,
        None,
    ] and spark.conf.getAll == original_conf


def test_late_arriving_earlier_attempt_overrides_outcome(
    spark, store, deliver, answers
):
    start_query = partial(monitors.start_outcome_tracking, store=store)
    deliver(
        start_query,
        answers(
            make_response_row("a", 2, 5, 200, "{}"),
            make_response_row("b", 1, 0, 503),
            make_response_row("b", 4, 9, 404),
        ),
    )
    assert_rows(
        store.read("lookup_states"),
        [
            ("a", 1, "ok", 2, seconds_after_noon(5), 1),
            ("b", 1, "pending", None, None, 1),
        ],
    )
    query = deliver(
        start_query,
        answers(
            make_response_row("a", 1, 0, 404),
            *(make_response_row("b", n, 0, 503) for n in (1, 2, 3)),
        ),
    )
    assert_rows(
        store.read("lookup_states"),
        [("a", 1, "nao_encontrado", 1, NOON, 2), ("b", 1, "erro", None, None, 3)],
    )
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_health_monitor_counts_late_calls_by_event_time_and_ignores_duplicates(
    store, deliver, answers
):
    start_query = partial(monitors.start_health_monitor, store=store)
    deliver(
        start_query,
        answers(
            make_response_row("a", 1, 899, 429), make_response_row("a", 2, 86400, 200)
        ),
    )
    deliver(
        start_query,
        answers(
            make_response_row("a", 1, 899, 429),
            make_response_row("b", 1, 0, 429),
            make_response_row("b", 2, 900, None),
        ),
    )
    windows_df = store.read("lookup_health").select(
        "window_start", "calls", "throttled"
    )
    assert_rows(
        windows_df,
        [
            (NOON, 2, 2),
            (seconds_after_noon(900), 1, 0),
            (seconds_after_noon(86400), 1, 0),
        ],
    )


def test_watermark_bounds_state_and_preserves_stored_windows(store, deliver, answers):
    start_query = partial(
        monitors.start_health_monitor, store=store, horizon=timedelta(hours=1)
    )
    deliver(
        start_query,
        answers(
            *(make_response_row("a", n, 900 * n, 429) for n in range(10)),
            make_response_row("b", 1, 86400, 429),
        ),
    )
    query = deliver(
        start_query,
        answers(
            make_response_row("too late", 1, 0, 429),
            make_response_row("in time", 1, 86399, 429),
        ),
    )
    assert [
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ] == [2, 2]
    assert_rows(store.read("lookup_health").select("calls"), [(1,)] * 12)


def test_late_call_merges_two_outage_spans(store, deliver, answers):
    start_query = partial(monitors.start_outage_monitor, store=store)
    deliver(
        start_query,
        answers(
            make_response_row("a", 1, 0, 503),
            make_response_row("a", 2, 120, None),
            make_response_row("c", 1, 180.000001, 500),
        ),
    )
    assert monitors.outage_spans(store.read("failure_slots")).count() == 3
    deliver(
        start_query,
        answers(
            make_response_row("b", 1, 60, 502), make_response_row("b", 2, 61, 200, "{}")
        ),
    )
    expected_spans = [
        ("failing", NOON, seconds_after_noon(120), 3, 2),
        (
            "failing",
            seconds_after_noon(180.000001),
            seconds_after_noon(180.000001),
            1,
            1,
        ),
    ]
    assert_rows(monitors.outage_spans(store.read("failure_slots")), expected_spans)


def test_replayed_works_batch_does_not_duplicate_partners(spark, awkward_dir, deliver):
    store = create_scratch_store(spark, awkward_dir, *TARGET_SCHEMAS)
    start_query = partial(
        tables.start_enrichment,
        store=store,
        provider=response_log_provider(spark, awkward_dir, 1),
        now=REPLAY_TIME,
    )
    deliver(start_query, read_table(spark, awkward_dir, "works"))
    companies_df = companies_with_partner_counts(store.snapshot())
    assert_matches_sql(
        companies_df, awkward_dir, read_sql("companies_after_enrichment")
    )


def test_late_arriving_areas_do_not_overwrite_newer_rows(
    spark, awkward_dir, store, deliver
):
    start_query = partial(
        tables.start_base_upkeep,
        store=store,
        works=read_table(spark, awkward_dir, "works"),
    )
    areas_df = read_table(spark, awkward_dir, "work_areas")
    is_newer = col("load_ord") > 4000
    deliver(start_query, areas_df.filter(is_newer))
    deliver(start_query, areas_df.filter(~is_newer))
    assert_matches_sql(
        store.read("live_base").drop("load_ord"), awkward_dir, read_sql("base_rows")
    )


def test_large_batch_compacts_table_and_small_batch_writes_incrementally(
    spark, store, deliver
):
    areas_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id AS load_ord", "string(id) AS work_id", "'first' AS area"
    )
    works_df = areas_df.selectExpr(
        "work_id", "'2021-01-01' AS registered_on", "sha1(work_id) AS work_name"
    )
    start_query = partial(tables.start_base_upkeep, store=store, works=works_df)
    deliver(start_query, areas_df.filter("load_ord > 0"))
    (compacted_version,) = store.snapshot().part_versions("live_base")

    deliver(
        start_query,
        spark.sql("VALUES (20000L, '1', NULL), (0L, '2', 'earlier')").toDF(
            *areas_df.columns
        ),
    )
    assert store.snapshot().part_versions("live_base")[0] == compacted_version
    assert_rows(
        store.read("live_base").groupBy("area").count(), [("first", 19_998), (None, 2)]
    )
