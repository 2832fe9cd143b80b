"""Tests for Spark tasks that fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import count, greatest, lit

from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize_with_metrics
from canteiro.session import session_settings
from canteiro.sources.fetch import LookupResponse, RateLimit, fetch_by_key
from tests.support import assert_rows


@pytest.fixture(autouse=True)
def tiny_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        yield


def fail_first_attempt(df):
    """Return the rows unchanged, but fail each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up crash")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_call_log_records_each_call_once_after_task_retry(spark):
    def lookup(request):
        if request.cnpj == "17" and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up crash")
        return LookupResponse(404)

    calls_df = fetch_by_key(
        spark.range(30).selectExpr("string(id) AS cnpj"),
        lookup,
        3,
        RateLimit(2, pause_seconds=0),
    )
    assert_rows(calls_df.select("cnpj", "attempt"), [(str(n), 1) for n in range(30)])


def test_salted_join_and_metrics_count_each_row_once_after_task_retry(
    spark, as_if_large
):
    skewed_df = fail_first_attempt(
        spark.range(0, 90, 1, 3).withColumn("key", greatest("id", lit(60)))
    )
    joined_df = join_salted(skewed_df, spark.range(90).toDF("key"), ["key"], "inner")
    materialized_df, metrics = materialize_with_metrics(
        fail_first_attempt(joined_df), "joined", rows=count("*")
    )
    assert metrics == {"rows": 90}
    assert_rows(materialized_df, [(n, max(n, 60)) for n in range(90)])
