"""Test physical plan properties that only matter at scale and would not show up in query results."""

import re

import pytest
from pyspark.sql.functions import lit

from canteiro.operators import sizing
from canteiro.plans import analytics, quality, responses
from canteiro.plans.base import base_rows, stored_base_rows
from canteiro.session import session_settings
from canteiro.sources.tables import read_table, create_scratch_store
from canteiro.streaming.tables import get_area_updates
from tests.support import get_executed_plan

REPORTS = [
    analytics.area_cube,
    analytics.monthly_registrations,
    analytics.owner_portfolios,
    analytics.partner_exposure,
    analytics.partners_at_registration,
    analytics.top_owners_per_state,
    quality.enrichment_funnel,
    quality.orphan_keys,
    quality.raw_column_profile,
    quality.retry_backlog,
    responses.company_changes,
    responses.payload_field_census,
    responses.retry_budget_yield,
]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_stay_distributed_and_in_the_jvm(spark, sample_dir, as_if_large, query):
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|MapInArrow",
        get_executed_plan(query(spark, sample_dir)),
    )


def test_areas_are_partially_aggregated_per_work_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        base_rows(
            read_table(spark, sample_dir, "works"),
            read_table(spark, sample_dir, "work_areas"),
        )
    )
    assert re.search(r"Exchange hashpartitioning\(work_id.*\n.*partial_max_by", plan)


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(analytics.top_owners_per_state(spark, sample_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(responses.lookup_outcomes(spark, sample_dir))
    assert "ReadSchema: struct<owner_id:string>" in plan
    assert "EqualTo(pass_no,1)" in plan and "LessThanOrEqual(attempt,3)" in plan


@pytest.mark.parametrize(
    "query", [responses.flatten_companies, responses.flatten_partners]
)
def test_each_body_is_parsed_once(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("parseJson") == 1


def test_area_updates_do_not_scan_works_or_shuffle_base(spark, sample_dir, store):
    works_df = read_table(spark, sample_dir, "works")
    areas_df = read_table(spark, sample_dir, "work_areas")
    base_df = store.replace_table(
        "live_base", base_rows(works_df, areas_df).withColumn("load_ord", lit(0))
    )
    updates_df = get_area_updates(base_df, areas_df.filter("load_ord < 500"))
    assert not re.search(
        "Aggregate|Exchange hashpartitioning", get_executed_plan(updates_df)
    )
    assert not [path for path in updates_df.inputFiles() if "works.parquet" in path]


def test_partition_count_scales_with_raw_table_size(
    spark, sample_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "TASK_BYTES",
        sizing.estimated_bytes(read_table(spark, sample_dir, "work_areas")) // 20,
    )
    base_df = stored_base_rows(
        create_scratch_store(spark, sample_dir, "works", "work_areas").snapshot()
    )
    assert (
        min(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\)", get_executed_plan(base_df)
                ),
            )
        )
        >= 40
    )
    assert (
        read_table(
            base_df.sparkSession, sample_dir, "work_areas"
        ).rdd.getNumPartitions()
        >= 20
    )
    assert sizing.shuffle_partitions(spark) == 8
