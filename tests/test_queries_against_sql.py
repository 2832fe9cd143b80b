"""Test every query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pytest

from canteiro.plans import (
    analytics,
    base,
    enrich,
    merges,
    ownership,
    quality,
    responses,
    stages,
)
from canteiro.sql_text import read_sql
from canteiro.streaming import monitors, tables
from tests.support import assert_matches_sql, run_side_by_side

STATEMENTS = {
    base.build_base: read_sql("base_rows"),
    enrich.enrich_new_companies: read_sql("companies_after_enrichment"),
    enrich.enrich_first_run: read_sql("first_run_tables"),
    enrich.retry_failed_lookups: read_sql("companies_after_retry"),
    enrich.retry_until_settled: read_sql("settled_retries"),
    enrich.refresh_old_companies: read_sql("companies_after_refresh"),
    stages.run_all_on_stale_raw: read_sql("stale_run_counts"),
    merges.conform_companies: read_sql("conformed_companies"),
    merges.insert_ignore_companies: read_sql("companies_after_insert"),
    merges.upsert_replace_companies: read_sql("companies_after_upsert"),
    merges.append_partners: read_sql("partners_after_append"),
    merges.replace_partners: read_sql("partners_after_replace"),
    responses.classify_responses: read_sql("call_verdicts"),
    responses.lookup_outcomes: read_sql("owner_outcomes"),
    responses.fetch_with_retries: read_sql("retry_calls"),
    responses.flatten_companies: read_sql("flattened_companies"),
    responses.flatten_partners: read_sql("flattened_partners"),
    responses.payload_value_warnings: read_sql("rejected_payload_values"),
    responses.payload_field_census: read_sql("payload_fields"),
    responses.retry_budget_yield: read_sql("budget_yields"),
    responses.company_changes: read_sql("company_differences"),
    responses.partner_changes: read_sql("partner_differences"),
    quality.raw_column_profile: read_sql("column_profiles"),
    quality.normalize_owner_ids: read_sql("owner_id_spellings"),
    quality.new_company_keys: read_sql("new_company_keys"),
    quality.retry_backlog: read_sql("retry_backlog"),
    quality.enrichment_funnel: read_sql("work_fates"),
    quality.repeated_work_ids: read_sql("repeated_works"),
    quality.orphan_keys: read_sql("orphan_keys"),
    quality.area_reconciliation: read_sql("reconciled_areas"),
    analytics.works_with_owners: read_sql("base_with_owners"),
    analytics.owner_portfolios: read_sql("firm_portfolios"),
    analytics.top_owners_per_state: read_sql("market_leaders"),
    analytics.monthly_registrations: read_sql("monthly_totals"),
    analytics.area_cube: read_sql("area_totals"),
    analytics.partner_exposure: read_sql("partner_totals"),
    analytics.partners_at_registration: read_sql("partners_by_registration_day"),
    ownership.ownership_chains: read_sql("holding_chains"),
    ownership.companies_sharing_partners: read_sql("firm_pairs"),
    ownership.linked_work_roots: read_sql("work_roots"),
    ownership.site_totals: read_sql("site_totals"),
    merges.standing_history: read_sql("standing_changes"),
    tables.stream_enrich_new: read_sql("companies_after_enrichment"),
    tables.stream_maintain_base: read_sql("base_rows"),
    tables.stream_upsert_companies: read_sql("most_recent_companies", "streaming"),
    monitors.stream_lookup_outcomes: read_sql("lookup_states", "streaming"),
    monitors.stream_lookup_health: read_sql("health_windows", "streaming"),
    monitors.stream_outage_spans: read_sql("outage_spans", "streaming"),
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    result = run_side_by_side(spark, data_dir, *STATEMENTS)[query].result()
    assert_matches_sql(result, data_dir, STATEMENTS[query])
