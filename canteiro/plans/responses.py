"""Queries on the lookup service's response log: outcomes, flattened payloads, change detection and diagnostics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    least,
    lit,
    map_entries,
    sequence,
    size,
    struct,
    transform,
    trim,
    try_variant_get,
    when,
)

from canteiro.functions.dates import iso_date_or_null
from canteiro.functions.numbers import number_or_null
from canteiro.functions.responses import parse_json_object, json_type
from canteiro.operators.lookups import (
    FIRST_PASS_MAX_ATTEMPTS,
    RETRY_PASS_MAX_ATTEMPTS,
    explode_partners,
    lookup_join,
    project_company,
    resolve_attempts,
    classify_attempts,
)
from canteiro.operators.register import distinct_keys, filter_status
from canteiro.operators.skew import join_salted
from canteiro.plans.enrich import FIRST_PASS, REPLAY_TIME, RETRY_PASS
from canteiro.schemas import COMPANY_DETAILS, FAILED, NOT_FOUND, OK
from canteiro.scratch import materialize
from canteiro.sources.fetch import (
    RateLimit,
    fetch_by_key,
    filter_recorded_attempts,
    replay_answer,
    with_recorded_responses,
)
from canteiro.sources.tables import read_table

# Deduplication key for the response log: rows that match on these columns record the same call.
CALL_KEY = ["cnpj", "pass_no", "attempt"]


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged call and return its HTTP status and verdict."""
    calls = classify_attempts(read_table(spark, data_dir, "lookup_responses"))
    return calls.select(*CALL_KEY, "http_status", "verdict").distinct()


def lookup_outcomes(
    spark: SparkSession,
    data_dir: str,
    pass_no: int = FIRST_PASS,
    max_attempts: int = FIRST_PASS_MAX_ATTEMPTS,
) -> DataFrame:
    """Return the lookup outcome for each company that owns a work."""
    attempts = filter_recorded_attempts(
        read_table(spark, data_dir, "lookup_responses"), pass_no, max_attempts
    )
    return lookup_join(
        distinct_keys(read_table(spark, data_dir, "works")), attempts, max_attempts
    ).drop("payload")


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a retry pass by replaying logged responses, returning each call it would make and its wait time."""
    failed_keys = filter_status(
        read_table(spark, data_dir, "companies"), FAILED
    ).select("cnpj")
    attempts = filter_recorded_attempts(
        read_table(spark, data_dir, "lookup_responses"),
        RETRY_PASS,
        RETRY_PASS_MAX_ATTEMPTS,
    )
    replay_df = with_recorded_responses(failed_keys, attempts, RETRY_PASS_MAX_ATTEMPTS)
    calls = fetch_by_key(
        replay_df,
        replay_answer,
        RETRY_PASS_MAX_ATTEMPTS,
        RateLimit(jitter_seconds=0, sleep=lambda seconds: None),
    )
    return calls.select("cnpj", "attempt", "http_status", "verdict", "wait_seconds")


def flatten_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten first-pass lookup results into one company row per key in the log."""
    responses = read_table(spark, data_dir, "lookup_responses")
    attempts = filter_recorded_attempts(responses, FIRST_PASS, FIRST_PASS_MAX_ATTEMPTS)
    return project_company(
        lookup_join(
            responses.select("cnpj").distinct(), attempts, FIRST_PASS_MAX_ATTEMPTS
        ),
        REPLAY_TIME,
    )


def flatten_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode successful first-pass payloads into partner rows."""
    return explode_partners(_first_pass_successes(spark, data_dir))


def payload_value_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date and amount strings in successful payloads that enrichment cannot parse."""

    def check_field(
        parent: Column, field: str, parse: Callable[[Column], Column]
    ) -> Column:
        raw_value = try_variant_get(parent, f"$.{field}", "string")
        is_string = (
            json_type(try_variant_get(parent, f"$.{field}", "variant")) == "string"
        )
        warning = struct(lit(field).alias("field"), raw_value.alias("raw_value"))
        return when(
            (trim(raw_value) != "") & parse(raw_value).isNull() & is_string, warning
        )

    payload = col("payload")
    partners = coalesce(try_variant_get(payload, "$.qsa", "array<variant>"), array())
    warnings = concat(
        array(check_field(payload, "capital_social", number_or_null)),
        array(check_field(payload, "data_inicio_atividade", iso_date_or_null)),
        transform(
            partners,
            lambda partner: check_field(
                partner, "data_entrada_sociedade", iso_date_or_null
            ),
        ),
    )
    warnings_df = _first_pass_successes(spark, data_dir, whole_payload=True).select(
        "cnpj", inline(array_compact(warnings))
    )
    return warnings_df.groupBy("cnpj", "field", "raw_value").agg(
        count("*").alias("occurrences")
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in response payloads, to detect schema drift."""

    def describe_fields(field_map: Column, prefix: str) -> Column:
        return transform(
            map_entries(field_map),
            lambda entry: struct(
                concat(lit(prefix), entry.key).alias("field"),
                coalesce(
                    when(entry.value.isNull(), "null"), json_type(entry.value)
                ).alias("json_type"),
            ),
        )

    responses = read_table(spark, data_dir, "lookup_responses").filter(
        col("http_status") == 200
    )
    payloads = responses.select(
        *CALL_KEY, "responded_at", parse_json_object("body").alias("payload")
    )
    top_level_fields = describe_fields(
        try_variant_get("payload", "$", "map<string,variant>"), ""
    )
    partners = array_compact(
        try_variant_get("payload", "$.qsa", "array<map<string,variant>>")
    )
    partner_fields = flatten(
        transform(partners, lambda partner: describe_fields(partner, "qsa."))
    )
    all_fields = concat(top_level_fields, coalesce(partner_fields, array())).alias(
        "outline"
    )
    calls = payloads.select(*CALL_KEY, "responded_at", all_fields).dropDuplicates(
        list(CALL_KEY)
    )
    fields_df = calls.select("cnpj", "responded_at", inline("outline"))
    return fields_df.groupBy("field", "json_type").agg(
        count("*").alias("occurrences"),
        count_distinct("cnpj").alias("companies"),
        F.min("responded_at").alias("first_seen"),
        F.max("responded_at").alias("last_seen"),
    )


def retry_budget_yield(
    spark: SparkSession, data_dir: str, max_budget: int = RETRY_PASS_MAX_ATTEMPTS
) -> DataFrame:
    """Count the lookup outcomes and total calls that each attempt budget would produce, per pass."""
    lookups = resolve_attempts(
        read_table(spark, data_dir, "lookup_responses"),
        max_budget,
        by=("cnpj", "pass_no"),
    )
    outcome_counts = lookups.groupBy("pass_no", "status_consulta", "decided_by").agg(
        count("*").alias("lookups")
    )
    is_resolved = coalesce(col("decided_by") <= col("budget"), lit(False))

    def count_lookups(condition: Column) -> Column:
        return F.sum(when(condition, col("lookups")).otherwise(0))

    return (
        outcome_counts.withColumn("budget", explode(sequence(lit(1), lit(max_budget))))
        .groupBy("pass_no", "budget")
        .agg(
            count_lookups(is_resolved & (col("status_consulta") == OK)).alias(
                "succeeded"
            ),
            count_lookups(is_resolved & (col("status_consulta") == NOT_FOUND)).alias(
                "not_found"
            ),
            count_lookups(is_resolved & (col("status_consulta") == FAILED)).alias(
                "refused"
            ),
            count_lookups(~is_resolved).alias("exhausted"),
            F.sum(col("lookups") * least("decided_by", "budget")).alias("calls"),
        )
    )


def company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored companies that differ from the service's current data, with the changed fields."""
    stored = filter_status(read_table(spark, data_dir, "companies"), OK)
    incoming = project_company(_first_pass_successes(spark, data_dir), REPLAY_TIME)
    field_diffs = [
        when(~col(f"old.{name}").eqNullSafe(col(f"new.{name}")), name)
        for name in COMPANY_DETAILS
    ]
    changed_fields = array_compact(array(*field_diffs))
    compared = (
        stored.alias("old")
        .join(incoming.alias("new"), "cnpj")
        .withColumn("changed", changed_fields)
    )
    return compared.filter(size("changed") > 0).select(
        "cnpj",
        array_join("changed", ",").alias("changed_fields"),
        size("changed").alias("changed_count"),
        col("old.situacao_cadastral").alias("old_standing"),
        col("new.situacao_cadastral").alias("new_standing"),
        col("old.capital_social").alias("old_capital"),
        col("new.capital_social").alias("new_capital"),
    )


def partner_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners who joined, left or changed role in each company since its partners were stored."""
    enriched_keys = filter_status(read_table(spark, data_dir, "companies"), OK).select(
        "cnpj"
    )
    incoming = materialize(
        _first_pass_successes(spark, data_dir)
        .join(enriched_keys, "cnpj")
        .select("cnpj", "payload"),
        "fresh",
    )
    partner_key = ["cnpj", "nome_socio", "cnpj_cpf_do_socio"]
    old_df = join_salted(
        read_table(spark, data_dir, "partners"),
        incoming.select("cnpj"),
        ["cnpj"],
        "left_semi",
    )
    new_df = explode_partners(incoming)
    combined = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )
    roles = (
        combined.filter(coalesce("nome_socio", "cnpj_cpf_do_socio").isNotNull())
        .groupBy(*partner_key, "qualificacao_socio")
        .agg(bool_or(~col("is_new")).alias("before"), bool_or("is_new").alias("now"))
    )
    change_type = (
        when(~bool_or("before"), "joined")
        .when(~bool_or("now"), "left")
        .when(bool_or(col("before") != col("now")), "role_changed")
    )
    return (
        roles.groupBy(*partner_key)
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )


def _first_pass_successes(
    spark: SparkSession, data_dir: str, whole_payload: bool = False
) -> DataFrame:
    attempts = filter_recorded_attempts(
        read_table(spark, data_dir, "lookup_responses"),
        FIRST_PASS,
        FIRST_PASS_MAX_ATTEMPTS,
    )
    return filter_status(
        resolve_attempts(
            attempts, FIRST_PASS_MAX_ATTEMPTS, whole_payload=whole_payload
        ),
        OK,
    )
