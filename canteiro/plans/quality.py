"""Data quality checks on the raw load and enrichment status: profiling, completeness and consistency."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from canteiro.functions.dates import register_date
from canteiro.functions.identifiers import company_key, digits_or_null, id_kind, pad_key
from canteiro.functions.names import named
from canteiro.functions.numbers import AREA_TYPE, amount, area_sum
from canteiro.operators.merge import union_all
from canteiro.operators.ordering import number_rows
from canteiro.operators.register import (
    CUTOFF,
    anti_join_new,
    distinct_keys,
    filter_since,
    filter_status,
)
from canteiro.operators.skew import join_salted
from canteiro.plans.enrich import REPLAY_TIME
from canteiro.schemas import FAILED, NOT_FOUND, OK
from canteiro.sources.tables import read_table


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, lengths and the most frequent value of each string column, scanning each table once."""
    group_cols = ["table_name", "column_name"]
    value = col("value")
    row_count = col("rows")
    unpivoted_dfs = []
    for table_name, df in tables.items():
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        # Add a zero-weight placeholder row so that the columns of an empty table still appear in the profile.
        placeholder = df.sparkSession.range(1, numPartitions=1).select(
            lit(0).alias("_rows")
        )
        weighted = df.select(
            *map(named, string_cols), lit(1).alias("_rows")
        ).unionByName(placeholder, True)
        unpivoted = weighted.unpivot(
            "_rows", list(map(named, string_cols)), "column_name", "value"
        )
        unpivoted_dfs.append(unpivoted.withColumn("table_name", lit(table_name)))
    value_counts = (
        union_all(unpivoted_dfs)
        .groupBy(*group_cols, "value")
        .agg(F.sum("_rows").alias("rows"))
    )
    return value_counts.groupBy(*group_cols).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(length(value)).alias("min_length"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-row_count, value)))["value"].alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the raw ``works`` and ``work_areas`` tables."""
    return profile_text_columns(
        {name: read_table(spark, data_dir, name) for name in ("works", "work_areas")}
    )


def normalize_owner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw owner tax id with its digits, padded key and id type."""
    raw_ids = (
        read_table(spark, data_dir, "works")
        .groupBy("owner_id")
        .agg(count("*").alias("work_rows"))
    )
    return raw_ids.select(
        "owner_id",
        digits_or_null("owner_id").alias("digits"),
        pad_key("owner_id").alias("padded"),
        id_kind("owner_id").alias("kind"),
        "work_rows",
    )


def new_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that the next enrichment run would look up, with the base row count for each."""
    owners = distinct_keys(filter_since(read_table(spark, data_dir, "works")))
    return anti_join_new(owners, read_table(spark, data_dir, "companies"))


def retry_backlog(
    spark: SparkSession, data_dir: str, today: date = REPLAY_TIME.date()
) -> DataFrame:
    """Rank failed keys by retry priority: most base rows first, then oldest lookup."""
    failed = filter_status(read_table(spark, data_dir, "companies"), FAILED).select(
        "cnpj", "data_consulta"
    )
    owners = distinct_keys(filter_since(read_table(spark, data_dir, "works")))
    backlog = failed.join(owners, "cnpj", "left").withColumn(
        "base_rows", coalesce("work_rows", lit(0))
    )
    ranked = number_rows(
        backlog, [desc("base_rows"), "data_consulta", "cnpj"], "priority"
    )
    days_waiting = datediff(lit(today), col("data_consulta").cast("date"))
    return ranked.select(
        "cnpj", days_waiting.alias("days_waiting"), "base_rows", "priority"
    )


def enrichment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw works by state and pipeline outcome, which is either a drop reason or the owner's lookup status."""
    registered_date = col("registered")
    owner_kind = col("kind")
    status = col("status_consulta")
    works = read_table(spark, data_dir, "works").withColumns(
        {"registered": register_date("registered_on"), "kind": id_kind("owner_id")}
    )
    drop_reason = (
        when(registered_date.isNull(), "bad_date")
        .when(registered_date < lit(CUTOFF), "before_cutoff")
        .when(owner_kind == "missing", "no_owner")
        .when(owner_kind != "company", "not_company")
    )
    owners = (
        works.withColumn("dropped", drop_reason)
        .groupBy(
            "uf",
            "dropped",
            when(col("dropped").isNull(), company_key("owner_id")).alias("cnpj"),
        )
        .agg(count("*").alias("work_rows"))
    )
    lookup_outcome = (
        when(status.isNull(), "not_looked_up")
        .when(status == OK, "enriched")
        .when(status == NOT_FOUND, "not_found")
        .otherwise("lookup_failed")
    )
    outcomes = (
        owners.join(
            read_table(spark, data_dir, "companies").select("cnpj", status),
            "cnpj",
            "left",
        )
        .groupBy("uf", coalesce("dropped", lookup_outcome).alias("fate"))
        .agg(F.sum("work_rows").alias("work_rows"))
    )
    return outcomes.withColumn(
        "share", col("work_rows") / F.sum("work_rows").over(Window.partitionBy("uf"))
    )


def repeated_work_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate work ids with their counts of rows, distinct versions, owners and base rows."""
    works = read_table(spark, data_dir, "works").filter(col("work_id").isNotNull())
    duplicate_ids = (
        works.groupBy("work_id").count().filter(col("count") > 1).select("work_id")
    )
    duplicate_rows = join_salted(works, duplicate_ids, ["work_id"], "left_semi")
    versions = duplicate_rows.groupBy(*works.columns).agg(count("*").alias("copies"))
    meets_cutoff = register_date("registered_on") >= lit(CUTOFF)
    return versions.groupBy("work_id").agg(
        F.sum("copies").alias("work_rows"),
        count("*").alias("versions"),
        count_distinct(digits_or_null("owner_id")).alias("owners"),
        F.sum(when(meets_cutoff, col("copies")).otherwise(0)).alias("base_rows"),
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys across the unenforced foreign key relationships between the four tables.

    Key occurrences are unioned and counted in a single aggregation instead of five anti joins.
    """
    works, areas, companies, partners = (
        read_table(spark, data_dir, name)
        for name in ("works", "work_areas", "companies", "partners")
    )
    key_sources = {
        "works": (works, "work", col("work_id")),
        "areas": (areas, "work", col("work_id")),
        "owned": (works, "company", company_key("owner_id")),
        "companies": (companies, "company", col("cnpj")),
        "failed": (
            companies.filter(col("status_consulta") != OK),
            "company",
            col("cnpj"),
        ),
        "partners": (partners, "company", col("cnpj")),
    }
    key_counts = (
        union_all(
            [
                df.select(
                    lit(domain).alias("domain"),
                    key.alias("key_value"),
                    lit(source).alias("source"),
                )
                for source, (df, domain, key) in key_sources.items()
            ]
        )
        .filter(col("key_value").isNotNull())
        .groupBy("domain", "key_value")
        .agg(
            *(count_if(col("source") == source).alias(source) for source in key_sources)
        )
    )
    checks = {
        "area_without_work": ("areas", col("works") == 0),
        "work_without_area": ("works", col("areas") == 0),
        "partner_without_company": ("partners", col("companies") == 0),
        "partner_of_failed_company": ("partners", col("failed") > 0),
        "company_without_work": ("companies", col("owned") == 0),
    }
    violations = [
        when(
            (col(source) > 0) & is_orphan,
            struct(lit(kind).alias("kind"), col(source).alias("row_count")),
        )
        for kind, (source, is_orphan) in checks.items()
    ]
    orphans = key_counts.select("key_value", inline(array(*violations))).filter(
        col("kind").isNotNull()
    )
    return orphans.select("kind", "key_value", "row_count")


def area_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each work's latest and summed areas with its declared total, to show what the base table omits."""
    recorded_areas = (
        read_table(spark, data_dir, "work_areas")
        .filter(col("work_id").isNotNull())
        .select("work_id", "load_ord", amount("area").alias("amount"))
        .groupBy("work_id")
        .agg(
            count("*").alias("area_rows"),
            count_if(col("amount").isNull()).alias("missing_areas"),
            max_by("amount", "load_ord").cast(AREA_TYPE).alias("last_area"),
            area_sum("amount").alias("area_sum"),
        )
    )
    works = read_table(spark, data_dir, "works")
    declared_areas = works.groupBy("work_id").agg(
        F.max(amount("total_area")).cast(AREA_TYPE).alias("declared_area")
    )
    recorded_total = col("area_sum")
    declared_total = col("declared_area")
    verdict = (
        when(recorded_total == declared_total, "equal")
        .when(recorded_total > declared_total, "sum_higher")
        .when(recorded_total < declared_total, "sum_lower")
        .otherwise("unknown")
    )
    return recorded_areas.join(declared_areas, "work_id", "left").withColumn(
        "verdict", verdict
    )
