"""Reports on the base table and its enriched owners.

Ownership is heavily skewed, so rows are aggregated per company before being joined to company data. Joins that must
stay at row level salt their hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    last,
    lit,
    min_by,
    month,
    row_number,
    struct,
    trunc,
    when,
    year,
)

from canteiro.functions.dates import register_date
from canteiro.functions.identifiers import company_root_key
from canteiro.functions.numbers import amount, area_sum
from canteiro.operators.register import (
    filter_since,
    filter_status,
    filter_valid_keys,
    partner_counts,
    with_company_key,
    with_registration_day,
)
from canteiro.operators.skew import join_salted
from canteiro.plans.base import base_amounts, base_rows, owner_totals
from canteiro.schemas import OK
from canteiro.sources.tables import read_table, create_scratch_store

PARTNER_KEY = ["nome_socio", "cnpj_cpf_do_socio"]


def works_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the denormalized table for analysts: every base row with its owner's details and partner count."""
    works = read_table(spark, data_dir, "works")
    base = with_company_key(base_rows(works, read_table(spark, data_dir, "work_areas")))
    company_cols = [
        "cnpj",
        "status_consulta",
        "razao_social",
        "porte",
        "situacao_cadastral",
        "capital_social",
    ]
    companies = read_table(spark, data_dir, "companies").select(
        *company_cols, col("uf").alias("company_uf")
    )
    owners = companies.join(
        partner_counts(read_table(spark, data_dir, "partners")), "cnpj", "full"
    )
    wide_df = join_salted(
        base, owners, ["cnpj"], keyed_like=with_company_key(filter_since(works))
    )
    return create_scratch_store(spark, data_dir).replace_table(
        "works_with_owners", wide_df.fillna(0, ["partner_rows"])
    )


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works per firm, combining its head office and branches."""
    works = filter_valid_keys(read_table(spark, data_dir, "works"))
    base = base_amounts(
        with_registration_day(works), read_table(spark, data_dir, "work_areas")
    )
    portfolios = base.groupBy(company_root_key("cnpj").alias("firm")).agg(
        count_distinct("cnpj").alias("establishments"),
        count("*").alias("base_rows"),
        count_distinct("work_id").alias("works"),
        count_distinct("uf").alias("states"),
        F.min("registered").alias("first_registered"),
        F.max("registered").alias("last_registered"),
        area_sum("amount").alias("area_sum"),
    )
    enriched = filter_status(read_table(spark, data_dir, "companies"), OK)
    names = enriched.groupBy(company_root_key("cnpj").alias("firm")).agg(
        min_by("razao_social", "cnpj").alias("razao_social")
    )
    return portfolios.join(names, "firm", "left").select(
        "firm", "razao_social", *portfolios.columns[1:]
    )


def top_owners_per_state(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` companies by number of works in each state and year, with their market share."""
    works = _company_works(spark, data_dir).filter(col("work_id").isNotNull())
    market = struct("uf", year("registered").alias("year")).alias("market")
    owners = works.groupBy(market, "cnpj").agg(count_distinct("work_id").alias("works"))
    # Filtering on the rank lets Spark keep only each task's top N rows before the window shuffle.
    rank = row_number().over(
        Window.partitionBy("market").orderBy(desc("works"), "cnpj")
    )
    top_owners = owners.withColumn("place", rank).filter(col("place") <= places)
    totals = owners.groupBy("market").agg(F.sum("works").alias("total"))
    names = read_table(spark, data_dir, "companies").select("cnpj", "razao_social")
    share = (col("works") / col("total")).alias("share")
    ranking = top_owners.join(totals, "market").join(names, "cnpj", "left")
    return ranking.select(
        "market.uf", "market.year", "place", "cnpj", "razao_social", "works", share
    )


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations and area by state and month, with cumulative, trailing-year and prior-year counts."""
    base = base_amounts(
        read_table(spark, data_dir, "works"), read_table(spark, data_dir, "work_areas")
    )
    monthly_totals = base.groupBy(
        "uf", trunc(register_date("registered_on"), "month").alias("month")
    ).agg(count("*").alias("base_rows"), area_sum("amount").alias("area_sum"))
    month_window = Window.partitionBy("uf").orderBy(year("month") * 12 + month("month"))

    def sum_base_rows(start: int, end: int) -> Column:
        return coalesce(
            F.sum("base_rows").over(month_window.rangeBetween(start, end)), lit(0)
        )

    return monthly_totals.withColumns(
        {
            "running_rows": sum_base_rows(Window.unboundedPreceding, 0),
            "trailing_year_rows": sum_base_rows(-11, 0),
            "year_before_rows": sum_base_rows(-12, -12),
        }
    )


def area_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works, owners and area over every combination of state, purpose and company size."""
    areas = read_table(spark, data_dir, "work_areas").select(
        "work_id", "load_ord", "purpose", "area"
    )
    base = with_company_key(base_rows(read_table(spark, data_dir, "works"), areas))
    owners = base.groupBy("uf", "purpose", "cnpj").agg(
        count("*").alias("rows"), F.sum(amount("area")).alias("area")
    )
    company_sizes = read_table(spark, data_dir, "companies").select("cnpj", "porte")
    totals = (
        owners.join(company_sizes, "cnpj", "left")
        .cube("uf", "purpose", "porte")
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("rows").alias("base_rows"),
            count_distinct("cnpj").alias("owners"),
            area_sum("area").alias("area_sum"),
        )
    )
    return totals.select(
        "level", "uf", "purpose", "porte", "base_rows", "owners", "area_sum"
    )


def partner_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate works and area per partner, across all companies that list the partner."""
    memberships = (
        read_table(spark, data_dir, "partners")
        .select(*PARTNER_KEY, "cnpj")
        .dropna(subset=PARTNER_KEY)
    )
    company_totals = owner_totals(
        read_table(spark, data_dir, "works"), read_table(spark, data_dir, "work_areas")
    )
    return (
        join_salted(
            memberships.distinct(), company_totals, ["cnpj"], keyed_like=memberships
        )
        .groupBy(*PARTNER_KEY)
        .agg(
            count("*").alias("companies"),
            count("rows").alias("building_companies"),
            coalesce(F.sum("rows"), lit(0)).alias("base_rows"),
            area_sum("area").alias("area_sum"),
        )
    )


def partners_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each work, summarize which of its owner's current partners had joined as of its registration date.

    To avoid a many-to-many join of works and partners, this builds one timeline per company, with at most one row per
    day, and joins works to it on company and registration date.
    """
    works = (
        _company_works(spark, data_dir)
        .filter(col("work_id").isNotNull())
        .select("work_id", "cnpj", "registered")
    )
    partners = read_table(spark, data_dir, "partners").filter(
        col("nome_socio").isNotNull()
    )
    entry_dates = partners.groupBy("cnpj", *PARTNER_KEY).agg(
        F.min("data_entrada_sociedade").alias("day")
    )
    events = entry_dates.select("cnpj", "day", "nome_socio").unionByName(
        works.select("cnpj", col("registered").alias("day")), allowMissingColumns=True
    )
    daily = events.groupBy("cnpj", "day").agg(
        count("nome_socio").alias("joined"), F.min("nome_socio").alias("name")
    )

    company_window = Window.partitionBy("cnpj").orderBy("day")
    running_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dated_count = when(col("day").isNotNull(), col("joined")).otherwise(0)
    timeline = daily.select(
        "cnpj",
        col("day").alias("registered"),
        F.sum(dated_count).over(running_window).alias("joined_before"),
        (
            F.sum(dated_count).over(full_window)
            - F.sum(dated_count).over(running_window)
        ).alias("joined_after"),
        F.sum(col("joined") - dated_count).over(full_window).alias("undated"),
        last(when(dated_count > 0, col("name")), ignorenulls=True)
        .over(running_window)
        .alias("newest_partner"),
        F.max(when(dated_count > 0, col("day")))
        .over(running_window)
        .alias("newest_joined"),
    )
    return join_salted(
        works.distinct(), timeline, ["cnpj", "registered"], keyed_like=works
    )


def _company_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-owned works registered since the cutoff, with ``cnpj`` and the ``registered`` date."""
    return with_registration_day(
        filter_valid_keys(filter_since(read_table(spark, data_dir, "works")))
    )
