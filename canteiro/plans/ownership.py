"""Graph queries over companies linked by holdings and partners, and over works that continue other works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, struct, when

from canteiro.functions.dates import register_date
from canteiro.functions.identifiers import (
    company_root_key,
    is_company_key,
    is_masked_id,
)
from canteiro.functions.numbers import amount, area_sum
from canteiro.operators.graph import connected_components, follow_links, shortest_paths
from canteiro.operators.merge import union_all
from canteiro.operators.skew import join_salted, self_join_tiled
from canteiro.plans.base import owner_totals
from canteiro.scratch import materialize
from canteiro.sources.tables import read_table

# Composite key for a person. Neither the name nor the masked id is unique on its own.
PERSON_KEY = ["nome_socio", "cnpj_cpf_do_socio"]

# Approximate number of firms on each side of a self-join tile, regardless of how many firms a person has.
FIRMS_PER_TILE = 500


def holdings(partners: DataFrame) -> DataFrame:
    """Return ``cnpj`` and ``holder`` for each corporate partner."""
    corporate_partners = partners.filter(is_company_key("cnpj_cpf_do_socio"))
    return corporate_partners.select("cnpj", col("cnpj_cpf_do_socio").alias("holder"))


def individual_partners(partners: DataFrame) -> DataFrame:
    """Return ``firm`` and the ``PERSON_KEY`` columns for each partner who is an individual."""
    individuals = partners.filter(
        col("nome_socio").isNotNull() & is_masked_id("cnpj_cpf_do_socio")
    )
    return individuals.select(company_root_key("cnpj").alias("firm"), *PERSON_KEY)


def economic_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return ``cnpj``, ``group_id`` and ``group_size``, grouping companies by branches, holdings and shared partners.

    Groups are connected components. Nodes are firms (CNPJ roots), so branches need no edges. Each of a person's firms
    is linked only to the one with the lowest key, which avoids generating all pairs.
    """
    holders = holdings(partners)
    memberships = individual_partners(partners)
    min_firms = memberships.groupBy(*PERSON_KEY).agg(F.min("firm").alias("b"))
    person_edges = join_salted(memberships, min_firms, PERSON_KEY, "inner").select(
        col("firm").alias("a"), "b"
    )
    holding_edges = holders.select(
        company_root_key("cnpj").alias("a"), company_root_key("holder").alias("b")
    )
    components = connected_components(person_edges.unionByName(holding_edges))

    all_keys = union_all(
        [
            companies.select("cnpj"),
            partners.select("cnpj"),
            holders.select("holder").toDF("cnpj"),
        ]
    )
    all_keys = all_keys.withColumn("node", company_root_key("cnpj"))
    members = join_salted(
        all_keys.distinct(), components, ["node"], keyed_like=all_keys
    )
    members = materialize(
        members.select("cnpj", coalesce("component", "node").alias("component")),
        "group-members",
    )
    groups = members.groupBy("component").agg(
        F.min("cnpj").alias("group_id"), count("*").alias("group_size")
    )
    return join_salted(members, groups, ["component"], "inner").drop("component")


def work_roots(works: DataFrame) -> DataFrame:
    """Follow each work's links to its root, returning ``work_id``, ``root_id``, ``hops`` and ``ending``."""
    link = when(col("linked_work_id") != col("work_id"), col("linked_work_id"))
    raw_links = works.filter(col("work_id").isNotNull()).select(
        col("work_id").alias("node"), link.alias("link")
    )
    nodes = materialize(
        raw_links.groupBy("node").agg(F.min("link").alias("link")), "work-links"
    )
    edges = nodes.filter(col("link").isNotNull())
    targets = nodes.select(col("node").alias("link"), col("node").alias("next"))
    resolved = materialize(join_salted(edges, targets, ["link"]), "resolved-links")
    paths = follow_links(
        resolved.unionByName(
            nodes.filter(col("link").isNull()), allowMissingColumns=True
        )
    )

    dangling = (
        resolved.filter(col("next").isNull())
        .select("node", lit("dangling"))
        .toDF("end", "ending")
    )
    status = when(col("end").isNull(), "ring").otherwise(
        coalesce("ending", lit("root"))
    )
    return join_salted(paths, dangling, ["end"]).select(
        col("node").alias("work_id"),
        col("end").alias("root_id"),
        col("hops").cast("int"),
        status.alias("ending"),
    )


def firms_sharing_people(
    partners: DataFrame, firms_per_tile: int = FIRMS_PER_TILE
) -> DataFrame:
    """Return pairs of firms with individual partners in common, with the shared count and Jaccard similarity.

    The output is quadratic in the number of firms per person. No other pairs are generated, and the self-join is tiled
    to avoid skew. :func:`economic_groups` finds the same connections in linear space.
    """
    memberships = materialize(individual_partners(partners).distinct(), "seats")
    num_tiles = ceil(count("*") / firms_per_tile).alias("tiles")
    shared_people = (
        memberships.groupBy(*PERSON_KEY)
        .agg(count("*").alias("firms"), num_tiles)
        .filter(col("firms") > 1)
        .drop("firms")
    )
    firm_sizes = memberships.groupBy("firm").agg(count("*").alias("people"))
    shared = join_salted(
        join_salted(memberships, shared_people, PERSON_KEY, "inner"),
        firm_sizes,
        ["firm"],
        "inner",
        keyed_like=memberships,
    )
    shared = materialize(shared, "shared-seats")
    pairs = self_join_tiled(shared, PERSON_KEY, struct("firm", "people"), col("tiles"))
    union_size = F.max(col("a.people") + col("b.people")) - count("*")
    grouped_pairs = pairs.groupBy(
        col("a.firm").alias("firm_a"), col("b.firm").alias("firm_b")
    )
    return grouped_pairs.agg(
        count("*").alias("shared"), (count("*") / union_size).alias("overlap")
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economic group of each company."""
    return economic_groups(
        read_table(spark, data_dir, "companies"),
        read_table(spark, data_dir, "partners"),
    )


def ownership_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's direct and indirect corporate holders, flagging the ultimate parents."""
    edges = holdings(read_table(spark, data_dir, "partners")).toDF("source", "target")
    chains = shortest_paths(edges).toDF("cnpj", "holder", "depth")
    subsidiaries = chains.filter(col("depth") == 1).select(
        col("cnpj").alias("holder"), lit(False).alias("is_ultimate")
    )
    return join_salted(chains, subsidiaries.distinct(), ["holder"]).fillna(
        True, ["is_ultimate"]
    )


def companies_sharing_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of distinct firms that share at least one individual partner."""
    return firms_sharing_people(read_table(spark, data_dir, "partners"))


def linked_work_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each work to the original registration that it continues."""
    return work_roots(read_table(spark, data_dir, "works"))


def group_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate base table rows and area by economic group, to show concentration not visible at company level."""
    works = read_table(spark, data_dir, "works")
    areas = read_table(spark, data_dir, "work_areas")
    owners = materialize(owner_totals(works, areas), "owners")
    companies = (
        read_table(spark, data_dir, "companies")
        .select("cnpj")
        .union(owners.select("cnpj"))
    )
    groups = economic_groups(companies, read_table(spark, data_dir, "partners"))
    return (
        owners.join(groups, "cnpj")
        .groupBy("group_id", "group_size")
        .agg(
            count("*").alias("owners"),
            F.sum("rows").alias("base_rows"),
            area_sum("area").alias("area_sum"),
        )
    )


def site_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the construction stages of each site by its original registration.

    Works whose links lead into a cycle have no root and are grouped in a single row with a null ``root_id``.
    """
    works = read_table(spark, data_dir, "works")
    stages = works.groupBy("work_id").agg(
        F.min(register_date("registered_on")).alias("registered"),
        F.max(amount("total_area")).alias("declared"),
    )
    return (
        work_roots(works)
        .join(stages, "work_id")
        .groupBy("root_id")
        .agg(
            count("*").alias("stages"),
            F.max("hops").alias("longest_chain"),
            F.min("registered").alias("first_registered"),
            F.max("registered").alias("last_registered"),
            area_sum("declared").alias("declared_area"),
        )
    )
