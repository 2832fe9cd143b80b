"""Entity resolution for companies and people whose ids are missing, masked or invalid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    length,
    lit,
    md5,
    overlay,
    replace,
    sequence,
    substring_index,
    transform,
    when,
    xxhash64,
)

from canteiro.functions.identifiers import (
    company_key,
    company_root_key,
    is_company_key,
    is_masked_id,
)
from canteiro.functions.text import clean_name
from canteiro.operators.graph import connected_components
from canteiro.operators.register import filter_status
from canteiro.operators.similarity import similar_names
from canteiro.operators.skew import join_salted
from canteiro.schemas import OK
from canteiro.scratch import materialize
from canteiro.sources.tables import read_table

COMPANY_NAME_SIMILARITY = 0.8


def suggest_owners(
    works: DataFrame, companies: DataFrame, threshold: float = COMPANY_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match owners without a company key to companies, returning ``owner_name``, ``cnpj`` and ``similarity``."""
    works_without_key = works.filter(
        company_key("owner_id").isNull() & col("owner_name").isNotNull()
    )
    owners = materialize(
        works_without_key.select("owner_name")
        .distinct()
        .withColumn("name", clean_name("owner_name")),
        "owners",
    )
    company_names = materialize(
        filter_status(companies, OK).select(
            "cnpj", clean_name("razao_social").alias("name")
        ),
        "known",
    )
    pairs = materialize(similar_names(owners, company_names, threshold), "name-pairs")
    owner_pairs = join_salted(
        owners.withColumnRenamed("name", "left_name"), pairs, ["left_name"], "inner"
    )
    matches = join_salted(
        company_names.withColumnRenamed("name", "right_name"),
        owner_pairs,
        ["right_name"],
        "inner",
    )
    return matches.select("owner_name", "cnpj", "similarity")


def identify_partners(partners: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per company and listed partner, with a ``partner_id`` shared by all rows for the same entity.

    ``basis`` is the match rule that assigned the id. From strongest to weakest:

    ``company_key``
        The partner is a company, so its company key is used as the id.
    ``masked_id``
        Same masked id, and names linked transitively by single typos. Different masked ids are never merged, which
        separates people with the same name; different given names separate relatives and others who share digits.
    ``same_firm``, ``respelt_in_firm``, ``same_state``, ``only_namesake``
        The id is missing, but the name matches exactly one identified person. The rules are, respectively: an exact
        match in the firm, a match with one typo in the firm, an exact match in the company's state, and one anywhere.
    ``unresolved``
        No match, or an ambiguous one. The name and its spelling variants share an id within their own firm only.
    """
    partner_rows = partners.select("cnpj", "nome_socio", "cnpj_cpf_do_socio")
    partner_rows = partner_rows.dropna(
        how="all", subset=["nome_socio", "cnpj_cpf_do_socio"]
    )
    with_state = join_salted(
        partner_rows.distinct(),
        companies.select("cnpj", "uf"),
        ["cnpj"],
        keyed_like=partner_rows,
    )
    tax_id = col("cnpj_cpf_do_socio")
    basis = (
        when(is_company_key(tax_id), "company_key")
        .when(is_masked_id(tax_id), "masked_id")
        .otherwise("unresolved")
    )
    name = coalesce(clean_name("nome_socio"), lit(""))
    mentions = materialize(
        with_state.withColumns(
            {"name": name, "firm": company_root_key("cnpj"), "basis": basis}
        ),
        "mentions",
    )

    corporate_partners = mentions.filter(col("basis") == "company_key").withColumn(
        "partner_id", tax_id
    )
    identified_people = _merge_spellings(
        mentions.filter(col("basis") == "masked_id"), ["cnpj_cpf_do_socio"]
    )
    imputed = _impute_partner_ids_by_name(
        mentions.filter(col("basis") == "unresolved"), identified_people
    )
    return (
        corporate_partners.unionByName(identified_people)
        .unionByName(imputed)
        .select(*partner_rows.columns, "partner_id", "basis")
    )


def match_owners_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest companies by name for the works whose owner id is missing or invalid."""
    return suggest_owners(
        read_table(spark, data_dir, "works"), read_table(spark, data_dir, "companies")
    )


def resolve_partner_identities(
    spark: SparkSession, data_dir: str, table: str = "partners"
) -> DataFrame:
    """Resolve partner identities, handling masked ids, missing ids, spelling variants and people who share a name."""
    return identify_partners(
        read_table(spark, data_dir, table), read_table(spark, data_dir, "companies")
    )


def _person_id(*parts: Column | str) -> Column:
    return concat(lit("person-"), md5(concat_ws("|", *parts)))


def _deletion_hashes(name: Column) -> Column:
    """Hash a name with its spaces removed, along with each of its single-character deletion variants.

    Two names share a hash if they differ by one deletion, insertion, substitution or adjacent transposition. A
    one-letter given name is never deleted, nor is a given name's final A or O, which distinguishes MARIA from MARIO.
    """
    letters = replace(name, lit(" "))
    given_name = substring_index(name, " ", 1)
    protected_position = when(
        given_name.rlike(r"\A.\z|[AO]\z"), length(given_name)
    ).otherwise(0)
    positions = array_remove(sequence(lit(1), length(letters) + 1), protected_position)
    return array_distinct(
        transform(
            positions, lambda pos: xxhash64(overlay(letters, lit(""), pos, lit(1)))
        )
    )


def _with_deletion_hashes(mentions: DataFrame, *columns: str) -> DataFrame:
    names = mentions.filter(col("name") != "").select("name", *columns).distinct()
    return materialize(
        names.withColumn("slip", explode(_deletion_hashes(col("name")))), "slips"
    )


def _merge_spellings(mentions: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Assign the same ``partner_id`` to spelling variants of a name among mentions with equal ``blocking_keys``.

    Each variant is linked only to the minimum node of each deletion hash, so the work is linear in the variant count.
    """
    nodes = mentions.withColumns(
        {
            "node": _person_id(*blocking_keys, "name"),
            "circle": concat_ws("|", *blocking_keys),
        }
    )
    hashes = _with_deletion_hashes(nodes, "circle", "node").drop("name")
    buckets = hashes.groupBy("circle", "slip").agg(
        F.min("node").alias("a"), count("*").alias("spellings")
    )
    edges = join_salted(
        hashes, buckets.filter(col("spellings") > 1), ["circle", "slip"], "inner"
    )
    components = connected_components(edges.select("a", col("node").alias("b")))
    canonical_ids = components.groupBy("component").agg(
        F.min("node").alias("merged_id")
    )
    id_mapping = join_salted(components, canonical_ids, ["component"], "inner").drop(
        "component"
    )
    people = join_salted(nodes, id_mapping, ["node"])
    return materialize(
        people.select(
            *mentions.columns, coalesce("merged_id", "node").alias("partner_id")
        ),
        "people",
    )


def _impute_partner_ids_by_name(
    mentions: DataFrame, identified_people: DataFrame
) -> DataFrame:
    """Impute ``partner_id`` for mentions without an id, using the most specific rule that matches exactly one person."""
    unambiguous_id = when(
        F.min("partner_id") == F.max("partner_id"), F.min("partner_id")
    )
    min_max_ids = explode(array(F.min("partner_id"), F.max("partner_id"))).alias(
        "partner_id"
    )
    reference_hashes = (
        _with_deletion_hashes(identified_people, "firm", "partner_id")
        .groupBy("firm", "slip")
        .agg(min_max_ids)
    )
    fuzzy_matches = join_salted(
        _with_deletion_hashes(mentions, "firm"),
        reference_hashes,
        ["firm", "slip"],
        "inner",
    )
    match_rules = {
        "same_firm": (identified_people, ["name", "firm"]),
        "respelt_in_firm": (fuzzy_matches, ["name", "firm"]),
        "same_state": (identified_people, ["name", "uf"]),
        "only_namesake": (identified_people, ["name"]),
    }
    candidates = _merge_spellings(mentions, ["firm"])
    for basis, (reference, join_keys) in match_rules.items():
        id_lookup = (
            reference.filter(col("name") != "")
            .groupBy(*join_keys)
            .agg(unambiguous_id.alias(basis))
        )
        candidates = join_salted(candidates, id_lookup, join_keys, keyed_like=mentions)
    resolved_cols = {
        "partner_id": coalesce(*match_rules, "partner_id"),
        "basis": coalesce(
            *(when(col(basis).isNotNull(), basis) for basis in match_rules), "basis"
        ),
    }
    return candidates.withColumns(resolved_cols).drop(*match_rules)
