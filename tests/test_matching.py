"""Test fuzzy name matching against a brute-force reference, and the partner identity resolution rules."""

import random
import re
import unicodedata
from collections import defaultdict

import pytest

from canteiro.operators.similarity import similar_names
from canteiro.plans.matching import (
    identify_partners,
    match_owners_by_name,
    resolve_partner_identities,
)
from tests.support import assert_rows, collect_rows, read_table_rows


def trigrams(name):
    ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", name or "")))
    normalized = " ".join(re.findall("[A-Z0-9]+", ascii_name.upper()))
    return frozenset(normalized[i : i + 3] for i in range(len(normalized) - 2))


def find_similar_pairs(left: dict, right: dict, threshold: float):
    left, right = (
        {key: trigrams(name) for key, name in side.items() if trigrams(name)}
        for side in (left, right)
    )
    scored_pairs = (
        (a, b, len(left[a] & right[b]) / len(left[a] | right[b]))
        for a in left
        for b in right
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


@pytest.mark.parametrize(
    "letters, threshold, pairs_per_member, must_split",
    [
        ("AAAB1", 0.8, 16, False),
        ("AAAB1", 0.8, 0, False),
        ("AAAB1", 0.5, 2, False),
        ("AAAB1", 1.0, 0, True),
        ("ABCDE1", 0.8, 0, True),
        ("ABCDE1", 0.6, 0, True),
    ],
)
def test_bucket_splitting_preserves_all_matches(
    spark, letters, threshold, pairs_per_member, must_split
):
    rng = random.Random(2)
    left, right = (
        {"".join(rng.choices(letters, k=rng.randrange(1, 25))) for _ in range(250)}
        for _ in range(2)
    )
    right |= {name.replace(rng.choice(letters), "", 1) for name in sorted(left)}
    input_dfs = (
        spark.createDataFrame([(name,) for name in side], ["name"])
        for side in (left, right)
    )
    matches_df = similar_names(*input_dfs, threshold, pairs_per_member=pairs_per_member)
    assert_rows(
        matches_df,
        find_similar_pairs(
            {name: name for name in left}, {name: name for name in right}, threshold
        ),
    )
    levels = {
        path.split("/")[-2]
        for path in matches_df.inputFiles()
        if "name-buckets" in path
    }
    assert len(levels) > must_split


def test_long_near_duplicates_match_without_bucket_splitting(spark):
    common_prefix = "".join(random.Random(4).choices("ABCDEFGHIJKLMNOP", k=500))
    names_df = spark.createDataFrame(
        [(f"{common_prefix} {number}",) for number in range(80)], ["name"]
    )
    matches_df = similar_names(names_df, names_df, 0.8)
    assert matches_df.count() == 80 * 80
    assert (
        len(
            {
                path.split("/")[-2]
                for path in matches_df.inputFiles()
                if "name-buckets" in path
            }
        )
        == 1
    )


def test_matches_owners_without_cnpj_by_name(spark, data_dir):
    works = read_table_rows(data_dir, "works")
    companies = read_table_rows(data_dir, "companies")
    owners_without_cnpj = {
        row["owner_name"]
        for row in works
        if len(re.findall("[0-9]", row["owner_id"] or "")) != 14
    }
    company_names = {
        row["cnpj"]: row["razao_social"]
        for row in companies
        if row["status_consulta"] == "ok"
    }
    assert_rows(
        match_owners_by_name(spark, data_dir),
        find_similar_pairs(
            {name: name for name in owners_without_cnpj}, company_names, 0.8
        ),
    )


def test_partner_identity_resolution_rules(spark):
    # Synthetic partners: firm, name, tax ID, expected identity and expected match basis.
    cases = [
        (1, "MARIA DAS DORES LIMA", "***111111**", "maria", "masked_id"),
        (2, "Maria das Dôres Lima", "***111111**", "maria", "masked_id"),
        (3, "MARIA DAS DORS LIMA", "***111111**", "maria", "masked_id"),
        (4, "MARIA DAS DORS LIMA", None, "maria", "only_namesake"),
        (1, "PEDRO ALVES", "***111111**", "pedro", "masked_id"),
        (1, "JOSE SILVA", "***222222**", "first jose", "masked_id"),
        (4, "JOSE SILVA", "***333333**", "second jose", "masked_id"),
        (1, "José Silva", None, "first jose", "same_firm"),
        (5, "JOSE SILVA", None, "second jose", "same_state"),
        (6, "JOSE SILVA", None, "some jose", "unresolved"),
        (7, "JOSE SILVA", None, "another jose", "unresolved"),
        (1, "MARIA DAS DROES LIMA", None, "maria", "respelt_in_firm"),
        (2, "MARIA DAS DORS LIMA", "", "maria", "respelt_in_firm"),
        (3, "Mariadas Dores-Lima", "***111111**", "maria", "masked_id"),
        (3, "MARIO DAS DORES LIMA", "***111111**", "mario", "masked_id"),
        (1, "JOSE CARLOS DOS SANTOS", "***444444**", "jose carlos", "masked_id"),
        (2, "JOSSE CARLOS DOS SANTOS", "***444444**", "jose carlos", "masked_id"),
        (1, "LUIZ CARLOS DOS SANTOS", "***444444**", "luiz carlos", "masked_id"),
        (7, "JOSE SILVAA", "", "another jose", "unresolved"),
        (1, "HOLDING SA", "9" * 14, "holding", "company_key"),
        (2, None, "9" * 14, "holding", "company_key"),
    ]
    expected = {
        (str(firm) * 14, name, tax_id): labels for firm, name, tax_id, *labels in cases
    }
    partners_df = spark.createDataFrame(
        [*expected, *expected, ("1" * 14, None, None)],
        ["cnpj", "nome_socio", "cnpj_cpf_do_socio"],
    )
    companies_df = spark.createDataFrame(
        [("1" * 14, "SP"), ("4" * 14, "RJ"), ("5" * 14, "RJ")], ["cnpj", "uf"]
    )
    actual = collect_rows(identify_partners(partners_df, companies_df))
    assert sorted(expected[row[:3]][1] + row[4] for row in actual) == sorted(
        basis * 2 for _, basis in expected.values()
    )
    identities = {(expected[row[:3]][0], row[3]) for row in actual}
    assert (
        len(identities)
        == len(dict(identities))
        == len({partner_id for _, partner_id in identities})
    )


def test_each_partner_resolves_to_one_identity_without_id_conflicts(spark, data_dir):
    actual = collect_rows(resolve_partner_identities(spark, data_dir))
    distinct_partners = {
        (row["cnpj"], row["nome_socio"], row["cnpj_cpf_do_socio"])
        for row in read_table_rows(data_dir, "partners")
    }
    assert len(actual) == len(
        {row for row in distinct_partners if row[1:] != (None, None)}
    )
    tax_ids = defaultdict(set)
    identities = defaultdict(set)
    for _, name, tax_id, partner_id, _ in actual:
        if "*" in (tax_id or ""):
            tax_ids[partner_id].add(tax_id)
            identities[trigrams(name), tax_id].add(partner_id)
    assert {len(values) for values in [*tax_ids.values(), *identities.values()]} == {1}
