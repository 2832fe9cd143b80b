"""Test sketches against exact counts and evaluate models on held-out rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, format_string, lit, translate, when

from canteiro.plans import models, sketches
from canteiro.sources.tables import read_table
from canteiro.sql_text import expand_sql
from tests.support import assert_rows, collect_rows, run_sql


def select(data_dir, statement):
    return run_sql(data_dir, expand_sql(statement))[1]


def test_distinct_owners(spark, data_dir):
    groups = defaultdict(list)
    for uf, year, key in select(
        data_dir,
        "SELECT uf, year(registered), cnpj FROM {{kept_works}} WHERE cnpj NOT NULL",
    ):
        for group in (
            ("state_year", uf, year),
            ("state", uf, None),
            ("all", None, None),
        ):
            groups[group].append(key)
    estimates_df = sketches.approx_distinct_owners_by_state_year(spark, data_dir)
    assert_rows(
        estimates_df.drop("owners"),
        [(*group, len(keys)) for group, keys in groups.items()],
    )
    for row in collect_rows(estimates_df):
        assert row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.03)


def test_area_quantiles(spark, data_dir):
    statement = "SELECT purpose, category, list(amount) FROM {{measured_areas}} WHERE amount NOT NULL GROUP BY ALL"
    groups = {row[:2]: row[2] for row in select(data_dir, statement)}
    estimates_df = sketches.approx_area_quantiles(spark, data_dir)
    exact_stats = [
        (*group, len(amounts), min(amounts), max(amounts))
        for group, amounts in groups.items()
    ]
    assert_rows(estimates_df.drop(*sketches.QUANTILES), exact_stats)
    for row in estimates_df.collect():
        amounts = groups[row.purpose, row.category]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in amounts
            assert sum(amount <= row[name] for amount in amounts) >= (
                quantile - 0.002
            ) * len(amounts)
            assert sum(amount < row[name] for amount in amounts) <= (
                quantile + 0.002
            ) * len(amounts)


def test_hot_keys(spark, data_dir):
    hot_keys = collect_rows(sketches.approx_hot_keys(spark, data_dir))
    sources = {
        "owner": "cnpj FROM {{dated_works}}",
        "municipality": "municipality FROM works",
        "work": "work_id FROM work_areas",
    }
    for dimension, source in sources.items():
        exact_counts = Counter(
            value
            for value, in select(data_dir, f"SELECT {source}")
            if value is not None
        )
        estimates = {
            value: (count, total)
            for name, value, count, total in hot_keys
            if name == dimension
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= estimates.keys()
        for value, (count, total) in estimates.items():
            assert total == exact_counts.total()
            assert (
                exact_counts[value] >= 0.008 * total
                and abs(count - exact_counts[value]) <= 0.001 * total
            )


@pytest.mark.parametrize(
    "model, tables",
    [
        (models.company_size_model, ("companies", "partners")),
        (models.work_purpose_model, ("works", "work_areas")),
    ],
)
def test_classifiers_outperform_majority_class_baseline(
    spark, sample_dir, model, tables
):
    scored = model(*(read_table(spark, sample_dir, name) for name in tables))
    rows = collect_rows(scored.rows)
    train_counts = Counter(label for _, split, label, _ in rows if split == "train")
    test_pairs = [
        (label, predicted) for _, split, label, predicted in rows if split == "test"
    ]
    accuracy = np.mean([label == predicted for label, predicted in test_pairs])
    assert (
        accuracy
        >= np.mean(
            [
                label == max(train_counts, key=train_counts.get)
                for label, _ in test_pairs
            ]
        )
        + 0.2
    )
    assert scored.quality["accuracy"] == pytest.approx(accuracy)
    assert {row[3] for row in rows} <= train_counts.keys()


def test_classifier_supports_high_cardinality_labels(spark):
    label = translate(
        (floor(col("id") / 10) % 150).cast("string"), "0123456789", "ABCDEFGHIJ"
    )
    df = spark.range(6_000).select(
        col("id").cast("string").alias("work_id"), col("id").alias("load_ord"), label
    )
    areas_df = df.toDF("work_id", "load_ord", "purpose")
    work_name = format_string("%s X%s", "purpose", "purpose")
    works_df = areas_df.withColumns(
        {"work_name": work_name, "total_area": lit("10"), "owner_role": lit("builder")}
    )
    assert models.work_purpose_model(works_df, areas_df).quality["accuracy"] == 1


@pytest.mark.parametrize(
    "model, tables, label, in_test",
    [
        (
            models.company_size_model,
            ("companies", "partners"),
            "porte",
            "cnpj RLIKE '^.{7}[01]'",
        ),
        (
            models.work_purpose_model,
            ("works", "work_areas"),
            "purpose",
            "work_id RLIKE '[01]$'",
        ),
    ],
)
def test_classifiers_ignore_test_labels(
    spark, sample_dir, model, tables, label, in_test
):
    inputs = [read_table(spark, sample_dir, name) for name in tables]
    masked_label = when(expr(in_test), "leaked").otherwise(col(label))
    relabelled = [
        df.withColumn(label, masked_label) if label in df.columns else df
        for df in inputs
    ]
    assert_rows(
        model(*relabelled).rows.drop("split", label),
        collect_rows(model(*inputs).rows.drop("split", label)),
    )


def test_risk_model_meets_auc_and_calibration_targets_without_label_leakage(
    spark, sample_dir
):
    works_df = read_table(spark, sample_dir, "works")
    companies_df = read_table(spark, sample_dir, "companies")
    scored = models.halt_risk_model(works_df, companies_df)
    halted, risks = map(
        np.array,
        zip(
            *collect_rows(scored.rows.filter("split = 'test'").select("halted", "risk"))
        ),
    )
    auc = np.mean((np.sign(np.subtract.outer(risks[halted], risks[~halted])) + 1) / 2)
    assert auc >= 0.68 and scored.quality["auc"] == pytest.approx(auc, abs=0.01)
    assert risks.mean() == pytest.approx(halted.mean(), abs=0.03)

    masked_label = when(col("work_id").rlike("[01]$"), "PARALISADA").otherwise(
        col("situation")
    )
    rescored = models.halt_risk_model(
        works_df.withColumn("situation", masked_label), companies_df
    )
    before, after = (
        dict(collect_rows(result.rows.select("work_id", "risk")))
        for result in (scored, rescored)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_models_score_all_edge_case_rows(spark, awkward_dir, as_if_large):
    works = select(
        awkward_dir,
        "SELECT work_id, bool_or(situation = 'SUSPENSA') FROM works WHERE work_id NOT NULL GROUP BY 1",
    )
    purposes = dict(
        select(
            awkward_dir,
            "SELECT work_id, last(purpose ORDER BY load_ord) FROM work_areas GROUP BY 1",
        )
    )
    companies = select(
        awkward_dir, "SELECT cnpj, porte FROM companies WHERE status_consulta = 'ok'"
    )

    def make_expected_row(key, label, digit):
        return (
            key,
            (
                "unlabelled"
                if label is None
                else "test" if digit in ("0", "1") else "train"
            ),
            label,
        )

    expected = {
        models.predict_halted_works: [
            make_expected_row(key, label, key[-1:]) for key, label in works
        ],
        models.predict_work_purpose: [
            make_expected_row(key, purposes.get(key), key[-1:]) for key, _ in works
        ],
        models.predict_company_size: [
            make_expected_row(key, label, key[7:8]) for key, label in companies
        ],
    }
    for query, rows in expected.items():
        result_df = query(spark, awkward_dir)
        assert_rows(
            result_df.dropna(subset=result_df.columns[3]).select(result_df.columns[:3]),
            rows,
        )


@pytest.mark.parametrize("only_label", ["DEMAIS", None])
def test_single_class_or_unlabelled_input_gives_constant_prediction(
    spark, awkward_dir, only_label
):
    companies_df = read_table(spark, awkward_dir, "companies").withColumn(
        "porte", lit(only_label).cast("string")
    )
    scored = models.company_size_model(
        companies_df, read_table(spark, awkward_dir, "partners")
    )
    assert_rows(scored.rows.select("predicted_porte").distinct(), [(only_label,)])


def test_owner_segments_have_exact_features_and_compact_clusters(spark, data_dir):
    scored = models.owner_segments(read_table(spark, data_dir, "works"))
    features_sql = r"""
        SELECT cnpj, count(*), count(DISTINCT uf),
            coalesce(avg(CASE WHEN regexp_full_match(total_area, '\d{1,12}(\.\d\d?)?') THEN total_area::DOUBLE END), 0)
        FROM {{dated_works}} WHERE cnpj NOT NULL GROUP BY cnpj"""
    assert_rows(
        scored.rows.drop("segment"),
        [
            (key, *map(math.log1p, features))
            for key, *features in select(data_dir, features_sql)
        ],
    )

    matrix = np.array(collect_rows(scored.rows.drop("cnpj")))
    points = matrix[:, :3]
    segments = matrix[:, 3].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        np.mean(
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
        )
        >= 0.97
    )
    assert [segment["owners"] for segment in scored.quality["segments"]] == np.bincount(
        segments
    ).tolist()
