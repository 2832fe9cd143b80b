"""Spark MLlib models for imputing missing values, scoring halt risk and segmenting owners.

Each supervised model is fitted on the ``train`` split, scores all rows, and logs its metrics on the ``test`` split. The
split is deterministic, based on one digit of the key. Text is hashed into fixed-size feature vectors, which needs no
vocabulary and keeps the models small regardless of cardinality.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    lit,
    log1p,
    max_by,
    regexp_extract_all,
    rint,
    struct,
    substring,
    try_divide,
    upper,
    when,
)

from canteiro.functions.identifiers import strip_non_digits
from canteiro.functions.numbers import amount
from canteiro.operators.register import filter_status, filter_valid_keys, partner_counts
from canteiro.operators.skew import join_salted
from canteiro.schemas import OK
from canteiro.scratch import materialize, materialize_with_metrics, new_scratch_path
from canteiro.sources.tables import read_table

log = logging.getLogger(__name__)

# Values of the ``situation`` column that mark a work as halted.
HALTED_STATUSES = ("PARALISADA", "SUSPENSA")


@dataclass(frozen=True, eq=False)
class ModelResult:
    """A model's per-row predictions and evaluation metrics."""

    rows: DataFrame
    quality: Mapping[str, Any]


def company_size_model(companies: DataFrame, partners: DataFrame) -> ModelResult:
    """Predict the size class of each enriched company from its capital, legal form, age and partner count."""
    capital = col("capital_social")
    log_capital = when((capital > 0) & (capital < float("inf")), F.log(capital))
    age_years = datediff(col("data_consulta").cast("date"), "data_abertura") / 365.25
    features = {
        **_numeric_features("log_capital", log_capital),
        **_numeric_features("decades", when(age_years.between(0, 200), age_years / 10)),
        **_numeric_features("log_partners", log1p("partner_rows")),
        "legal_form": col("natureza_juridica"),
        "establishment": col("tipo_estabelecimento"),
    }
    enriched = filter_status(companies, OK).join(
        partner_counts(partners), "cnpj", "left"
    )
    # Split on the last digit of the eight-digit CNPJ root so that all branches of a firm land in the same split.
    split = _split(col("porte"), substring("cnpj", 8, 1))
    examples = materialize(
        enriched.withColumns(features).select("cnpj", split, "porte", *features),
        "examples",
    )
    return _classify(
        examples,
        "cnpj",
        "porte",
        lambda train_df: _fit_logistic(train_df, list(features)),
    )


def work_purpose_model(works: DataFrame, areas: DataFrame) -> ModelResult:
    """Predict each work's purpose from its name tokens, size and owner role, using single-pass naive Bayes."""
    purposes = areas.groupBy("work_id").agg(
        max_by("purpose", "load_ord").alias("purpose")
    )
    unique_works = _deduplicate_works(
        works, ["work_name", "total_area", "owner_role"]
    ).join(purposes, "work_id", "left")
    name_tokens = regexp_extract_all(
        upper(coalesce("work_name", lit(""))), lit(r"\p{L}+"), 0
    )
    size_bucket = floor(2 * log1p(amount("total_area")))
    extra_tokens = array(
        concat_ws("=", lit("size"), size_bucket),
        concat_ws("=", lit("role"), "owner_role"),
    )
    split = _split(col("purpose"), substring("work_id", -1, 1))
    examples = unique_works.select(
        "work_id",
        split,
        "purpose",
        array_union(name_tokens, extra_tokens).alias("terms"),
    )
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=2**15),
        NaiveBayes(),
    ]
    return _classify(
        materialize(examples, "examples"),
        "work_id",
        "purpose",
        Pipeline(stages=stages).fit,
    )


def halt_risk_model(works: DataFrame, companies: DataFrame) -> ModelResult:
    """Estimate each work's probability of being halted from its size and its owner's role and registration status."""
    is_halted = bool_or(col("situation").isin(*HALTED_STATUSES)).alias("halted")
    keyed_works = works.withColumn("cnpj", strip_non_digits("owner_id"))
    unique_works = _deduplicate_works(
        keyed_works, ["total_area", "owner_role", "cnpj"], is_halted
    )
    owners = companies.select("cnpj", "situacao_cadastral", "porte", "status_consulta")
    # Areas above one square kilometre are data entry errors. Treat them as missing so they do not distort the fit.
    log_area = when(amount("total_area") <= 1e6, log1p(amount("total_area")))
    area_features = _numeric_features("log_area", log_area)
    feature_cols = [
        *area_features,
        "owner_role",
        "situacao_cadastral",
        "porte",
        "status_consulta",
    ]
    split = _split(col("halted"), substring("work_id", -1, 1))
    examples = join_salted(
        unique_works, owners, ["cnpj"], keyed_like=keyed_works
    ).withColumns(area_features)
    examples = materialize(
        examples.select("work_id", split, "halted", *feature_cols), "examples"
    )
    examples = examples.withColumn("label", col("halted").cast("double"))

    train_df = examples.filter(col("split") == "train")
    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        scored = examples.withColumn(
            "risk", lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = _fit_logistic(train_df, feature_cols)
        scored = model.transform(examples).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    return _evaluate_risk_predictions(
        scored.select("work_id", "split", "halted", "risk")
    )


def owner_segments(works: DataFrame, num_segments: int = 5) -> ModelResult:
    """Cluster corporate owners with k-means on work count, distinct state count and mean work area."""
    feature_cols = ["log_works", "log_states", "log_area"]
    area = amount("total_area")
    owners = (
        filter_valid_keys(works)
        .groupBy("cnpj")
        .agg(
            log1p(count("*")).alias("log_works"),
            log1p(count_distinct("uf")).alias("log_states"),
            coalesce(
                log1p(try_divide(F.sum(area).cast("double"), count(area))), lit(0.0)
            ).alias("log_area"),
        )
    )
    owners = materialize(owners, "owners")
    if owners.isEmpty():
        return ModelResult(owners.withColumn("segment", lit(0)), {"segments": []})
    features_df = owners.withColumn("features", array_to_vector(array(*feature_cols)))
    model = KMeans(
        k=num_segments, seed=1, maxIter=30, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    summaries = [
        {
            "segment": segment_id,
            "owners": size,
            **dict(zip(feature_cols, centroid.tolist())),
        }
        for segment_id, (centroid, size) in enumerate(
            zip(model.clusterCenters(), model.summary.clusterSizes)
        )
    ]
    for summary in summaries:
        log.info("owner segment: %s", summary)
    return ModelResult(
        model.transform(features_df).drop("features"), {"segments": summaries}
    )


def predict_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored and predicted size class of each enriched company."""
    return company_size_model(
        read_table(spark, data_dir, "companies"),
        read_table(spark, data_dir, "partners"),
    ).rows


def predict_work_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded and predicted purpose of each work."""
    return work_purpose_model(
        read_table(spark, data_dir, "works"), read_table(spark, data_dir, "work_areas")
    ).rows


def predict_halted_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's predicted probability of being halted."""
    return halt_risk_model(
        read_table(spark, data_dir, "works"), read_table(spark, data_dir, "companies")
    ).rows


def segment_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each corporate owner to one of five segments and return it with its features."""
    return owner_segments(read_table(spark, data_dir, "works")).rows


def _split(label: Column, digit: Column) -> Column:
    return (
        when(label.isNull(), "unlabelled")
        .when(digit.isin("0", "1"), "test")
        .otherwise("train")
        .alias("split")
    )


def _numeric_features(name: str, value: Column) -> dict[str, Column]:
    """Build a zero-filled feature and a missing-value indicator. Rounding to one decimal reduces cardinality."""
    return {
        name: coalesce(rint(value * 10) / 10, lit(0.0)),
        f"no_{name}": value.isNull().cast("double"),
    }


def _fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression on hashed ``feature_cols``, iterating only over distinct rows weighted by count."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=2**10
    )
    weighted_df = hasher.transform(
        materialize(train_df.groupBy("label", *feature_cols).count(), "training-cells")
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(weighted_df)
    # Save and reload the model to drop its reference to the SparkSession, which cannot be serialized for tasks.
    path = new_scratch_path(train_df.sparkSession, "model")
    model.save(path)
    return PipelineModel([hasher, LogisticRegressionModel.load(path)])


def _deduplicate_works(
    works: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep one row per work, taking the maximum by ``columns`` so that the label cannot leak into the selection."""
    works_with_id = works.filter(col("work_id").isNotNull())
    deduplicated = works_with_id.groupBy("work_id").agg(
        F.max(struct(*columns)).alias("_row"), *aggregates
    )
    return deduplicated.select("*", "_row.*").drop("_row")


def _classify(
    examples: DataFrame, key: str, label: str, fit: Callable[[DataFrame], PipelineModel]
) -> ModelResult:
    """Fit a classifier for the string column ``label`` on the train split, then score all rows."""
    train_df = examples.filter(col("split") == "train")
    label_indexer = StringIndexer(inputCol=label, outputCol="label").fit(train_df)
    classes = label_indexer.labelsArray[0]
    prediction_col = f"predicted_{label}"
    majority_class = lit(classes[0] if classes else None).cast("string")
    if len(classes) > 1:
        label_decoder = IndexToString(
            inputCol="prediction", outputCol=prediction_col, labels=classes
        )
        scored = label_decoder.transform(
            fit(label_indexer.transform(train_df)).transform(examples)
        )
    else:
        scored = examples.withColumn(prediction_col, majority_class)

    def compute_test_accuracy(prediction: Column) -> Column:
        return avg(
            when(
                col("split") == "test", col(label).eqNullSafe(prediction).cast("double")
            )
        )

    predictions, metrics = materialize_with_metrics(
        scored.select(key, "split", label, prediction_col),
        "predictions",
        test_rows=count_if(col("split") == "test"),
        accuracy=compute_test_accuracy(col(prediction_col)),
        majority_accuracy=compute_test_accuracy(majority_class),
    )
    log.info("prediction of %s: %s", label, metrics)
    return ModelResult(predictions, metrics)


def _evaluate_risk_predictions(risk_scores: DataFrame) -> ModelResult:
    """Materialize the risk scores and evaluate their AUC and calibration on the test split."""
    is_test = col("split") == "test"
    predictions, metrics = materialize_with_metrics(
        risk_scores,
        "risks",
        test_rows=count_if(is_test),
        halted_share=avg(when(is_test, col("halted").cast("double"))),
        mean_risk=avg(when(is_test, col("risk"))),
    )
    test_df = predictions.filter(is_test).withColumn(
        "label", col("halted").cast("double")
    )
    has_both_classes = metrics["halted_share"] not in (None, 0.0, 1.0)
    metrics["auc"] = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(test_df)
        if has_both_classes
        else None
    )
    log.info("halt risk: %s", metrics)
    return ModelResult(predictions, metrics)
