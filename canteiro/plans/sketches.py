"""Approximate aggregations using fixed-size, mergeable sketches. Only the sketches are shuffled, not the raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    year,
)

from canteiro.functions.dates import register_date
from canteiro.functions.identifiers import company_key
from canteiro.functions.numbers import AREA_TYPE, amount
from canteiro.operators.merge import union_all
from canteiro.operators.register import filter_since, filter_valid_keys
from canteiro.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters per heavy-hitter candidate. This keeps the count error below 4% of the threshold.
_COUNTERS_PER_CANDIDATE = 100

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_owners_by_state_year(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Estimate distinct corporate owners by state and year, with rollup totals, to size a lookup run."""
    works = filter_valid_keys(filter_since(read_table(spark, data_dir, "works")))
    state_year_sketches = works.groupBy(
        "uf", year(register_date("registered_on")).alias("year")
    ).agg(
        count("*").alias("rows"), hll_sketch_agg("cnpj", _HLL_PRECISION).alias("sketch")
    )
    level = (
        when(grouping("uf") == 1, "all")
        .when(grouping("year") == 1, "state")
        .otherwise("state_year")
    )
    totals = state_year_sketches.rollup("uf", "year").agg(
        level.alias("level"),
        F.sum("rows").alias("work_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("owners"),
    )
    return totals.select("level", "uf", "year", "work_rows", "owners")


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of area for each purpose and category."""
    scaled_area = (amount("area") * 100).cast("long").alias("hundredths")
    areas = read_table(spark, data_dir, "work_areas").select(
        "purpose", "category", scaled_area
    )
    summary = areas.groupBy("purpose", "category").agg(
        count("hundredths").alias("area_rows"),
        F.min("hundredths").alias("min_area"),
        percentile_approx(
            "hundredths", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("hundredths").alias("max_area"),
    )
    stats = {
        "min_area": col("min_area"),
        **{name: col("quantiles")[index] for index, name in enumerate(QUANTILES)},
        "max_area": col("max_area"),
    }
    stats_m2 = [
        (stat.cast("decimal(18,0)") / 100).cast(AREA_TYPE).alias(name)
        for name, stat in stats.items()
    ]
    return summary.filter(col("area_rows") > 0).select(
        "purpose", "category", "area_rows", *stats_m2
    )


def approx_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Estimate counts for values in at least ``min_share`` of non-null rows. May include values just below it."""
    threshold = 0.9 * min_share
    num_candidates = math.ceil(1 / threshold)
    num_counters = num_candidates * _COUNTERS_PER_CANDIDATE
    top_k = call_function(
        "approx_top_k", col("value"), lit(num_candidates), lit(num_counters)
    )
    summary = (
        df.select(value.alias("value"))
        .dropna()
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
    )
    estimates = summary.select(
        inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )
    return estimates.filter(col("estimated_rows") >= threshold * col("total_rows"))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot owner, municipality and work keys in the raw register, with estimated row counts."""
    works = read_table(spark, data_dir, "works")
    areas = read_table(spark, data_dir, "work_areas")
    dimensions = {
        "owner": (works, company_key("owner_id")),
        "municipality": (works, col("municipality")),
        "work": (areas, col("work_id")),
    }
    return union_all(
        [
            approx_frequent_values(df, value, min_share).select(
                lit(name).alias("dimension"), "*"
            )
            for name, (df, value) in dimensions.items()
        ]
    )
