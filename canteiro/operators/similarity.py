"""Exact similarity join on names, without comparing all pairs.

Each name's trigrams are sorted by ascending frequency. Two matching names can differ in only a bounded number of
trigrams, so their first shared trigram is near the start of both lists (prefix and positional filtering; Xiao et al.,
"Efficient similarity joins for near duplicate detection", WWW 2008). Names are bucketed by each such prefix trigram.
The same holds for later shared trigrams, so an oversized bucket is split repeatedly by its members' next trigram, as
long as that halves the cost. Buckets that remain oversized, such as those of near-duplicates, use a tiled join. There
are no false negatives.
"""

from __future__ import annotations

import string
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    least,
    lit,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from canteiro.functions.text import trigrams
from canteiro.operators.merge import union_all
from canteiro.operators.skew import join_salted, join_tiled
from canteiro.scratch import materialize, materialize_with_metrics

# Rebucketing a name costs about this many pair comparisons. A bucket with more pairs per member is oversized.
PAIRS_PER_MEMBER = 16
_NAMES_PER_TILE = 500
# Prevents floating-point error from making a bound too strict by one.
_FLOAT_TOLERANCE = 1e-9

_CLEAN_NAME_PATTERN = r"\A[ 0-9A-Z]{3,}\z"
_ALPHABET = np.frombuffer(
    f" {string.digits}{string.ascii_uppercase}".encode(), np.uint8
)
_NUM_TRIGRAMS = len(_ALPHABET) ** 3


def similar_names(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    pairs_per_member: int = PAIRS_PER_MEMBER,
) -> DataFrame:
    """Return all ``left_name``, ``right_name`` pairs whose trigram Jaccard ``similarity`` is at least ``threshold``.

    Both inputs need a ``name`` column normalized by ``clean_name``. Names in any other format, or shorter than three
    characters, never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    sides = [
        left.select("name", lit(True).alias("is_left")),
        right.select("name", lit(False).alias("is_left")),
    ]
    names_df = materialize(
        union_all(sides).filter(col("name").rlike(_CLEAN_NAME_PATTERN)).distinct(),
        "names",
    )
    members = _with_ranked_trigrams(names_df).withColumns(
        {"bucket": lit(0).cast("long"), "position": lit(0)}
    )

    matches = []
    for depth in count(1):
        members = materialize(_split_buckets(members, depth, threshold), "name-buckets")
        buckets, num_splits = _plan_buckets(members, depth, threshold, pairs_per_member)
        members = join_salted(members, buckets, ["bucket"], "inner")
        # Match short names that already meet their minimum overlap now, as they may have no trigram left to split on.
        meets_min_overlap = _min_overlap(threshold) <= depth
        matches.append(
            _match_within_buckets(
                members.filter(~col("split") | meets_min_overlap), depth, threshold
            )
        )
        if not num_splits:
            break
        members = members.filter("split")

    return union_all(matches).distinct().toDF("left_name", "right_name", "similarity")


def _with_ranked_trigrams(names_df: DataFrame) -> DataFrame:
    """Add ``grams``, the sorted frequency ranks of each name's distinct trigrams, rarest first."""
    # There are only 50,653 possible trigrams, which bounds both the collected counts and the ranks sent to tasks.
    gram_counts = (
        names_df.select(explode(trigrams("name")).alias("gram"))
        .groupBy("gram")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(_NUM_TRIGRAMS, np.int64)
    frequencies[_trigram_codes(gram_counts["gram"].to_pylist())[1]] = gram_counts[
        "count"
    ].to_numpy()
    ranks = np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)

    def rank_trigrams(names: pa.Array) -> pa.Array:
        row_ids, codes = _trigram_codes(names.to_pylist())
        row_ids, grams = np.divmod(
            np.unique(row_ids * _NUM_TRIGRAMS + ranks[codes]), _NUM_TRIGRAMS
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_ids, np.arange(len(names) + 1)), grams.astype(np.int32)
        )

    return names_df.withColumn("grams", arrow_udf(rank_trigrams, "array<int>")("name"))


def _trigram_codes(names: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the name index and the integer encoding of every trigram in ``names``."""
    char_codes = np.searchsorted(
        _ALPHABET, np.frombuffer("".join(names).encode(), np.uint8)
    )
    row_ids = np.repeat(
        np.arange(len(names)), np.array([len(name) for name in names], np.int64)
    )
    codes = (char_codes[:-2] * len(_ALPHABET) + char_codes[1:-1]) * len(
        _ALPHABET
    ) + char_codes[2:]
    within_one_name = row_ids[:-2] == row_ids[2:]
    return row_ids[2:][within_one_name], codes[within_one_name]


def _min_overlap(threshold: float) -> Column:
    """Return the minimum number of trigrams a name must share with another to reach ``threshold``."""
    return ceil(size("grams") * threshold - _FLOAT_TOLERANCE).cast("int")


def _split_buckets(members: DataFrame, depth: int, threshold: float) -> DataFrame:
    """Assign each member to a child bucket per trigram that could be the ``depth``-th it shares with a match."""
    max_position = least(size("grams") - _min_overlap(threshold) + depth, size("grams"))
    positions = when(
        col("position") < max_position, sequence(col("position") + 1, max_position)
    )
    parent = col("bucket").alias("parent")
    exploded = members.select(
        "name", "is_left", "grams", parent, explode(positions).alias("position")
    )
    return exploded.withColumn(
        "bucket", xxhash64("parent", element_at("grams", col("position")))
    )


def _plan_buckets(
    members: DataFrame, depth: int, threshold: float, pairs_per_member: int
) -> tuple[DataFrame, int]:
    """Return the ``split`` flag and ``tiles`` count of each bucket with candidate pairs, and the number to split."""

    def estimate_costs(df: DataFrame, *keys: str) -> DataFrame:
        num_pairs = count_if("is_left").cast("double") * count_if(~col("is_left"))
        return df.groupBy(*keys).agg(
            num_pairs.alias("pairs"),
            (F.count("*") * pairs_per_member).alias("handling"),
        )

    def save_plan(buckets: DataFrame, should_split: Column) -> tuple[DataFrame, int]:
        num_tiles = ceil(sqrt("pairs") / _NAMES_PER_TILE).alias("tiles")
        plan = buckets.select("bucket", "pairs", num_tiles, should_split.alias("split"))
        plan, metrics = materialize_with_metrics(
            plan, "bucket-plan", splits=count_if("split")
        )
        return plan, metrics["splits"]

    plan, num_large = save_plan(
        estimate_costs(members, "bucket").filter("pairs > 0"),
        col("pairs") > col("handling"),
    )
    if not num_large:
        return plan, 0
    children = _split_buckets(
        join_salted(members, plan.filter("split"), ["bucket"], "left_semi"),
        depth + 1,
        threshold,
    )
    split_cost = F.sum(col("pairs") + col("handling")).alias("work")
    costs = (
        estimate_costs(children, "parent", "bucket")
        .groupBy(col("parent").alias("bucket"))
        .agg(split_cost)
    )
    return save_plan(
        plan.join(costs, "bucket", "left"),
        coalesce(2 * col("work") < col("pairs"), lit(False)),
    )


def _match_within_buckets(
    members: DataFrame, depth: int, threshold: float
) -> DataFrame:
    """Return the matching pairs in each bucket, skipping those with too few trigrams left to reach ``threshold``."""

    def select_side(side: str, df: DataFrame) -> DataFrame:
        remaining = (size("grams") - col("position")).alias(f"{side}_rest")
        return df.select(
            "bucket",
            "tiles",
            col("name").alias(side),
            col("grams").alias(f"{side}_grams"),
            remaining,
        )

    left = select_side("left", members.filter("is_left"))
    right = select_side("right", members.filter(~col("is_left")))
    pairs = join_tiled(left, right, ["bucket"], "left", "right", col("tiles"))
    total = size("left_grams") + size("right_grams")
    can_match = (
        depth + least("left_rest", "right_rest")
        >= total * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE
    )
    overlap = when(can_match, size(array_intersect("left_grams", "right_grams")))
    matches = pairs.filter(
        overlap >= total * (threshold / (1 + threshold)) - _FLOAT_TOLERANCE
    )
    return matches.select(
        "left", "right", (overlap / (total - overlap)).alias("similarity")
    )
