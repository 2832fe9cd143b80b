"""Deduplicate to one complete row per key, and join to the latest record."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from canteiro.functions.names import named, unique_names
from canteiro.operators.skew import join_salted


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` with nulls first.

    Uses an aggregation rather than a window function, so each task shuffles only one row per key, even when
    keys are skewed.
    """
    return _select_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_per_key(df, keys, order_by, min_by)


def left_join_latest(
    df: DataFrame, details: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Left join the latest ``details`` row for each key, including its null values. Null join keys never match.

    The ``order_by`` column is excluded from the result, and conflicting detail column names get a numeric suffix.
    """
    latest = last_per_key(details, keys, [order_by])
    detail_cols = [name for name in details.columns if name not in (*keys, order_by)]
    aliases = unique_names(df.columns + detail_cols)[len(df.columns) :]
    latest = latest.select(
        *map(named, keys),
        *(named(old).alias(new) for old, new in zip(detail_cols, aliases)),
    )
    return join_salted(df, latest, keys)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(named(name) for name in df.columns if name not in keys))
    deduped = df.groupBy(*map(named, keys)).agg(
        agg_func(values, struct(*map(named, order_by))).alias("_row")
    )
    return deduped.select(
        *(
            named(name) if name in keys else col("_row")[name].alias(name)
            for name in df.columns
        )
    )
