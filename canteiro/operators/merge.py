"""Strategies for merging incoming rows into a target table.

Each returns a :class:`Delta`, whose size scales with the incoming rows rather than the table. Publish it to a store,
or use :func:`apply_delta` to get the merged rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from canteiro.functions.names import named
from canteiro.operators.latest import first_per_key, last_per_key
from canteiro.operators.skew import join_salted


@dataclass(frozen=True, eq=False)
class Delta:
    """Rows to insert into a table. If ``key`` is set, existing rows with matching keys are deleted first.

    The keys to delete come from ``drops``, which defaults to ``rows``.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    drops: DataFrame | None = None

    def dropped_keys(self) -> DataFrame:
        return (self.rows if self.drops is None else self.drops).select(*self.key)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def replay_deltas(deltas: Sequence[Delta]) -> DataFrame:
    """Apply ``deltas`` in order and return the resulting rows, using at most one join.

    The join is an anti join of two plain scans, so adaptive query execution (AQE) handles any skew.
    """
    keyed_deltas = [
        (step, delta) for step, delta in enumerate(deltas) if step and delta.key
    ]
    if not keyed_deltas:
        return union_all([delta.rows for delta in deltas])
    last_step = keyed_deltas[-1][0]
    key = keyed_deltas[-1][1].key
    deletes = union_all(
        [
            delta.dropped_keys().withColumn("_step", lit(step))
            for step, delta in keyed_deltas
        ]
    )
    deletes = deletes.toDF(*(f"_dropped{i}" for i in range(len(key))), "_dropped_at")
    prior_rows = union_all(
        [
            d.rows.withColumn("_step", lit(step))
            for step, d in enumerate(deltas[:last_step])
        ]
    )
    keys_match = [
        named(name) == col(delete_col) for name, delete_col in zip(key, deletes.columns)
    ]
    retained = prior_rows.join(
        deletes, [*keys_match, col("_step") < col("_dropped_at")], "left_anti"
    ).drop("_step")
    return union_all([retained, *(delta.rows for delta in deltas[last_step:])])


def apply_delta(target: DataFrame, delta: Delta) -> DataFrame:
    """Return ``target`` with ``delta`` applied."""
    return replay_deltas([Delta(target), delta])


def insert_ignore(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> Delta:
    """Insert the first incoming row for each key missing from ``target``. Existing rows are never updated."""
    deduplicated = first_per_key(incoming, key, order_by).drop(*order_by)
    return Delta(deduplicated.join(target.select(*key), list(key), "left_anti"))


def upsert_replace(
    incoming: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> Delta:
    """Upsert the last incoming row for each key, overwriting every column, even with nulls."""
    return Delta(last_per_key(incoming, key, order_by).drop(*order_by), key)


def upsert_latest(
    target: DataFrame, incoming: DataFrame, key: Sequence[str], version: Sequence[str]
) -> Delta:
    """Keep the row with the highest ``version`` for each key, so stale and replayed rows are ignored."""
    stored_versions = target.select(*key, struct(*version).alias("_stored"))
    latest = last_per_key(incoming, key, version).join(
        stored_versions, list(key), "left"
    )
    is_newer = col("_stored").isNull() | (struct(*version) > col("_stored"))
    return Delta(latest.filter(is_newer).select(*incoming.columns), key)


def append_children(incoming: DataFrame, batch_col: str) -> Delta:
    """Append child rows, deduplicated within each batch but not against existing rows."""
    return Delta(incoming.distinct().drop(batch_col))


def replace_children(
    incoming: DataFrame, refreshed: DataFrame, key: Sequence[str], batch_col: str
) -> Delta:
    """Apply all batches at once. Each deletes the child rows of its ``refreshed`` keys and appends its own.

    Refreshing a parent deletes its children, including those from earlier batches, even if there are no replacements.
    """
    last_refresh = refreshed.groupBy(*key).agg(F.max(batch_col).alias("_refreshed_in"))
    is_current = col("_refreshed_in").isNull() | (
        col(batch_col) >= col("_refreshed_in")
    )
    retained = (
        join_salted(incoming, last_refresh, key)
        .filter(is_current)
        .drop("_refreshed_in")
    )
    return Delta(
        append_children(retained, batch_col).rows,
        key,
        refreshed.select(*key).distinct(),
    )
