"""Upsample and downsample documents so that each source makes up its target share of a corpus.

This module uses only DataFrame operations. Only one row per source is shuffled, unless there are too many sources to
broadcast their sampling rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.documents import unpack_row, pack_row
from canteiro.llm.staging import join_broadcast_if_small
from canteiro.operators.ordering import number_rows
from canteiro.scratch import materialize_with_metrics


def source_sizes(
    docs: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Sum ``size`` per ``source`` into ``source_size``. Null sources form one group, and null sizes count as 0."""
    total_size = coalesce(F.sum(size), lit(0)).alias("source_size")
    return docs.groupBy(named(source_col).alias("source")).agg(total_size)


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by assigning ``weights`` round-robin to the sources in code point order, nulls last."""
    require_at_least(1, weights=len(weights))
    numbered = number_rows(
        sources.select("source", "source_size"), [asc_nulls_last("source")], "place"
    )
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        "source_size",
        get(lit([float(w) for w in weights]), weight_idx).alias("weight"),
    )


def plan_mix(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add a ``target`` size and a sampling ``rate`` to rows of ``source``, ``source_size`` and ``weight``.

    A budget of ``share`` times the total size is allocated by weight. Each target is capped at ``max_repeats`` times
    its source's size, and the excess is redistributed until no target exceeds its cap. Sources that are empty or have
    no positive weight get a target of 0.
    """
    require_at_least(0, share=share, max_repeats=max_repeats)
    sources, metrics = materialize_with_metrics(
        sources, "sources", size=F.sum("source_size")
    )
    budget = share * (metrics["size"] or 0)
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (budget - (capped_size or 0)) / uncapped_weight <= size_per_weight
        ):
            break
        size_per_weight = (budget - (capped_size or 0)) / uncapped_weight
    target = least(weight * size_per_weight, cap)
    rate = (
        when(cap == 0, 0.0)
        .when(is_capped, float(max_repeats))
        .otherwise(target / col("source_size"))
    )
    return sources.withColumns({"target": target, "rate": rate})


def sample_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times :func:`mix_sources` emits the row."""
    with_counts = _join_copy_counts(docs, plan, seed, id_col, source_col)
    return unpack_row(
        with_counts, **{name: col(name) for name in ("source_size", "target", "copies")}
    )


def mix_sources(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row unchanged ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of ``seed`` and the id, so it is deterministic across reruns and task retries. Rows with the
    same id, including null, get the same random value. Documents whose source is missing from ``plan`` are dropped.
    """
    with_counts = _join_copy_counts(docs, plan, seed, id_col, source_col)
    return unpack_row(
        with_counts.select("row", explode(array_repeat(lit(True), col("copies"))))
    )


def _join_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int, id_col: str, source_col: str
) -> DataFrame:
    uniform = shiftrightunsigned(xxhash64(lit(seed), named(id_col)), 11) / float(2**53)
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct(named(source_col).alias("source")).alias("key")
    rows = docs.select(pack_row(docs), join_key, uniform.alias("uniform"))
    rates = plan.select(struct("source").alias("key"), "source_size", "target", "rate")
    name_bytes = coalesce(octet_length(col("key.source").cast("string")), lit(0))
    rate = coalesce("rate", lit(0.0))
    copies = floor(rate) + (col("uniform") < rate - floor(rate)).cast("int")
    return join_broadcast_if_small(
        rows, rates, ["key"], extra_bytes=name_bytes
    ).withColumn("copies", copies.cast("int"))
