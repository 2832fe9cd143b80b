"""Document fingerprinting with closed syncmers (Edgar, 2021), using only built-in Spark SQL functions.

A k-mer (here ``k`` bytes of UTF-8) is a closed syncmer if its lowest-hashing s-mer (substring of ``s`` bytes) is its
first or last. Selection is context-independent, so a passage yields the same anchors wherever it appears.
About ``2 / (k - s + 1)`` of all k-mers are anchors, and every passage of ``2k - s - 1`` bytes contains at least one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    col,
    collect_list,
    first,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.documents import valid_text_or_empty, unpack_row, pack_row

K = 32
S = 6

# Spark interprets higher-order array functions but compiles column expressions, so each text is split into rows of this
# many k-mers, one per column. A value over 100 makes Spark generate many small methods, which the JVM can optimise.
_KMERS_PER_ROW = 104


def with_anchors(
    docs: DataFrame,
    k: int = K,
    s: int = S,
    text_col: str = "text",
    name: str = "anchors",
    partitioned_by: str | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with the ``positions`` (0-based, in bytes) and 32-bit ``hashes`` of closed syncmers.

    Ties between s-mers go to the leftmost. A text with no syncmers (e.g. short, empty or null) gets a single anchor
    for the whole text. Duplicate rows and all other columns are preserved.

    Requires one shuffle, unless the input is already hash-partitioned by the ``partitioned_by`` column.
    """
    require_at_least(1, s=s)
    require_at_least(s + 2, k=k)
    partition_key = (
        named(partitioned_by)
        if partitioned_by
        else xxhash64(named(text_col), spark_partition_id())
    )
    df = docs.select(partition_key.alias("home"), pack_row(docs))
    df = df if partitioned_by else df.repartition("home")
    # There is no shuffle between generating these ids and using them, so a task retry cannot mix up rows.
    df = df.withColumns(
        {"serial": monotonically_increasing_id(), "text": col("row")[text_col]}
    )
    df = df.withColumn("data", valid_text_or_empty("text").cast("binary"))

    def build_block(offset: Column) -> Column:
        chunk = substring("data", offset + 1, _KMERS_PER_ROW + k - 1)
        header = when(offset == 0, struct("row", F.hash("data").alias("hash")))
        return struct(
            offset.alias("offset"), chunk.alias("chunk"), header.alias("head")
        )

    offsets = sequence(
        lit(0), greatest(length("data") - k, lit(0)), lit(_KMERS_PER_ROW)
    )
    blocks = _with_syncmer_starts(
        df.select("serial", "home", inline_outer(transform(offsets, build_block))), k, s
    )
    block_anchors = struct(
        "offset",
        transform("starts", lambda pos: col("offset") + pos).alias("positions"),
        transform("starts", lambda pos: F.hash(substring("chunk", pos + 1, k))).alias(
            "hashes"
        ),
    )
    per_doc = blocks.groupBy("serial", "home").agg(
        first("head", ignorenulls=True).alias("head"),
        sort_array(collect_list(block_anchors)).alias("found"),
    )
    flattened = per_doc.select(
        "home",
        "head.*",
        *(flatten(f"found.{c}").alias(c) for c in ("positions", "hashes")),
    )
    fallback_anchor = struct(
        array(lit(0)).alias("positions"), array("hash").alias("hashes")
    )
    anchors = when(size("hashes") > 0, struct("positions", "hashes")).otherwise(
        fallback_anchor
    )
    return unpack_row(
        flattened,
        **{name: anchors},
        **({partitioned_by: col("home")} if partitioned_by else {}),
    )


def fingerprint(anchors: Column) -> Column:
    """Return the anchor hashes, in order, as a string of space-separated decimal numbers."""
    return array_join(anchors["hashes"].cast("array<string>"), " ")


def anchor_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors: 1 for identical texts, 0 if they share no passage."""
    hashes = anchors["hashes"]
    other_hashes = other_anchors["hashes"]
    return size(array_intersect(hashes, other_hashes)) / size(
        array_union(hashes, other_hashes)
    )


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return the ``position`` of each shared anchor and ``other_position``, its first occurrence in the other text.

    Consecutive matches with the same offset between the two positions indicate a shared passage.
    """

    def find_match(position: Column, value: Column) -> Column:
        other_pos = get(
            other_anchors["positions"],
            (array_position(other_anchors["hashes"], value) - 1).cast("int"),
        )
        return struct(position.alias("position"), other_pos.alias("other_position"))

    matches = zip_with(anchors["positions"], anchors["hashes"], find_match)
    return F.filter(matches, lambda pair: pair["other_position"].isNotNull())


def _with_syncmer_starts(blocks: DataFrame, k: int, s: int) -> DataFrame:
    """Add ``starts``, the offsets of the closed syncmers in ``chunk``.

    Column ``h<i>`` is the hash of the s-mer at offset ``i``, and ``m<i>`` is the minimum hash in a short window
    starting there. A few such windows cover the interior of a k-mer.
    """
    span, window = k - s, math.isqrt(k - s - 2) + 1
    positions = range(_KMERS_PER_ROW + span)

    def build_least_expr(columns: list[str]) -> str:
        return f"least({', '.join(columns)})" if len(columns) > 1 else columns[0]

    def build_start_expr(i: int) -> str:
        inner_min = build_least_expr(
            [
                f"m{j}"
                for j in (*range(i + 1, i + span - window, window), i + span - window)
            ]
        )
        return f"if(least(h{i}, h{i + span} + 1) <= {inner_min} AND length(chunk) >= {i + k}, {i}, -1)"

    hashed = blocks.selectExpr(
        "*",
        *(f"xxhash64(substring(chunk, {i + 1}, {s})) >> 1 AS h{i}" for i in positions),
    )
    min_exprs = (
        f"{build_least_expr([f'h{i + j}' for j in range(window)])} AS m{i}"
        for i in positions[1:-window]
    )
    starts_expr = f"array_remove(array({', '.join(map(build_start_expr, range(_KMERS_PER_ROW)))}), -1) AS starts"
    return hashed.selectExpr("*", *min_exprs).selectExpr(*blocks.columns, starts_expr)
