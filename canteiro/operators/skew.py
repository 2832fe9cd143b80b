"""Joins and helpers for skewed data, where one key (possibly null) accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from canteiro.arguments import require_one_of
from canteiro.functions.names import named
from canteiro.operators.sizing import shuffle_partitions, will_broadcast

# Spark's limit on the number of items tracked by a frequent-items sketch.
_MAX_SKETCH_SIZE = 1_000_000


def hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill more than half an average shuffle partition.

    The number of such keys is less than twice the partition count. A frequent-items sketch sized to find them all is
    built in one pass over the key columns, without shuffling the rows.
    """
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    sketch_args = (
        lit(min(size, _MAX_SKETCH_SIZE)) for size in (max_hot_keys, 50 * max_hot_keys)
    )
    top_k = call_function("approx_top_k", xxhash64(*map(named, keys)), *sketch_args)
    candidates, total_rows = df.agg(top_k, F.count("*")).first()
    return [
        key_hash
        for key_hash, count in candidates
        if count > max(1, total_rows / max_hot_keys)
    ]


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``df`` with ``lookup``, salting each hot key of ``df`` across all shuffle partitions.

    Adaptive query execution (AQE) does not split a skewed partition when the other side comes directly from an
    aggregation, which is the usual case here. Hot keys are therefore salted, and only their ``lookup`` rows are
    replicated. Salting is skipped if Spark will broadcast ``lookup``.

    ``keyed_like`` is a cheaper DataFrame with the same key distribution, used instead of ``df`` to detect hot keys.
    The result has the columns of ``df`` in their original order, followed by the other columns of ``lookup``.
    """
    require_one_of(("inner", "left", "left_semi", "left_anti"), how=how)
    keys = list(keys)
    lookup_cols = (
        [name for name in lookup.columns if name not in keys]
        if how in ("inner", "left")
        else []
    )
    output_cols = [named(name) for name in df.columns + lookup_cols]
    key_source = df if keyed_like is None else keyed_like
    hot_hashes = [] if will_broadcast(lookup) else hot_key_hashes(key_source, keys)
    if hot_hashes:
        typed_keys = [named(key).cast(df.schema[key].dataType) for key in keys]
        num_salts = when(
            xxhash64(*typed_keys).isin(hot_hashes), shuffle_partitions(df.sparkSession)
        ).otherwise(1)
        df = df.withColumn("_salt", pmod(_salt_hash(df, keys), num_salts))
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        keys.append("_salt")
    return df.join(lookup, keys, how).select(*output_cols)


def drop_nearby_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, without a shuffle or state. Duplicates across batches remain.

    Streaming ``dropDuplicates`` has no map-side step, so without this all duplicates of a row would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def join_tiled(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: str,
    right_id: str,
    num_tiles: Column,
) -> DataFrame:
    """Perform a many-to-many join, splitting each key's output into ``num_tiles`` x ``num_tiles`` independent tiles.

    ``num_tiles`` must resolve on both sides, to the same value for a given key. Each pair of rows falls in exactly
    one tile, so tasks process tiles rather than whole keys. The explicit partition count prevents AQE from
    coalescing tiles, which have small inputs but large outputs.
    """
    tile_ids = explode(sequence(lit(0).cast("long"), num_tiles - 1))
    left = left.withColumn("_row", pmod(xxhash64(left_id), num_tiles)).withColumn(
        "_column", tile_ids
    )
    right = right.withColumn("_column", pmod(xxhash64(right_id), num_tiles)).withColumn(
        "_row", tile_ids
    )
    join_keys = [*keys, "_row", "_column"]
    right = right.drop(*(name for name in left.columns if name not in join_keys))
    repartitioned = left.repartition(shuffle_partitions(left.sparkSession), *join_keys)
    return repartitioned.hint("merge").join(right, join_keys).drop("_row", "_column")


def self_join_tiled(
    df: DataFrame, keys: Sequence[str], member: Column, num_tiles: Column
) -> DataFrame:
    """Return all pairs of ``member`` values that share a key, as columns ``a`` and ``b`` with ``a < b``.

    Works like a self-join with :func:`join_tiled`, but generates only the tiles on and above the diagonal.
    """
    tile = pmod(xxhash64(member), num_tiles)
    a = col("a")
    b = col("b")
    col_ids = explode(sequence(tile, num_tiles - 1))
    row_ids = explode(sequence(lit(0).cast("long"), tile))
    left = df.select(
        *keys, member.alias("a"), tile.alias("_row"), col_ids.alias("_column")
    )
    right = df.select(
        *keys, member.alias("b"), row_ids.alias("_row"), tile.alias("_column")
    )
    join_keys = [*keys, "_row", "_column"]
    pairs = (
        left.repartition(shuffle_partitions(df.sparkSession), *join_keys)
        .hint("merge")
        .join(right, join_keys)
    )
    upper_triangle = pairs.filter((col("_row") < col("_column")) | (a < b))
    return upper_triangle.select(least(a, b).alias("a"), greatest(a, b).alias("b"))


def _salt_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash each row's source partition ID and its first non-key string or numeric column.

    The partition ID distributes even identical rows. Unlike a random number or a row number, neither input depends
    on row order, so a recomputed task assigns every row the same salt.
    """
    cols = [
        f.name
        for f in df.schema
        if f.name not in keys and isinstance(f.dataType, (StringType, NumericType))
    ]
    return F.hash(spark_partition_id(), *map(named, cols[:1]))
