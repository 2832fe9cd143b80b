"""Staging helpers for corpus-sized intermediate tables that limit disk usage to what the current step needs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from canteiro.operators.skew import join_salted
from canteiro.scratch import (
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
    write_and_read,
)
from canteiro.sources.filesystem import UniqueFolder

# Broadcast threshold for avoiding a shuffle of full texts, and the estimated broadcast size of a small numeric row.
BROADCAST_BYTES = 32 * 2**20
ROW_BYTES = 80

# A single value can be megabytes long, so the writer must check its buffer sizes from the first row. Texts and hashes
# do not benefit from dictionary encoding.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": 1,
    "parquet.block.size": 16 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of completed steps' shuffle files without waiting for Spark's periodic GC."""
    # Spark's listeners retain the last query, and therefore its shuffles, until another query runs.
    spark.range(0, 1, 1, 1).collect()
    spark._jvm.System.gc()


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that frees its scratch tables and shuffles on exit. Yields a function that persists one result."""
    save_result = partial(
        write_and_read,
        path=new_scratch_path(spark, label),
        options=_COMPACT_WRITE_OPTIONS,
    )
    with scratch_scope(spark):
        yield save_result
    release_shuffles(spark)


class RollingTable:
    """Iteration state checkpointed to shared storage. Only the latest version, ``rows``, is retained."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._parent = new_scratch_path(spark, label)
        self._folder: UniqueFolder | None = None
        self.rows: DataFrame | None = None

    def replace(self, rows: DataFrame, *sum_cols: str) -> dict[str, int]:
        """Write the next version and return the sum of each column in ``sum_cols``."""
        folder = UniqueFolder(self._spark, self._parent, "version")
        observation = Observation()
        if sum_cols:
            rows = rows.observe(
                observation, *(F.sum(name).alias(name) for name in sum_cols)
            )
        self.rows = write_and_read(rows, folder.location, _COMPACT_WRITE_OPTIONS)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        release_shuffles(self._spark)
        return {name: observation.get[name] or 0 for name in sum_cols}


def join_broadcast_if_small(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Equi-join to ``lookup``, materializing it first and broadcasting it if small to avoid shuffling wide ``rows``.

    ``extra_bytes`` is the size of a lookup row's strings and arrays. Falls back to a salted shuffle join if the
    lookup is too large or broadcast joins are disabled for the session.
    """
    lookup, metrics = materialize_with_metrics(
        lookup, "lookup", size=F.sum(lit(ROW_BYTES) + extra_bytes)
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and (metrics["size"] or 0) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, how)
