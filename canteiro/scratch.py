"""Scratch space on the cluster's shared storage.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. Unlike cached data, they survive
executor loss, never repeat a side effect, and give the planner accurate size statistics for the next step.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from canteiro.sources.filesystem import UniqueFolder, escape_glob

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode.

    In local mode it defaults to a temporary directory that is removed when the process exits.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="canteiro-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, fully qualified scratch path without creating it."""
    return UniqueFolder(spark, _scope.get() or get_scratch_root(spark), label).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context so that long runs do not accumulate them."""
    folder = UniqueFolder(spark, _scope.get() or get_scratch_root(spark), "scope")
    token = _scope.set(folder.location)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def write_and_read(
    rows: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist, and return a DataFrame that reads it back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, Any] | None = None
) -> DataFrame:
    """Compute ``rows`` once and truncate its lineage by writing it to scratch space."""
    return write_and_read(rows, new_scratch_path(rows.sparkSession, label), options)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also evaluate the aggregates in ``metrics`` during the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed, label), dict(observation.get)
