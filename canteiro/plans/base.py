"""The base table: every work registered since the cutoff, joined to its most recently loaded area record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from canteiro.functions.numbers import amount
from canteiro.operators.latest import left_join_latest
from canteiro.operators.register import CUTOFF, filter_since, filter_valid_keys
from canteiro.operators.sizing import small_task_session
from canteiro.operators.skew import join_salted
from canteiro.scratch import scratch_scope
from canteiro.sources.csv_folders import read_csv_folders
from canteiro.sources.store import Snapshot, Store
from canteiro.sources.tables import create_scratch_store


def base_rows(
    works: DataFrame,
    areas: DataFrame,
    cutoff: date = CUTOFF,
    keys: Sequence[str] = ("work_id",),
) -> DataFrame:
    """Left-join works registered since ``cutoff`` to their latest area record. The join preserves the row count."""
    return left_join_latest(
        filter_since(works, cutoff).drop("load_ord"), areas, keys, "load_ord"
    )


def stored_base_rows(raw: Snapshot, cutoff: date = CUTOFF) -> DataFrame:
    """Run :func:`base_rows` on the stored ``works`` and ``work_areas``, with a bounded sort size per task."""
    raw = replace(
        raw,
        spark=small_task_session(raw.spark, raw.read("works"), raw.read("work_areas")),
    )
    return base_rows(raw.read("works"), raw.read("work_areas"), cutoff)


def base_amounts(
    works: DataFrame, areas: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the base rows with only the latest area ``amount``, for reports that need no other area columns.

    Fixed-width values allow hash aggregation instead of sort aggregation, and reduce the shuffle size.
    """
    amounts = areas.select("work_id", "load_ord", amount("area").alias("amount"))
    latest_amounts = amounts.groupBy("work_id").agg(
        max_by("amount", "load_ord").alias("amount")
    )
    return join_salted(filter_since(works, cutoff), latest_amounts, ["work_id"])


def owner_totals(
    works: DataFrame, areas: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the number of base ``rows`` and the total ``area`` for each owning company's ``cnpj``."""
    base = base_amounts(filter_valid_keys(works), areas, cutoff)
    return base.groupBy("cnpj").agg(
        count("*").alias("rows"), F.sum("amount").alias("area")
    )


def base_from_csv_folders(
    store: Store, works_folder: str, areas_folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish two CSV dump folders together as the raw ``works`` and ``work_areas``, then write the base table."""
    folders = {"works": works_folder, "work_areas": areas_folder}
    with scratch_scope(store.spark):
        raw = store.publish(read_csv_folders(small_task_session(store.spark), folders))
    return store.replace_table("base", stored_base_rows(raw, cutoff))


def build_base(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Build and write the base table."""
    store = create_scratch_store(spark, data_dir, "works", "work_areas")
    return store.replace_table("base", stored_base_rows(store.snapshot(), cutoff))
