"""Read the input tables for the built-in queries from a folder with one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canteiro.schemas import TABLES
from canteiro.scratch import new_scratch_path
from canteiro.sources.store import ExistingParquet, Store


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, skipping schema inference if it has a predefined schema."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(table_path(data_dir, name))


def create_scratch_store(spark: SparkSession, data_dir: str, *names: str) -> Store:
    """Create a store in scratch space and register the named tables without copying or modifying them."""
    store = Store(spark, new_scratch_path(spark, "store"))
    if names:
        store.publish(
            {
                name: ExistingParquet(table_path(data_dir, name), TABLES[name])
                for name in names
            }
        )
    return store
