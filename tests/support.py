"""Helpers for comparing results and building inputs."""

from __future__ import annotations

import io
import warnings
import zipfile
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


@cache
def run_side_by_side(spark, data_dir: str, *queries) -> dict[object, Future]:
    """Return a completed future per query. Small queries mostly wait, so running them concurrently saves minutes."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def to_arrow_table(df) -> pa.Table:
    return df if isinstance(df, pa.Table) else df.toArrow()


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow_table(df).columns)))


def assert_rows(df, expected) -> None:
    """Assert that rows match in any order, including duplicates, comparing doubles to 12 significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value + 0.0:.12g}"
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize_value, row)) for row in rows)
        for rows in (collect_rows(df), expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def run_sql(data_dir: str, statement: str) -> tuple[pa.Schema, list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = pa.table(connection.sql(statement))
        return result.schema, collect_rows(result)


def normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    """Return column names and types, ignoring integer width and decimal precision, which vary across SQL engines."""

    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
            return f"exact with {getattr(data_type, 'scale', 0)} places"
        return str(data_type)

    return [(field.name, normalize_type(field.type)) for field in schema]


def assert_matches_sql(df, data_dir: str, statement: str) -> None:
    schema, expected = run_sql(data_dir, statement)
    table = to_arrow_table(df)
    assert normalize_schema(table.schema) == normalize_schema(
        schema
    ), f"got {table.schema}, expected {schema}"
    assert_rows(table, expected)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def evaluate(spark, column_fn, values, data_type="string") -> list:
    """Apply ``column_fn`` to a column of ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [
        result
        for _, result in sorted(
            collect_rows(df.select("place", column_fn(df["value"])))
        )
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def zip_bytes(
    *members: tuple[str, bytes | str], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        warnings.simplefilter("ignore")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def corrupt_archive(archive: bytes, field: str) -> bytes:
    """Flip one bit of the first member's ``flags``, ``checksum`` or ``size`` in the ZIP central directory."""
    offset = (
        archive.index(b"PK\x01\x02") + {"flags": 8, "checksum": 16, "size": 26}[field]
    )
    return archive[:offset] + bytes([archive[offset] ^ 1]) + archive[offset + 1 :]
