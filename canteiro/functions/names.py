"""Helpers for column names that come from data, such as CSV headers."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col


def named(name: str) -> Column:
    """Reference a column by its literal ``name``, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_names(names: Iterable[str | None]) -> list[str]:
    """Return unique column names: missing names become ``column<index>``; duplicates get ``_1``, ``_2`` and so on.

    Names are compared case-insensitively, as in Spark.
    """
    seen: dict[str, str] = {}
    for index, name in enumerate(names):
        base_name = candidate = name or f"column{index}"
        suffix = 0
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def deduplicate_header_names(headers: Column | str) -> Column:
    """Apply :func:`unique_names` to each array of header names."""

    @arrow_udf("array<string>")
    def deduplicate(header_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(unique_names, header_lists.to_pylist()), pa.list_(pa.string())
        )

    return deduplicate(headers)
