"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

from canteiro.functions.names import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def valid_text_or_empty(text_col: str) -> Column:
    """Return the text with invalid UTF-8 bytes replaced by U+FFFD, or an empty string if null."""
    return coalesce(make_valid_utf8(named(text_col)), lit(""))


def raw_text_or_empty(text_col: str) -> Column:
    """Return the text, or an empty string if null. Avoids the cost of UTF-8 validation for byte-level steps."""
    return coalesce(named(text_col), lit(""))


def word_count(text_col: str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(valid_text_or_empty(text_col), lit(WORD_PATTERN)).cast("long")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null document key that sorts by id, nulls last.

    Rows with the same id but different text get different keys.
    """
    doc_id = named(id_col)
    text_hash = xxhash64(named(text_col))
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("variant")
    )


def pack_row(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return struct(*map(named, rows.columns)).alias("row")


def unpack_row(rows: DataFrame, /, **new_cols: Column) -> DataFrame:
    """Expand the ``row`` struct. Each of ``new_cols`` replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in new_cols.items()}
        ).values()
    )


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (crc32(named(id_col).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
