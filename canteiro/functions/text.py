"""ASCII normalization for table names and name matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)
from pyspark.sql.types import StringType


def ascii_fold(text: Column | str) -> Column:
    """Apply Unicode NFKD normalization, which Spark has no built-in for, and drop non-ASCII characters."""

    @arrow_udf(StringType())
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFKD")

    return regexp_replace(decompose(text), r"[^\x00-\x7F]+", "")


def table_slug(member_name: Column | str, digit_prefix: str = "obras_") -> Column:
    """Convert an archive member's file stem to a lowercase table name, or null if the result is empty."""
    stem = regexp_replace(member_name, r"(?s)\A.*[/\\]|(?<=[^/\\])\.[^./\\]*\z", "")
    slug = lower(btrim(regexp_replace(ascii_fold(stem), r"\W+", "_"), lit("_")))
    return nullif(regexp_replace(slug, r"\A(?=\d)", digit_prefix), lit(""))


def clean_name(name: Column | str) -> Column:
    """Normalize ``name`` to uppercase ASCII words and numbers separated by single spaces."""
    return upper(trim(regexp_replace(ascii_fold(name), "[^A-Za-z0-9]+", " ")))


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of ``text``."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
