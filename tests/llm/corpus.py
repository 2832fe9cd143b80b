"""Synthetic documents covering the edge cases every operator must handle."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "key",
    "count",
    "rate",
    "copies",
    "kept",
    "lines",
    "rank",
    "lane",
    "place",
    "node",
    "a.b",
]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "One",
    "Plain words, twice.",
    "Plain words, twice.",
    "Plain \t words,\ntwice.",
    "  Ação À À\N{NO-BREAK SPACE}b \N{GRINNING FACE} 中文 <|endoftext|> <s> it's\x00 \N{LOWER ONE EIGHTH BLOCK}x  ",
    "1234 !!",
    generate_text(0, 30_000),
    "x" * 20_000,
]

# The edge-case texts, plus a duplicate row, an ID with two texts, null IDs, and the min and max int64 IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "One"),
    (4, "Another text under a used id"),
    (None, "Plain words, twice."),
    (None, None),
    (-(2**63), "the very first"),
    (2**63 - 1, "the very last"),
]


def make_documents_df(spark, rows, partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    docs = spark.createDataFrame(table).repartition(partitions, "doc_id")
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def nulls_last(value) -> tuple:
    return value is None, value
