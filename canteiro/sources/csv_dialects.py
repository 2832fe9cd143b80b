"""Load CSV files whose dialect is unknown: delimiter, quote, escape style, preamble lines and header.

Inference uses every line of a file. The fields of each well-formed line are counted under each candidate dialect, and
the dialect under which the most lines share a field count is selected. The file is then parsed with that dialect, and
:mod:`canteiro.sources.csv_layout` detects its preamble and header.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from canteiro.functions.csv_text import (
    DELIMITERS,
    Quoting,
    count_fields,
    is_well_formed,
    split_records,
)
from canteiro.functions.encodings import decode_text
from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize
from canteiro.sources.csv_blocks import BLOCK_SCHEMA, read_file_blocks
from canteiro.sources.csv_files import (
    join_file_blocks,
    infer_file_encoding,
    stage_blocks,
)
from canteiro.sources.csv_layout import infer_layouts, width_score
from canteiro.sources.task_io import Record, expand_rows, read_file

# Candidate quoting styles, in tie-break order. The middle one treats quotes as ordinary characters.
QUOTING_STYLES = (
    Quoting('"'),
    Quoting('"', backslash=True),
    Quoting(""),
    Quoting("'"),
    Quoting("'", backslash=True),
)
_UNQUOTED = QUOTING_STYLES.index(Quoting(""))

# Sentinel widths: the line is malformed under the quoting style, or it opens or closes a multiline quoted field.
_BROKEN = 0
_OPENS_FIELD = -1
_CLOSES_FIELD = -2

_ORDINARY_TEXT = "[^" + "".join(DELIMITERS.values()) + r"\"'\\\r\n]+"


@dataclass(frozen=True, eq=False)
class InferredLoad:
    """CSV files parsed with their inferred dialects.

    ``dialects`` has one row per file. ``records`` has one row per record, with its file's dialect and ``header``, its
    ``record_no`` in the file, its ``text``, its ``cells`` and its ``role``: ``preamble``, ``header``, ``data`` or, if
    it is malformed or has the wrong field count, ``rejected``.
    """

    dialects: DataFrame
    records: DataFrame


def load_inferring_dialect(files: DataFrame, key: str = "file_id") -> InferredLoad:
    """Infer each file's dialect from all of its lines and parse the file. Files with no lines produce no rows."""
    line_blocks = _split_and_stage_files(files.withColumn("style", lit(_UNQUOTED)), key)
    encodings = line_blocks.groupBy(key).agg(
        infer_file_encoding().alias("encoding"), count("*").alias("blocks")
    )
    best_dialects = materialize(
        _infer_dialects(line_blocks, key).join(encodings, key), "dialect-votes"
    )

    # Reuse the initial split for single-block or unquoted files, where no block can end inside a quoted field.
    needs_resplit = (col("blocks") > 1) & (col("style") != _UNQUOTED)
    resplit_blocks = _split_and_stage_files(
        files.join(best_dialects.filter(needs_resplit).select(key, "style"), key), key
    )
    blocks = join_file_blocks(
        best_dialects.filter(~needs_resplit), line_blocks, [key]
    ).union(join_file_blocks(best_dialects, resplit_blocks, [key]))
    records = materialize(_parse_blocks(blocks, key), "dialect-records")

    dialects = best_dialects.join(infer_layouts(records, key), key, "left").select(
        key,
        "encoding",
        "delimiter",
        get(lit([style.quote or None for style in QUOTING_STYLES]), col("style")).alias(
            "quote"
        ),
        get(lit([_escape_name(style) for style in QUOTING_STYLES]), col("style")).alias(
            "escape"
        ),
        "preamble_records",
        "has_header",
        "header",
        "ambiguous",
    )
    dialects = materialize(
        dialects.fillna(
            {"preamble_records": 0, "has_header": False, "ambiguous": True}
        ),
        "dialects",
    )
    position_after_preamble = col("record_no") - col("preamble_records")
    role = (
        when(position_after_preamble < 1, "preamble")
        .when((position_after_preamble == 1) & col("has_header"), "header")
        .when(array_size("cells") == array_size("header"), "data")
        .otherwise("rejected")
    )
    return InferredLoad(
        dialects,
        join_salted(records, dialects, [key], "inner").withColumn("role", role),
    )


def _split_and_stage_files(files: DataFrame, key: str) -> DataFrame:
    def split_file(file: Record) -> Iterator[Record]:
        return read_file_blocks(partial(read_file, file), QUOTING_STYLES[file["style"]])

    return stage_blocks(expand_rows(files, split_file, BLOCK_SCHEMA, [key]))


def _infer_dialects(blocks: DataFrame, key: str) -> DataFrame:
    """Return the highest-scoring ``delimiter`` and quoting ``style`` for each file."""
    line = col("line")
    delimiter = col("delimiter")
    # Only structural characters matter. Masking the rest makes most lines identical, so each pattern is tested once.
    masked_text = regexp_replace(col("data").cast("string"), _ORDINARY_TEXT, "x")
    lines = blocks.select(
        key,
        explode(split_records(masked_text, QUOTING_STYLES[_UNQUOTED])).alias("line"),
    )
    lines = lines.groupBy(key, "line").count()
    candidates = lines.withColumn("delimiter", explode(lit(list(DELIMITERS.values()))))
    candidates = candidates.withColumn(
        "plain", count_fields(line, delimiter, QUOTING_STYLES[_UNQUOTED])
    )

    def get_line_width(style: Quoting) -> Column:
        """Return the line's field count or sentinel width under ``style``; null if it lacks the style's quote."""

        def is_valid_with(prefix: str, suffix: str) -> Column:
            return is_well_formed(
                concat(lit(prefix), line, lit(suffix)), delimiter, style
            )

        return (
            when(~line.contains(style.quote) if style.quote else lit(True), None)
            .when(is_valid_with("", ""), count_fields(line, delimiter, style))
            .when(is_valid_with("", style.quote), _OPENS_FIELD)
            .when(is_valid_with(style.quote, ""), _CLOSES_FIELD)
            .otherwise(_BROKEN)
        )

    line_widths = candidates.select(
        "*",
        posexplode(array(*map(get_line_width, QUOTING_STYLES))).alias(
            "style", "reading"
        ),
    )
    width_counts = line_widths.groupBy(
        key, "delimiter", "style", coalesce("reading", "plain").alias("width")
    ).agg(
        F.sum("count").alias("lines"),
        F.sum(when(col("reading") > 0, col("count")).otherwise(0)).alias("quoted"),
    )
    scores = width_counts.groupBy(key, "delimiter", "style").agg(
        _dialect_score().alias("score"), max_by("width", width_score()).alias("width")
    )
    delimiter_rank = array_position(lit(list(DELIMITERS.values())), delimiter)
    sort_key = struct("score", -col("style"), "width", -delimiter_rank)
    return (
        scores.groupBy(key)
        .agg(max_by(struct("delimiter", "style"), sort_key).alias("best"))
        .select(key, "best.*")
    )


def _dialect_score() -> Column:
    """Return an aggregate that scores field count consistency, doubled if the dialect parses most lines with quotes."""

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    width = col("width")
    multiline_records = least(
        count_lines_where(width == _OPENS_FIELD),
        count_lines_where(width == _CLOSES_FIELD),
    )
    valid_quoted_lines = F.sum("quoted") + 2 * multiline_records
    malformed_lines = count_lines_where(width <= _BROKEN) - 2 * multiline_records
    consistency_score = coalesce(F.max(width_score()), lit(0)) + multiline_records
    return consistency_score * when(valid_quoted_lines > malformed_lines, 2).otherwise(
        1
    )


def _parse_blocks(blocks: DataFrame, key: str) -> DataFrame:
    """Parse each block into records using its file's dialect. Records with invalid quoting have null ``cells``."""

    def dispatch_by_style(build_expr: Callable[[Quoting], Column]) -> Column:
        return coalesce(
            *(
                when(col("style") == i, build_expr(style))
                for i, style in enumerate(QUOTING_STYLES)
            )
        )

    @arrow_udf("array<string>")
    def split_fields(
        texts: pa.Array, delimiters: pa.Array, styles: pa.Array
    ) -> pa.Array:
        csv.field_size_limit(2**31 - 1)
        fields = map(
            _fields, texts.to_pylist(), delimiters.to_pylist(), styles.to_pylist()
        )
        return pa.array(fields, pa.list_(pa.string()))

    record_texts = dispatch_by_style(
        partial(split_records, decode_text(col("data"), col("encoding")))
    )
    records = blocks.select(
        key,
        "first_record",
        "delimiter",
        "style",
        posexplode(record_texts).alias("_at", "text"),
    )
    is_valid = dispatch_by_style(partial(is_well_formed, col("text"), col("delimiter")))
    cells = split_fields(when(is_valid, col("text")), "delimiter", "style").alias(
        "cells"
    )
    return records.select(
        key, (col("first_record") + col("_at")).alias("record_no"), "text", cells
    )


def _fields(record: str | None, delimiter: str, style: int) -> list[str | None] | None:
    """Parse a well-formed record with ``csv.reader``, masking carriage returns so they are not read as newlines."""
    if record is None:
        return None
    quoting = QUOTING_STYLES[style]
    quote = QUOTING_STYLES[style].quote
    if quoting.backslash:
        # Backslash escapes apply only inside quotes. csv.reader has no option for that, so convert to quote doubling.
        replacements = {"\\\\": "\\", f"\\{quote}": 2 * quote}
        record = re.sub(
            quoting.enclosed,
            lambda f: re.sub(r"\\.", lambda m: replacements.get(m[0], m[0]), f[0]),
            record,
        )
    dialect = {"quotechar": quote} if quote else {"quoting": csv.QUOTE_NONE}
    fields = next(
        csv.reader([record.replace("\r", "\ud800")], delimiter=delimiter, **dialect)
    )
    return [field.replace("\ud800", "\r") or None for field in fields]


def _escape_name(style: Quoting) -> str | None:
    return ("backslash" if style.backslash else "doubled") if style.quote else None
