"""Read folders of large CSV files into DataFrames that preserve load order.

Spark's CSV reader cannot split files in multiline mode and does not expose record positions. This reader first counts
the quotes in each byte range. A running total of those counts determines whether a range starts inside a quoted field,
and therefore where its first record begins. All ranges are then read in parallel. This is the two-pass approach
described in Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics" (SIGMOD 2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    lead,
    lit,
    posexplode,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
)

from canteiro.arguments import require_at_least
from canteiro.functions.names import unique_names
from canteiro.operators.merge import union_all
from canteiro.operators.ordering import number_rows
from canteiro.operators.sizing import shuffle_partitions
from canteiro.sources.csv_blocks import (
    BLOCK_SCHEMA,
    UTF16_CODECS,
    to_ascii_compatible,
    validate_block,
    split_into_blocks,
    read_file_blocks,
    find_line_feeds,
)
from canteiro.sources.csv_files import CsvLoad, write_load_report, stage_blocks
from canteiro.sources.task_io import Record, expand_rows, open_file, read_file

RANGE_BYTES = 8 * 2**20

# ``load_ord`` stores the record position (at most its byte offset) in these low bits and the file number above them.
_POSITION_BITS = 42
_CODE_UNITS = {"utf-16-le": "<u2", "utf-16-be": ">u2", None: "u1"}
_KEYS = ["table", "file_no", "path"]


class MalformedCsv(ValueError):
    """Raised when a CSV file cannot be parsed, which fails the load of its entire folder."""


def read_csv_folders(
    spark: SparkSession, folders: Mapping[str, str], range_bytes: int = RANGE_BYTES
) -> dict[str, DataFrame]:
    """Read each named folder into a DataFrame of string columns, plus a ``load_ord`` sort key (file name, position).

    Columns are matched by header name, so they may be added, removed or reordered between files.
    """
    require_at_least(2, range_bytes=range_bytes)
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.[cC][sS][vV]")
    files = union_all(
        [
            reader.load(str(path)).select(lit(name).alias("table"), "path", "length")
            for name, path in folders.items()
        ]
    )
    ranges = _split_record_ranges(files, range_bytes - range_bytes % 2)
    load = write_load_report(
        stage_blocks(expand_rows(ranges, _read_range_blocks, BLOCK_SCHEMA, _KEYS)),
        _KEYS,
    )
    malformed = load.malformed_files().first()
    if malformed:
        raise MalformedCsv(f"{malformed.path}: {malformed.fault}")
    return {
        name: _union_by_header(load, load.files.filter(col("table") == name))
        for name in folders
    }


def _split_record_ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """Split each file into record-aligned byte ranges (``start``, ``end``), assigning ``file_no`` in name order."""
    num_partitions = shuffle_partitions(files.sparkSession)
    offsets = sequence(
        lit(0).cast("long"), greatest(col("length") - 1, lit(0)), lit(range_bytes)
    )
    numbered_files = number_rows(files, ["table", "path"], "file_no")
    splits = numbered_files.withColumns(
        {"offset": explode(offsets), "size": lit(range_bytes)}
    )
    quote_counts = expand_rows(
        splits.repartition(num_partitions, "file_no", "offset"),
        _count_quotes,
        "quotes bigint, has_text boolean, after_even bigint, after_odd bigint",
        [*_KEYS, "length", "offset"],
    )
    file_window = Window.partitionBy("file_no").orderBy("offset")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    first_line_end = when(
        F.sum("quotes").over(preceding) % 2 == 0, col("after_even")
    ).otherwise(col("after_odd"))
    past_header = bool_or("has_text").over(preceding)
    start = when(col("offset") == 0, 0).when(past_header, first_line_end)
    starts = quote_counts.withColumn("start", start).filter(col("start").isNotNull())
    ranges = starts.select(
        *_KEYS,
        "start",
        coalesce(lead("start").over(file_window), "length").alias("end"),
    )
    return ranges.repartition(num_partitions, "file_no", "start")


def _count_quotes(part: Record) -> Iterator[Record]:
    """Count the quotes in a range and find its first record offset for both starting states: unquoted and quoted."""
    with open_file(part) as stream:
        bom = stream.read(3)
        codec = UTF16_CODECS.get(bom[:2])
        start = max(part["offset"], 2 if codec else 3 if bom == b"\xef\xbb\xbf" else 0)
        stream.seek(start)
        data = stream.read(max(0, part["offset"] + part["size"] - start))
    dtype = np.dtype(_CODE_UNITS[codec])
    code_units = np.frombuffer(data, dtype, len(data) // dtype.itemsize)
    newlines, odd, quote_count = find_line_feeds(code_units)
    offsets = [
        start + (int(ix[0]) + 1) * dtype.itemsize if len(ix) else None
        for ix in (newlines[~odd], newlines[odd])
    ]
    has_text = bool(
        len(code_units) > len(newlines) + np.count_nonzero(code_units == ord("\r"))
    )
    yield {
        "quotes": quote_count,
        "has_text": has_text,
        "after_even": offsets[0],
        "after_odd": offsets[1],
    }


def _read_range_blocks(part: Record) -> Iterator[Record]:
    if part["start"] == 0:
        yield from read_file_blocks(partial(read_file, part, 0, part["end"]))
        return
    bom = b"".join(read_file(part, 0, 2))
    head = next(read_file_blocks(partial(read_file, part, 0, part["start"])))

    def read_range() -> Iterable[bytes]:
        return to_ascii_compatible(read_file(part, part["start"], part["end"]), bom)

    for block in split_into_blocks(read_range(), read_range, position=part["start"]):
        yield validate_block(
            {**block, "utf16": head["utf16"], "header": head["header"]}
        )


def _union_by_header(load: CsvLoad, files: DataFrame) -> DataFrame:
    """Union the records of ``files`` by header name, ordering columns by first appearance."""

    def build_label(name: Column, index: Column) -> Column:
        occurrence = size(
            F.filter(F.slice("header", 1, index), lambda other: other.eqNullSafe(name))
        )
        return concat_ws(":", occurrence.cast("string"), name)

    files = files.withColumn("labels", transform("header", build_label))
    first_seen = (
        files.select("file_no", posexplode("labels"))
        .groupBy("col")
        .agg(F.min(struct("file_no", "pos")))
    )
    labels = [
        label for label, _ in sorted(first_seen.collect(), key=lambda row: row[1])
    ]
    column_names = unique_names(
        ["load_ord", *(label.partition(":")[2] for label in labels)]
    )[1:]
    output_labels = lit(labels).cast("array<string>")
    column_indices = transform(
        output_labels, lambda label: array_position("labels", label).cast("int") - 1
    )
    records = load.records(files.withColumn("places", column_indices))
    return records.select(
        (shiftleft("file_no", _POSITION_BITS) + col("record_no")).alias("load_ord"),
        *(
            get("cells", col("places")[index]).alias(name)
            for index, name in enumerate(column_names)
        ),
    )
