"""Load any number of CSV files, each with its own encoding, delimiter and header, in one Spark plan.

Files are first staged as validated, record-aligned blocks. One aggregation over the block metadata determines each
file's format and validity without rereading its data. The blocks of valid files are then parsed in parallel.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    size,
    when,
)

from canteiro.functions.csv_text import is_well_formed
from canteiro.functions.encodings import decode_text, select_encoding
from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize, new_scratch_path, write_and_read
from canteiro.sources.csv_blocks import BLOCK_SCHEMA, read_file_blocks, parse_block
from canteiro.sources.task_io import (
    BATCH_BYTES,
    expand_rows,
    with_small_batches,
    read_file,
)

log = logging.getLogger(__name__)

# Spark partitions scans by on-disk size. Small row groups without dictionary encoding keep that proportional to the
# amount of text, so the blocks of one large file are distributed across many tasks however repetitive it is.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 4,
    "parquet.page.size.row.check.max": 64,
    "parquet.enable.dictionary": False,
}
_BLOCK_OVERHEAD_BYTES = 4 * 2**10


@dataclass(frozen=True, eq=False)
class CsvLoad:
    """Staged CSV files, identified by the columns ``keys``.

    ``files`` is the load report: one row per file with ``encoding``, ``delimiter``, ``header`` (an array),
    ``record_count`` and ``fault``, which is null for a valid file.
    """

    keys: Sequence[str]
    blocks: DataFrame
    files: DataFrame

    def sound_files(self) -> DataFrame:
        return self.files.filter(col("fault").isNull())

    def malformed_files(self) -> DataFrame:
        return self.files.filter(col("fault").isNotNull()).select(*self.keys, "fault")

    def records(self, files: DataFrame | None = None) -> DataFrame:
        """Return one row per data record, with its file's columns, ``record_no`` and the ``cells`` array.

        ``files`` is a filtered or annotated load report, and defaults to all valid files. Computing per-file values
        there, such as a column index, costs a join per block rather than per record.
        """
        files = self.sound_files() if files is None else files
        blocks = join_file_blocks(files, self.blocks, self.keys)
        parsed_records = _split(col("data"), col("encoding"), size("header"))
        records = blocks.select(
            *files.columns,
            "first_record",
            posexplode(parsed_records).alias("_at", "cells"),
        )
        return records.select(
            *files.columns,
            (col("first_record") + col("_at")).alias("record_no"),
            "cells",
        )


def load_csv(files: DataFrame, keys: Sequence[str]) -> CsvLoad:
    """Stage and validate ``files``, which hold their bytes in ``content`` or reference them by ``path``."""
    blocks = expand_rows(
        files,
        lambda file: read_file_blocks(partial(read_file, file)),
        BLOCK_SCHEMA,
        keys,
    )
    return write_load_report(stage_blocks(blocks), keys)


def stage_blocks(blocks: DataFrame) -> DataFrame:
    """Write blocks to scratch space, so that the source files are read only once.

    Both the source files and, in downstream plans, the staged blocks are sent to Python workers in small batches.
    """
    return materialize(with_small_batches(blocks), "csv-blocks", _BLOCK_WRITE_OPTIONS)


def join_file_blocks(
    files: DataFrame, blocks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``files`` to the ``first_record`` and ``data`` of each of their blocks.

    A large file can hold most of the bytes in a small share of the blocks, because even a tiny file has one block.
    Skew detection therefore counts only the blocks after each file's first.
    """
    blocks = blocks.select(*keys, "first_record", "data")
    return join_salted(
        blocks, files, keys, "inner", keyed_like=blocks.filter(col("first_record") > 1)
    )


def write_load_report(blocks: DataFrame, keys: Sequence[str]) -> CsvLoad:
    """Write the load report for staged ``blocks``, and log its path if any file is malformed."""
    path = new_scratch_path(blocks.sparkSession, "csv-report")
    observation = Observation()
    report = write_and_read(
        build_load_report(blocks, keys).observe(
            observation, count("fault").alias("malformed")
        ),
        path,
    )
    if observation.get["malformed"]:
        log.warning(
            "%d malformed files; %s lists each with its fault",
            observation.get["malformed"],
            path,
        )
    return CsvLoad(keys, blocks, report)


def build_load_report(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the load report. Encoding detection uses the whole file, since its first bytes can be misleading."""
    files = blocks.groupBy(*keys).agg(
        infer_file_encoding().alias("encoding"),
        *(F.max(name).alias(name) for name in ("delimiter", "header", "width")),
        F.sum("records").alias("record_count"),
        F.min("fault").alias("fault"),
    )
    header = regexp_replace(
        decode_text(col("header"), col("encoding")), r"\A\ufeff", ""
    )
    fault = coalesce(
        "fault", when(~is_well_formed(header, col("delimiter")), "broken_quoting")
    )
    header_bytes = when(
        col("fault").isNull(), concat(header, lit("\r\n")).cast("binary")
    )
    column_names = get(_split(header_bytes, lit("utf-8"), col("width")), 0)
    return (
        files.withColumn("fault", fault)
        .withColumn("header", column_names)
        .drop("width")
    )


def infer_file_encoding() -> Column:
    """Return an aggregate that infers a file's encoding from the encoding flags of all its blocks."""
    return select_encoding(bool_or("utf16"), bool_and("utf8"), bool_or("cp1252"))


def column_index(name: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``header``, or null if it is absent."""
    return nullif(array_position("header", name), lit(0)).cast("int") - 1


def count_null_cells() -> Column:
    """Count the null (empty) fields in a record."""
    return size(F.filter("cells", lambda cell: cell.isNull())).cast("long")


def explode_cells(records: DataFrame, *columns: str) -> DataFrame:
    """Return one row per field, with ``columns``, ``record_no``, ``column_no``, ``column_name`` and ``cell``."""
    fields = records.select(
        *columns, "record_no", "header", posexplode_outer("cells").alias("_at", "cell")
    )
    column_name = get("header", col("_at")).alias("column_name")
    return fields.select(
        *columns, "record_no", (col("_at") + 1).alias("column_no"), column_name, "cell"
    )


def _split(data: Column, encoding: Column, width: Column) -> Column:
    """Parse a valid block into an array of fields per record. A null block produces no records."""
    return arrow_udf(_parse_batches, "array<array<string>>")(
        data, encoding, "delimiter", width
    )


def _parse_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Parse about ``BATCH_BYTES`` of blocks at a time, since parsed fields use several times as much memory."""
    empty_records = pa.array([], pa.list_(pa.string()))
    for columns in batches:
        sizes = (
            pc.binary_length(columns[0]).fill_null(0).to_numpy().astype(np.int64)
            + _BLOCK_OVERHEAD_BYTES
        )
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // BATCH_BYTES, prepend=-1)
        ).tolist()
        for start, end in pairwise([*slice_starts, len(sizes)]):
            blocks = zip(*(column[start:end].to_pylist() for column in columns))
            records = [
                parse_block(*block) if block[0] else empty_records for block in blocks
            ]
            offsets = pa.array(accumulate(map(len, records), initial=0), pa.int32())
            yield pa.ListArray.from_arrays(offsets, pa.concat_arrays(records))
    pa.default_memory_pool().release_unused()
