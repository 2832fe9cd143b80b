"""Chunked file I/O inside Spark tasks, so that no file has to fit in memory."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from canteiro.operators.sizing import shuffle_partitions
from canteiro.session import with_settings
from canteiro.sources.filesystem import FileSystem

PIECE_BYTES = 256 * 2**10
BATCH_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256

Record = Mapping[str, Any]


def with_small_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` in a derived session that caps Arrow batches at ``BATCH_BYTES``, or one row if that is larger.

    Spark's default suits narrow rows. For file and block contents it would send 64 MiB at once to every Python worker.
    """
    return with_settings(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def expand_rows(
    df: DataFrame,
    expand_fn: Callable[[Record], Iterable[Record]],
    schema_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Flat-map each row, typically a whole file, to the rows that ``expand_fn`` yields for it.

    The result has the input's ``keep`` columns and those declared in ``schema_ddl``; declared columns missing from a
    yielded row are null. Output is emitted in batches of bounded size, however much one input row expands.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(added_schema, prefers_large_types=use_large_types)
    output_columns = [*keep, *added_schema.names]

    def build_batch(
        batch: pa.RecordBatch, input_indices: list[int], output_rows: list[Record]
    ) -> pa.RecordBatch:
        passthrough = batch.select(list(keep)).take(input_indices).columns
        return pa.RecordBatch.from_arrays(
            passthrough + pa.RecordBatch.from_pylist(output_rows, arrow_schema).columns,
            output_columns,
        )

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_indices, output_rows, size = [], [], 0
            for input_index, input_row in enumerate(_iter_records(batch)):
                for row in expand_fn(input_row):
                    input_indices.append(input_index)
                    output_rows.append(row)
                    size += _ROW_OVERHEAD_BYTES + sum(
                        len(v) for v in row.values() if isinstance(v, (bytes, str))
                    )
                    if size >= BATCH_BYTES:
                        yield build_batch(batch, input_indices, output_rows)
                        input_indices, output_rows, size = [], [], 0
            if output_rows:
                yield build_batch(batch, input_indices, output_rows)

    return df.mapInArrow(
        expand_partition,
        StructType([*(df.schema[name] for name in keep), *added_schema]),
    )


def _iter_records(batch: pa.RecordBatch) -> Iterable[Record]:
    """Iterate over the rows of a batch. A large ``content`` value is a zero-copy view for :func:`open_file`."""
    if "content" not in batch.schema.names:
        return batch.to_pylist()

    def get_content(cell: pa.Scalar) -> memoryview | bytes | None:
        return (
            memoryview(cell.as_buffer())
            if cell.is_valid and cell.as_buffer().size > BATCH_BYTES
            else cell.as_py()
        )

    rows = batch.drop_columns("content").to_pylist()
    return (
        {**row, "content": get_content(cell)}
        for row, cell in zip(rows, batch["content"])
    )


class _ViewStream(io.BufferedIOBase):
    """A seekable, read-only stream over a memoryview. Unlike ``io.BytesIO``, it does not copy the whole buffer."""

    def __init__(self, view: memoryview):
        self._view, self._at = view, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError(f"negative seek value {offset}")
        self._at = max(0, offset + (0, self._at, len(self._view))[whence])
        return self._at

    def read(self, size: int | None = -1) -> bytes:
        data = bytes(
            self._view[self._at : None if size is None or size < 0 else self._at + size]
        )
        self._at += len(data)
        return data


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified path to an Arrow file system and the path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"\Afile:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@"))


def open_file(file: Record) -> BinaryIO | None:
    """Open a seekable stream over a row's ``content`` or the file at its ``path``; ``None`` if it has neither."""
    if (content := file.get("content")) is not None:
        return (
            _ViewStream(content)
            if isinstance(content, memoryview)
            else io.BytesIO(content)
        )
    if file.get("path") is None:
        return None
    filesystem, path = resolve_filesystem(file["path"])
    return filesystem.open_input_file(path)


def read_chunks(stream: BinaryIO, limit: float = float("inf")) -> Iterator[bytes]:
    """Yield up to ``limit`` bytes from a stream in chunks. By default, read to the end."""
    while limit > 0 and (chunk := stream.read(min(PIECE_BYTES, limit))):
        limit -= len(chunk)
        yield chunk


def read_file(
    file: Record, start: int = 0, end: float = float("inf")
) -> Iterator[bytes]:
    """Yield a row's file, or a byte range of it, in chunks."""
    with open_file(file) as stream:
        stream.seek(start)
        yield from read_chunks(stream, end - start)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` of every file under ``directory`` on executors. Unlike Spark's readers, include empty files.

    Names that start with a dot or an underscore are skipped, as they are by Spark.
    """

    def list_entries(parent: str, recursive: bool) -> Iterator[Record]:
        filesystem, path = resolve_filesystem(parent)
        for entry in filesystem.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            if not re.search("/[._]", relative_path := entry.path[len(path) :]):
                yield {"path": parent + relative_path, "is_file": entry.is_file}

    root = FileSystem(spark, directory).location
    schema = "path string, is_file boolean"
    top_level = expand_rows(
        spark.range(0, 1, 1, 1), lambda _: list_entries(root, False), schema, ["id"]
    )
    top_level = top_level.repartition(shuffle_partitions(spark), "path")
    entries = expand_rows(
        top_level,
        lambda row: [row] if row["is_file"] else list_entries(row["path"], True),
        schema,
        ["id"],
    )
    return entries.where("is_file").select("path")


def sharded_path(directory: str, name: str) -> str:
    """Return a path for ``name`` in one of 4,096 hashed subdirectories, to stay within per-directory file limits."""
    return f"{directory}/{hashlib.sha256(name.encode()).hexdigest()[:3]}/{quote(name, safe='')}"


def write_file(target_path: str, chunks: Iterable[bytes]) -> tuple[int, str]:
    """Write a file and return its stored size and SHA-256.

    A temporary file is moved into place once complete, so failed, retried and speculative tasks are safe.
    """
    filesystem, path = resolve_filesystem(target_path)
    directory = path.rpartition("/")[0]
    temp_path = f"{directory}/.{uuid.uuid4().hex}.partial"
    digest = hashlib.sha256()
    filesystem.create_dir(directory)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as output:
            for chunk in chunks:
                digest.update(chunk)
                output.write(chunk)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(FileNotFoundError):
            filesystem.delete_file(temp_path)
        raise
    return filesystem.get_file_info(path).size, digest.hexdigest()
