"""Detect the encodings of text files and transcode them for tools that only read UTF-8.

A row holds its file's bytes in ``content`` or points to them with ``path``. Files are read in chunks, so those given
by path may be of any size.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from canteiro.functions.encodings import SAMPLE_BYTES, guess_encoding
from canteiro.operators.sizing import shuffle_partitions
from canteiro.scratch import materialize
from canteiro.sources.csv_blocks import UTF16_CODECS, has_cp1252_bytes
from canteiro.sources.filesystem import FileSystem
from canteiro.sources.task_io import (
    Record,
    expand_rows,
    list_files,
    open_file,
    sharded_path,
    read_file,
    write_file,
)


def guess_encodings(
    files: DataFrame, key: str = "file_id", sample_bytes: int = SAMPLE_BYTES
) -> DataFrame:
    """Return each file's ``key``, an ``encoding`` guessed from its first bytes, and its size as ``file_bytes``."""

    def read_sample(file: Record) -> Iterator[Record]:
        with open_file(file) as stream:
            yield {
                "content": stream.read(sample_bytes + 1),
                "file_bytes": stream.seek(0, 2),
            }

    if "content" in files.columns:
        samples = files.withColumn("file_bytes", length("content").cast("long"))
    else:
        samples = expand_rows(
            files, read_sample, "content binary, file_bytes bigint", [key]
        )
    return samples.select(
        key,
        guess_encoding(col("content"), sample_bytes).alias("encoding"),
        "file_bytes",
    )


def transcode_files(
    files: DataFrame, output_dir: str, key: str = "file_id"
) -> DataFrame:
    """Write each file to ``output_dir`` as UTF-8 without a BOM, and return its metadata, including ``utf8_path``.

    ``source_encoding`` is detected from the whole file. Line endings are preserved. Undecodable input becomes U+FFFD,
    which is counted in ``replaced``.
    """
    output_dir = FileSystem(files.sparkSession, output_dir).location
    return _transcode(
        files, key, lambda file: sharded_path(output_dir, f"file-{file[key]}.csv")
    )


def transcode_folder(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Mirror ``landing_dir`` to ``output_dir`` as UTF-8. Return one row per ``path``, with its guessed encoding."""
    landing_dir, output_dir = (
        FileSystem(spark, directory).location for directory in (landing_dir, output_dir)
    )
    if f"{output_dir}/".startswith(f"{landing_dir}/") or landing_dir.startswith(
        f"{output_dir}/"
    ):
        raise ValueError(
            "the landing and output folders must not lie inside one another"
        )
    files = materialize(list_files(spark, landing_dir), "listing").repartition(
        shuffle_partitions(spark), "path"
    )
    guesses = materialize(
        guess_encodings(files, "path").withColumnRenamed(
            "encoding", "guessed_encoding"
        ),
        "guesses",
    )
    return guesses.join(
        _transcode(
            files, "path", lambda file: output_dir + file["path"][len(landing_dir) :]
        ),
        "path",
    )


def _transcode(
    files: DataFrame, key: str, get_target_path: Callable[[Record], str]
) -> DataFrame:
    def transcode_file(file: Record) -> Iterator[Record]:
        encoding, target_path, replacement_count = (
            _detect_source_encoding(file),
            get_target_path(file),
            0,
        )

        def iter_utf8_chunks() -> Iterator[bytes]:
            nonlocal replacement_count
            for text in codecs.iterdecode(
                read_file(file),
                "utf-8-sig" if encoding == "utf-8" else encoding,
                "replace",
            ):
                replacement_count += text.count("\N{REPLACEMENT CHARACTER}")
                yield text.encode()

        size, digest = write_file(target_path, iter_utf8_chunks())
        metadata = {
            "utf8_bytes": size,
            "sha256": digest,
            "replaced": replacement_count,
            "utf8_path": target_path,
        }
        yield {"source_encoding": encoding, **metadata}

    schema = "source_encoding string, utf8_bytes bigint, sha256 string, replaced bigint, utf8_path string"
    return materialize(expand_rows(files, transcode_file, schema, [key]), "transcoded")


def _detect_source_encoding(file: Record) -> str:
    if b"".join(read_file(file, 0, 2)) in UTF16_CODECS:
        return "utf-16"
    try:
        for _ in codecs.iterdecode(read_file(file), "utf-8"):
            pass
    except UnicodeDecodeError:
        return "cp1252" if any(map(has_cp1252_bytes, read_file(file))) else "latin-1"
    return "utf-8"
