"""Store a tokenized corpus as compressed binary files with random access for training jobs.

A folder contains one file per document id range, plus a Parquet ``manifest`` table that lists them. File layout::

    blocks of token ids, see canteiro.llm.pfor
    i64 start offset of each block, then the end offset of the last block
    i64 position of each document's first token, then the total token count
    i64 non-null document ids; documents with a null id come last
    i64 block, document and id counts | 8-byte magic number PFORTOK1

The manifest is written last and is the source of truth for which files are valid, so task failures and retries are safe.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, substring

from canteiro.functions.names import named
from canteiro.llm.batches import lengths_to_offsets, split_batches, to_binary
from canteiro.llm.documents import valid_text_or_empty
from canteiro.llm.pfor import BLOCK, PERCENTILE, decode_blocks, encode_blocks
from canteiro.llm.tokenizing import ENCODE_BYTES, DocumentEncoder, load_per_worker
from canteiro.operators.ordering import running_total
from canteiro.operators.sizing import shuffle_partitions
from canteiro.scratch import materialize, scratch_scope, write_and_read
from canteiro.sources.filesystem import FileSystem, escape_glob
from canteiro.sources.task_io import open_file, write_file

_MAGIC = b"PFORTOK1"
_FOOTER = "<3q8s"
_TOKENS_PER_READ = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = PERCENTILE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write each document's token ids plus ``end_id`` in ascending integer document id order, and return the manifest.

    The manifest lists each file's ``file_no``, ``name``, ``n_docs``, ``n_tokens``, ``n_bytes`` and ``start`` (its
    global token offset). Null or empty text is written as just ``end_id``. Null ids sort last, and rows with duplicate
    ids are all written, ordered by text. Raises ``FileExistsError`` if ``folder`` already has a manifest.
    """
    if not 0 < percentile <= 100:
        raise ValueError(
            f"percentile must be above 0 and at most 100, got {percentile}"
        )
    spark = docs.sparkSession
    fs = FileSystem(spark, folder)
    folder = fs.location
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder}/manifest")
    get_encoder = load_per_worker(
        spark, tokenizer_file, partial(DocumentEncoder, end_id=end_id)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, ENCODE_BYTES)
        for first_batch in batches:
            file_no = TaskContext.get().partitionId()
            name = f"{file_no // 1000:04d}/{file_no:07d}-{uuid.uuid4().hex}.pfor"
            serializer = _TokenFileSerializer(get_encoder(), percentile)
            n_bytes, _ = write_file(
                f"{folder}/{name}", serializer.pieces(chain([first_batch], batches))
            )
            counts = {
                "n_docs": serializer.n_docs,
                "n_tokens": serializer.n_tokens,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist(
                [{"file_no": file_no, "name": name, **counts}]
            )

    texts = docs.select(
        named(id_col).cast("long").alias("doc_id"),
        valid_text_or_empty(text_col).alias("text"),
    )
    id_order = asc_nulls_last("doc_id")
    ordered = texts.repartitionByRange(
        id_order, substring("text", 1, 16)
    ).sortWithinPartitions(id_order, "text")
    with scratch_scope(spark):
        files = ordered.mapInArrow(
            write_partition,
            "file_no long, name string, n_docs long, n_tokens long, n_bytes long",
        )
        totals = running_total(
            materialize(files, "token-files"), ["file_no"], col("n_tokens"), "end"
        )
        manifest = totals.withColumn("start", col("end") - col("n_tokens")).drop("end")
        return write_and_read(manifest, f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (32-bit)."""
    folder = FileSystem(spark, folder).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file({"path": f"{folder}/{entry['name']}"}) as stream:
                file = TokenFile(stream)
                batch_starts = np.flatnonzero(
                    np.diff(file.doc_starts[:-1] // _TOKENS_PER_READ, prepend=-1)
                ).tolist()
                for start, stop in zip(
                    batch_starts, [*batch_starts[1:], len(file.doc_ids)]
                ):
                    bounds = file.doc_starts[start : stop + 1]
                    ids = to_binary(
                        file.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    columns = [
                        file.doc_ids[start:stop],
                        entry["start"] + bounds[:-1],
                        np.diff(bounds),
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest")).select(
        "name", "start"
    )
    repartitioned = manifest.repartition(shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access token file reader. Document ``doc_ids[i]`` spans ``doc_starts[i]`` up to ``doc_starts[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        footer_bytes = struct.calcsize(_FOOTER)
        stream.seek(-footer_bytes, 2)
        n_blocks, n_docs, n_doc_ids, magic = struct.unpack(
            _FOOTER, stream.read(footer_bytes)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        index_bytes = 8 * (n_blocks + 1 + n_docs + 1 + n_doc_ids)
        stream.seek(-footer_bytes - index_bytes, 2)
        index = np.frombuffer(stream.read(index_bytes), "<i8")
        self._stream = stream
        self._block_starts, self.doc_starts, ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(ids), pa.nulls(n_docs - n_doc_ids, pa.int64())]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.doc_starts[-1]:
            raise IndexError(f"no tokens from {start} to {stop}")
        bounds = self._block_starts[start // BLOCK : (stop - 1) // BLOCK + 2]
        self._stream.seek(int(bounds[0]))
        values = decode_blocks(
            self._stream.read(int(bounds[-1] - bounds[0])), bounds[:-1] - bounds[0]
        )
        return values[start % BLOCK :][: stop - start]


class _TokenFileSerializer:
    """Serializes one token file as a stream of byte chunks, buffering only the index until the end."""

    def __init__(self, encoder: DocumentEncoder, percentile: float):
        self._encoder = encoder
        self._percentile = percentile
        self._block_sizes: list[np.ndarray] = []
        self.n_docs = self.n_tokens = 0

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        doc_sizes = []
        doc_ids = []
        pending = np.empty(0, "<u4")
        for batch in batches:
            tokens, offsets = self._encoder.encode(batch["text"])
            doc_sizes.append(np.diff(offsets))
            doc_ids.append(batch["doc_id"].drop_null().to_numpy().copy())
            self.n_docs, self.n_tokens = self.n_docs + len(batch), self.n_tokens + len(
                tokens
            )
            tokens = np.concatenate([pending, tokens])
            full_blocks, pending = np.split(tokens, [len(tokens) - len(tokens) % BLOCK])
            yield from self._blocks(full_blocks)
        yield from self._blocks(pending)
        block_sizes, doc_sizes, doc_ids = map(
            np.concatenate, (self._block_sizes, doc_sizes, doc_ids)
        )
        yield np.concatenate(
            [lengths_to_offsets(block_sizes), lengths_to_offsets(doc_sizes), doc_ids]
        ).astype("<i8").tobytes()
        yield struct.pack(
            _FOOTER, len(block_sizes), len(doc_sizes), len(doc_ids), _MAGIC
        )

    def _blocks(self, tokens: np.ndarray) -> Iterator[bytes]:
        if len(tokens):
            data, sizes = encode_blocks(tokens, self._percentile)
            self._block_sizes.append(sizes)
            yield data
