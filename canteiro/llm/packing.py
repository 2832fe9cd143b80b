"""Pack documents into fixed-size training sequences using minimum bin slack bin packing (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from its length
histogram, which has at most ``capacity`` entries. Executors then assign each piece to its planned position.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from canteiro.arguments import require_at_least
from canteiro.functions.names import named
from canteiro.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    to_binary,
)
from canteiro.llm.documents import valid_text_or_empty, unpack_row, pack_row
from canteiro.llm.tokenizing import ENCODE_BYTES, DocumentEncoder, load_per_worker
from canteiro.operators.sizing import shuffle_partitions
from canteiro.scratch import materialize

SEQUENCE_CAPACITY = 2048


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split those longer than ``capacity``. Only a document's first piece can be partial.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text is encoded as the single token ``end_id``. Input rows are
    not deduplicated, so duplicate documents produce duplicate pieces.
    """
    require_at_least(1, capacity=capacity)
    get_encoder = load_per_worker(
        docs.sparkSession, tokenizer_file, partial(DocumentEncoder, end_id=end_id)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ENCODE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            doc_lengths = np.diff(offsets)
            counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(np.zeros_like(counts), counts)
            end = doc_lengths[row_idx] - (counts[row_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            binary_ids = to_binary(ids, lengths_to_offsets(end - start))
            columns = [
                batch["doc_id"].take(row_idx),
                piece_idx.astype(np.int32),
                start,
                end - start,
                binary_ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    df = docs.select(
        named(id_col).alias("doc_id"), valid_text_or_empty(text_col).alias("text")
    )
    return df.mapInArrow(
        tokenize_and_split,
        f"doc_id {df.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    identity: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence. Neither IDs nor sequences have gaps.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Pieces of equal length are ordered by
    ``identity`` and then by the remaining columns for determinism. Duplicate rows each get their own position.
    """
    pieces = materialize(pieces, "pieces")
    salt = pmod(
        xxhash64(*map(named, identity)), lit(shuffle_partitions(pieces.sparkSession))
    )
    salted = pieces.select(pack_row(pieces), "length", salt.alias("lane"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    # Salt the window key with "lane" to avoid skew, so even the most common length is ranked across all tasks.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    rank_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    sort_keys = [*(col("row")[name] for name in identity), "row"]
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "lane").orderBy(*sort_keys))
        - 1
    )
    ranked = salted.join(rank_offsets, ["length", "lane"]).select(
        "row", "length", rank.alias("rank")
    )
    assigned = ranked.select(
        "row", _planned_position(histogram, capacity).alias("place")
    )
    return unpack_row(
        assigned, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(pieces)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Repeatedly yield the minimum-slack pattern of the remaining pieces, as ``({length: count}, n_bins)``.

    ``subset_sums[i]`` is a bitset where bit ``s`` is set if pieces of the ``i`` shortest lengths can sum to ``s``. Ties
    favor longer pieces, which saves short ones to fill later gaps. A pattern is reused until its pieces run out, so
    the cost depends on the number of distinct lengths rather than the number of pieces.
    """
    remaining = dict(histogram)
    lengths = sorted(histogram)
    capacity_mask = (2 << capacity) - 1
    subset_sums = [1]
    while lengths:
        for length in lengths[len(subset_sums) - 1 :]:
            reachable = subset_sums[-1]
            usable = min(remaining[length], capacity // length)
            step = 1
            while usable > step:
                reachable |= reachable << step * length
                usable, step = usable - step, 2 * step
            subset_sums.append(
                (reachable | reachable << usable * length) & capacity_mask
            )

        target, pattern, idx = subset_sums[-1].bit_length() - 1, {}, len(lengths)
        while target:
            idx -= 1
            if (length := lengths[idx]) <= target:
                count = min(remaining[length], target // length)
                while count and not subset_sums[idx] >> target - count * length & 1:
                    count -= 1
                if count:
                    pattern[length] = count
                    target -= count * length

        n_bins = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, n_bins
        del subset_sums[idx + 1 :]
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                lengths.remove(length)


def _planned_position(histogram: Mapping[int, int], capacity: int) -> Column:
    """Return a piece's planned sequence and offset, given its ``length`` and ``rank`` among pieces of that length."""
    runs, total_bins = [], 0
    for pattern, n_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            runs.append((length, total_bins, offset, count, count * n_bins))
            offset += length * count
        total_bins += n_bins
    lengths, first_bin, first_offset, per_bin, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    run_starts = lengths_to_offsets(sizes)

    @arrow_udf("sequence_id long, offset long")
    def lookup_position(length: pa.Array, rank: pa.Array) -> pa.Array:
        global_rank = (
            run_starts[np.searchsorted(lengths, length.to_numpy())] + rank.to_numpy()
        )
        run = np.searchsorted(run_starts, global_rank, "right") - 1
        bin_idx, piece_idx = np.divmod(global_rank - run_starts[run], per_bin[run])
        columns = [
            first_bin[run] + bin_idx,
            first_offset[run] + piece_idx * lengths[run],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_position("length", "rank")
