"""Group near-duplicate documents using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each of several independent trees starts with all distinct shingle sets in its root. A node samples about
``1 / threshold`` MinHash positions and routes every set to one child per position, keyed by the set's MinHash value
there. Two sets at the threshold thus share one child on average, while less similar sets quickly diverge. Small nodes
are compared by brute force, and a match is accepted only after verification on the full sets.

Candidate pairs are never materialized. Each task merges groups as it finds matches and returns one row per member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from canteiro.arguments import require_at_least
from canteiro.llm.batches import from_binary, split_batches
from canteiro.llm.documents import (
    document_key,
    valid_text_or_empty,
    unpack_row,
    pack_row,
)
from canteiro.llm.shingles import (
    HASHES,
    MinHasher,
    jaccard_comparison,
    signature_comparison,
    merge_similar_groups,
    shingle_sets,
)
from canteiro.llm.staging import join_broadcast_if_small, workspace
from canteiro.operators.graph import connected_components
from canteiro.scratch import materialize, materialize_with_metrics

# A set adds one unit of load to its node's size per this many shingles.
_SHINGLES_PER_LOAD = 4_096
_MEMBERS_PER_BATCH = 10_000
# The first round connects a large cluster within each slice, and later rounds connect the slices to each other.
_SLICING_ROUNDS = 3


@dataclass(frozen=True)
class ChosenPath:
    """Similarity threshold and search parameters for the chosen-path join.

    Sets of ``width``-word shingles match if their Jaccard similarity is at least ``min_percent``. A pair exactly at
    that threshold is found with probability ``recall`` even if it has to share a path for all ``depth`` levels. Most
    nodes shrink to ``leaf_size`` within a level or two, where false negatives are extremely unlikely.
    """

    width: int = 5
    min_percent: int = 75
    recall: float = 0.999
    depth: int = 8
    leaf_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        require_at_least(
            1, width=self.width, depth=self.depth, leaf_size=self.leaf_size
        )
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1):
            raise ValueError("min_percent must lie in (0, 100] and recall in (0, 1)")

    @property
    def trees(self) -> int:
        """Number of trees needed to reach ``recall``, given the probability that a single tree misses a pair."""
        similarity = self.min_percent / 100
        extra_prob, n_children = math.modf(1 / similarity)
        survival_prob = 1.0
        for _ in range(self.depth):
            miss_prob = 1 - similarity * survival_prob
            survival_prob = 1 - miss_prob**n_children * (
                1 - extra_prob + extra_prob * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(1 - survival_prob))
            if survival_prob < 1
            else 1
        )

    @property
    def least_agreement(self) -> int:
        """Minimum number of equal MinHash values. A pair at the threshold has fewer with probability below 1e-6."""
        p = self.min_percent / 100
        pmf = (
            math.comb(HASHES, n) * p**n * (1 - p) ** (HASHES - n)
            for n in range(HASHES + 1)
        )
        return sum(cdf < 1e-6 for cdf in accumulate(pmf))


def find_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component (nulls last), and ``kept`` is true if that is
    the row's own id. Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than the
    shingle width forms a single shingle. Null or blank text matches nothing. Duplicate rows get the same result.
    """
    grouped = _group_documents(docs, search, id_col, text_col)
    doc_id = col("doc.id")
    component_id = col("first.id")
    return grouped.select(
        doc_id.alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPath = ChosenPath(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the first row of each :func:`find_near_duplicates` group unchanged, deduplicated on id and text."""
    grouped = _group_documents(docs, search, id_col, text_col)
    keep_flags = grouped.groupBy(
        "doc", (col("doc") == col("first")).alias("stays")
    ).count()
    duplicates = keep_flags.filter(~col("stays") | (col("count") > 1)).drop("count")
    rows = join_broadcast_if_small(
        docs.select(pack_row(docs), document_key(id_col, text_col).alias("doc")),
        duplicates,
        ["doc"],
    )
    deduped = rows.filter("stays").dropDuplicates(["doc"])
    return unpack_row(rows.filter(col("stays").isNull()).unionByName(deduped))


def _group_documents(
    docs: DataFrame, search: ChosenPath, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc`` key and ``n_shingles``, and the key of the ``first`` document in its group."""
    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        valid_text_or_empty(text_col).alias("text"),
    )
    with workspace(docs.sparkSession, "near-copies") as save_result:
        signatures = materialize(_compute_signatures(texts, search), "signatures")
        distinct_sets = signatures.filter(col("member").isNotNull()).dropDuplicates(
            ["member"]
        )
        load = least(
            ceil(col("n_shingles") / _SHINGLES_PER_LOAD),
            lit(math.ceil(search.leaf_size / 8)),
        )
        sets = materialize(distinct_sets.withColumn("load", load), "shingle-sets")
        components = _Forest(sets, texts, search).components()

        rows = join_broadcast_if_small(
            signatures.drop("signature", "sketch"), components, ["member"]
        )
        rows = materialize(
            rows.withColumn("group", coalesce("group", "member")), "grouped"
        )
        groups = rows.groupBy("group").agg(
            F.min("doc").alias("first"), count("*").alias("size")
        )
        rows = join_broadcast_if_small(rows, groups.filter(col("size") > 1), ["group"])
        return save_result(
            rows.select("doc", "n_shingles", coalesce("first", "doc").alias("first"))
        )


def _compute_signatures(texts: DataFrame, search: ChosenPath) -> DataFrame:
    """Compute each document's ``n_shingles``, ``signature`` and ``member``, a 128-bit digest of its shingle set.

    The ``sketch`` holds the lowest byte of each MinHash value. Sketches match wherever signatures do, so prefiltering
    on them adds no false negatives and shuffles a quarter as much data to each leaf.
    """

    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(search.seed)
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], search.width)
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                pa.binary(),
            )
            signatures = [hasher.signature(s) if len(s) else None for s in sets]
            sketches = pa.array(
                [signature and signature[::4] for signature in signatures], pa.binary()
            )
            sizes = pa.array(map(len, sets), pa.int64())
            columns = [
                batch["doc"],
                sizes,
                digests,
                pa.array(signatures, pa.binary()),
                sketches,
            ]
            yield pa.record_batch(
                columns, ["doc", "n_shingles", "member", "signature", "sketch"]
            )

    schema = (
        texts.select("doc")
        .schema[:]
        .add("n_shingles", "long")
        .add("member", "binary")
        .add("signature", "binary")
    )
    return texts.mapInArrow(minhash_batches, schema.add("sketch", "binary"))


@dataclass(frozen=True, eq=False)
class _Forest:
    """Chosen-path trees over the distinct ``sets``, stored as rows of ``node``, ``member`` and current ``group``."""

    sets: DataFrame
    texts: DataFrame
    search: ChosenPath

    def components(self) -> DataFrame:
        """Return ``member`` and ``group`` for every set with at least one match.

        Branching never splits a large near-duplicate cluster. Oversized nodes are therefore first compared in random
        slices, which connects such a cluster, and branching continues only while many members lie outside a node's
        largest group. The same cluster skews every tree, so each set takes part in only a few slicing rounds. All
        oversized nodes are searched afterwards.
        """
        roots = explode(sequence(lit(1), lit(self.search.trees)))
        nodes = self._branch(self.sets.withColumn("node", roots)).select(
            "node", "member", "load"
        )
        node_stats = nodes.groupBy("node").agg(
            count("*").alias("members"), self._slices(F.sum("load")).alias("slices")
        )
        shared_nodes = join_broadcast_if_small(
            nodes,
            node_stats.filter(col("members") > 1).drop("members"),
            ["node"],
            "inner",
        )
        shared_nodes, metrics = materialize_with_metrics(
            shared_nodes, "nodes", crowded=count_if(col("slices") > 1)
        )
        groups = _components(self._links(_first_leaves(shared_nodes)))
        if not metrics["crowded"]:
            return groups

        # Branch again from the roots to find the members of oversized nodes without shuffling their signatures.
        members = join_broadcast_if_small(
            self.sets.select("member", "load", "signature"), groups, ["member"]
        )
        nodes = self._branch(
            members.withColumns({"group": coalesce("group", "member"), "node": roots})
        )
        oversized_nodes = (
            shared_nodes.filter(col("slices") > 1).select("node").distinct()
        )
        leaves = self._leaves(
            join_broadcast_if_small(nodes, oversized_nodes, ["node"], "left_semi")
        )
        return _components(groups.union(self._links(leaves)))

    def _branch(self, nodes: DataFrame) -> DataFrame:
        """Fan out each row to its node's children."""
        extra_prob, n_children = math.modf(100 / self.search.min_percent)
        node_hash = xxhash64("node", lit(self.search.seed))
        fan_out = int(n_children) + (
            pmod(node_hash, lit(2**20)) < extra_prob * 2**20
        ).cast("int")
        position = pmod(xxhash64(node_hash, "child"), lit(HASHES)).cast("int")
        child_id = xxhash64(
            node_hash, "child", substring("signature", 4 * position + 1, 4)
        )
        exploded = nodes.withColumn("child", explode(sequence(lit(1), fan_out)))
        return exploded.withColumn("node", child_id).drop("child")

    def _leaves(self, nodes: DataFrame) -> DataFrame:
        """Branch oversized nodes level by level, and partition the resulting leaves into tiles of bounded size.

        A node's tiles co-locate each member outside its largest group with every other member. At the maximum depth
        all nodes become leaves, however many such members they have, so no remaining pair is missed.
        """
        leaves = nodes.select("node", "member", "group").limit(0)
        for level in range(1, self.search.depth + 1):
            nodes = materialize(nodes, "nodes")
            groups = nodes.groupBy("node", "group").agg(F.sum("load").alias("load"))
            tile_grids = groups.groupBy("node").agg(
                F.max(struct("load", "group"))["group"].alias("largest"),
                self._slices(F.sum("load") - F.max("load")).alias("rows"),
                self._slices(F.sum("load")).alias("columns"),
            )
            is_leaf = (col("rows") == 1) | lit(level == self.search.depth)
            tile_grids, metrics = materialize_with_metrics(
                tile_grids.filter(col("rows") > 0), "shapes", open=count_if(~is_leaf)
            )
            with_grids = nodes.join(tile_grids, "node")
            leaves = leaves.union(_assign_tiles(with_grids.filter(is_leaf)))
            if not metrics["open"]:
                break
            nodes = self._branch(with_grids.filter(~is_leaf).select(*nodes.columns))
        return leaves

    def _links(self, leaves: DataFrame) -> DataFrame:
        """Compare all members of each leaf, prefiltering by sketch so that text is only joined in for candidates."""
        with workspace(leaves.sparkSession, "links") as save_result:
            sketches = self.sets.select("member", "sketch")
            candidates = _compare(leaves, sketches, self.search).withColumn(
                "node", xxhash64("node", "leader")
            )
            candidates = materialize(candidates, "promising")
            candidate_docs = self.sets.join(
                candidates.select("member").distinct(), "member"
            ).select("doc", "member")
            texts = (
                join_broadcast_if_small(self.texts, candidate_docs, ["doc"], "inner")
                .drop("doc")
                .dropDuplicates(["member"])
            )
            verified = _compare(candidates, texts.join(sketches, "member"), self.search)
            return save_result(verified.select("group", "leader").distinct())

    def _slices(self, load: Column) -> Column:
        return ceil(load / self.search.leaf_size)


def _member_slice_id(count_col: str) -> Column:
    return pmod(xxhash64("node", "member"), col(count_col))


def _first_leaves(nodes: DataFrame) -> DataFrame:
    """Return all small nodes, and each member's slice of its first few oversized nodes.

    Similar members mostly select the same oversized nodes.
    """
    is_oversized = col("slices") > 1
    node_rank = row_number().over(Window.partitionBy("member").orderBy("node"))
    sliced_nodes = (
        nodes.filter(is_oversized)
        .withColumn("place", node_rank)
        .filter(col("place") <= _SLICING_ROUNDS)
        .drop("place")
    )
    leaf_id = xxhash64("node", _member_slice_id("slices")).alias("node")
    return (
        nodes.filter(~is_oversized)
        .union(sliced_nodes)
        .select(leaf_id, "member", col("member").alias("group"))
    )


def _assign_tiles(nodes: DataFrame) -> DataFrame:
    """Replicate each member across one column of tiles, and also across one row if it is outside the largest group."""

    def index_range(count_col: str) -> Column:
        return sequence(lit(0).cast("long"), col(count_col) - 1)

    column_tiles = transform(
        index_range("rows"), lambda i: xxhash64("node", i, _member_slice_id("columns"))
    )
    row_tiles = transform(
        index_range("columns"), lambda j: xxhash64("node", _member_slice_id("rows"), j)
    )
    tiles = when(col("group") == col("largest"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    return nodes.select(explode(tiles).alias("node"), "member", "group")


def _components(edges: DataFrame) -> DataFrame:
    return connected_components(edges.toDF("a", "b")).toDF("member", "group")


def _compare(leaves: DataFrame, evidence: DataFrame, search: ChosenPath) -> DataFrame:
    """Merge similar groups within each node and return their rows of ``leaves`` with the merged group's ``leader``.

    ``evidence`` holds each member's ``sketch`` and, optionally, its ``text``. Nodes with identical members are
    deduplicated.
    """
    schema = pa.schema(
        {
            "node": pa.int64(),
            "member": pa.binary(),
            "group": pa.binary(),
            "leader": pa.binary(),
        }
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged_rows = []
        for node in _rebatch_by_node(batches):
            comparisons = [
                signature_comparison(
                    from_binary(node["sketch"])[0], min_matching_hashes
                )
            ]
            if "text" in node.schema.names:
                sets = [
                    s
                    for chunk in split_batches([node])
                    for s in shingle_sets(chunk["text"], search.width)
                ]
                comparisons.append(jaccard_comparison(sets, search.min_percent))
            encoded_groups = node["group"].dictionary_encode()
            old_labels = encoded_groups.indices.to_numpy()
            new_labels = merge_similar_groups(old_labels, *comparisons)
            if (old_labels != new_labels).any():
                rows = node.select(schema.names[:3]).append_column(
                    "leader", encoded_groups.dictionary.take(new_labels)
                )
                merged_rows += rows.filter(
                    np.isin(new_labels, new_labels[old_labels != new_labels])
                ).to_pylist()
            if len(merged_rows) >= _MEMBERS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(merged_rows, schema)
                merged_rows = []
        yield pa.RecordBatch.from_pylist(merged_rows, schema)
        pa.default_memory_pool().release_unused()

    min_matching_hashes = search.least_agreement
    member_lists = leaves.groupBy("node").agg(
        sort_array(collect_list(struct("member", "group"))).alias("members")
    )
    distinct_nodes = (
        member_lists.select("members")
        .distinct()
        .select(xxhash64("members").alias("node"), "members")
    )
    rows = distinct_nodes.select("node", inline("members")).join(evidence, "member")
    sorted_rows = rows.repartition("node").sortWithinPartitions("node")
    return sorted_rows.mapInArrow(
        compare_partition, "node long, member binary, group binary, leader binary"
    )


def _rebatch_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``node`` into one batch per node."""

    def iter_node_chunks() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            nodes, starts, sizes = np.unique(
                batch["node"].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(nodes, map(batch.slice, starts, sizes))

    for _, chunks in groupby(iter_node_chunks(), key=lambda item: item[0]):
        yield pa.concat_batches([chunk for _, chunk in chunks])
