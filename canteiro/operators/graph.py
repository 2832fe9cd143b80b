"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared scratch storage, which truncates lineage and limits recomputation after an
executor failure to one iteration. There is no limit on graph depth or size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from canteiro.arguments import require_at_least
from canteiro.operators.merge import union_all
from canteiro.operators.skew import join_salted
from canteiro.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges`` (``a``, ``b``), ignoring self-loops.

    Each component is labelled with one of its nodes. The graph is contracted iteratively: each task finds the
    components within its partition, each node maps to its best-ranked representative across partitions, and edges
    that become self-loops are dropped. Ranks are hashes reseeded every iteration, as in Bögeholz et al., "In-database
    connected component analysis" (ICDE 2020), so long chains shrink by a constant factor. Edges of high-degree nodes
    are distributed across tasks like any others. The final iteration runs once the remaining edges fit in one task.
    """
    require_at_least(1, edges_per_task=edges_per_task)
    empty_result = edges.select(
        col("a").alias("node"), col("a").alias("component")
    ).limit(0)
    schema = empty_result.schema.toNullable()
    mappings: list[DataFrame] = []
    for step in count():
        non_loop_edges = edges.filter(col("a") != col("b"))
        distinct_edges = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        edges, metrics = materialize_with_metrics(
            distinct_edges, "edges", edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        ranked = edges.withColumns(
            {f"rank_{endpoint}": xxhash64(endpoint, lit(step)) for endpoint in "ab"}
        )
        if metrics["edges"] <= edges_per_task:
            mappings.append(
                materialize(
                    ranked.coalesce(1).mapInArrow(_find_local_representatives, schema),
                    "leaders",
                )
            )
            break
        partitioned = ranked.repartitionByRange(
            math.ceil(metrics["edges"] / edges_per_task), "a", "b"
        )
        candidates = partitioned.mapInArrow(_find_local_representatives, schema)
        representative = min_by(
            "component", struct(xxhash64("component", lit(step)), "component")
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(representative.alias("component")),
                "leaders",
            )
        )
        edges = _relabel(
            _relabel(edges, "a", mappings[-1], edges), "b", mappings[-1], edges
        )

    components = mappings.pop() if mappings else empty_result
    for mapping in reversed(mappings):
        components = materialize(
            _relabel(mapping, "component", components, mapping), "components"
        )
    return components


def follow_links(links: DataFrame) -> DataFrame:
    """Follow ``next`` pointers from each ``node``, returning its terminal node (``end``) and the distance (``hops``).

    Each node has at most one ``next``, and every non-null ``next`` must be a node. Both results are null if the path
    enters a cycle. Pointer jumping doubles the distance covered in each iteration, so once an iteration resolves no
    paths, only cyclic ones remain.
    """
    terminal_nodes = links.filter(col("next").isNull())
    terminals = terminal_nodes.select(
        "node", col("node").alias("end"), lit(0).cast("long").alias("hops")
    )
    first_hops = links.filter(col("next").isNotNull()).select(
        "node", col("next").alias("end")
    )
    paths = join_salted(
        first_hops, terminals.select("end", lit(True).alias("done")), ["end"]
    ).fillna(False, ["done"])
    paths = paths.withColumn("hops", lit(1).cast("long"))
    resolved_parts: list[DataFrame] = []
    while True:
        paths, metrics = materialize_with_metrics(
            paths, "walks", done=count_if("done"), walks=F.count("*")
        )
        unresolved = paths.filter(~col("done"))
        known_paths = union_all([*resolved_parts, paths])
        resolved_parts.append(paths.filter("done"))
        if metrics["done"] in (0, metrics["walks"]):
            resolved = terminals.unionByName(union_all(resolved_parts).drop("done"))
            return resolved.unionByName(
                unresolved.select("node"), allowMissingColumns=True
            )
        jumps = known_paths.select(
            col("node").alias("end"), struct("end", "hops", "done").alias("onward")
        )
        paths = join_salted(unresolved, jumps, ["end"], "inner").select(
            "node",
            "onward.end",
            (col("hops") + col("onward.hops")).alias("hops"),
            "onward.done",
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and minimum ``depth`` for all distinct nodes connected through directed ``edges``.

    Uses path doubling: once all paths up to length n are known, any longer one up to 2n starts with a shortest path of
    exactly length n. Each iteration therefore extends only those paths and stores only newly discovered pairs.
    """
    pair_cols = ["source", "target"]
    paths = (
        edges.filter(col("source") != col("target"))
        .select(*pair_cols)
        .distinct()
        .withColumn("depth", lit(1))
    )
    parts: list[DataFrame] = []
    for max_depth in (2**step for step in count()):
        at_max_depth = col("depth") == max_depth
        paths, metrics = materialize_with_metrics(
            paths, "paths", longest=count_if(at_max_depth)
        )
        parts.append(paths)
        known_paths = union_all(parts)
        if not metrics["longest"]:
            return known_paths
        frontier = paths.filter(at_max_depth).select(
            "source", col("target").alias("via")
        )
        extended = join_salted(
            frontier, known_paths.withColumnRenamed("source", "via"), ["via"], "inner"
        )
        candidates = extended.filter(col("source") != col("target")).withColumn(
            "depth", col("depth") + max_depth
        )
        shortest = (
            known_paths.unionByName(candidates.drop("via"))
            .groupBy(*pair_cols)
            .agg(F.min("depth").alias("depth"))
        )
        paths = shortest.filter(col("depth") > max_depth)


def _relabel(
    df: DataFrame, column: str, mapping: DataFrame, keyed_like: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative from ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        col("node").alias(column), col("component").alias("_leader")
    )
    joined = join_salted(df, lookup, [column], keyed_like=keyed_like)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in one partition's edges to the best-ranked node of its partition-local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pc.dictionary_encode(
        pa.concat_arrays(edges["a"].chunks + edges["b"].chunks)
    )
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(nodes), np.int64)
    ranks[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    nodes, (a, b) = nodes.take(rank_order), np.split(np.argsort(rank_order)[codes], 2)

    parent = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        a, b = parent[a], parent[b]
    yield from pa.table({"node": nodes, "component": nodes.take(parent)}).to_batches(
        100_000
    )
