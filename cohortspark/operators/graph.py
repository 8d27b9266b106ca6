"""Iterative graph traversal to arbitrary depth.

Each iteration is materialized to shared storage, so losing an executor recomputes at most one iteration.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, min_by, when, xxhash64

from cohortspark.operators.frames import union_all
from cohortspark.operators.skew import fan_out_join
from cohortspark.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

# Three jumps quadruple the distance each pointer covers, so a chain of a million edges takes ten iterations.
JUMPS_PER_PASS = 3
# Beyond this many iteration results, compact them into one table to keep query plans small.
MAX_UNIONS = 12
# Broadcast component mappings of up to this many nodes to avoid shuffling the edges twice.
MAX_BROADCAST_NODES = 50_000


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` pointers to find each ``node``'s ``root`` and ``hops``. Both are null if it reaches a cycle.

    Each node must appear once, and every parent must also be a node. Uses pointer jumping: when an
    iteration resolves no new nodes, all remaining nodes lead into cycles.
    """
    pointers = nodes.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, 0L, 1L) AS hops",
        "parent IS NULL AS done",
    )
    prev_unresolved_count = None
    while True:
        pointers, metrics = materialize_measured(pointers, open=count_if(~col("done")))
        if metrics["open"] in (0, prev_unresolved_count):
            return pointers.selectExpr(
                "node", "if(done, root, NULL) AS root", "if(done, hops, NULL) AS hops"
            )
        prev_unresolved_count = metrics["open"]
        unresolved = pointers.where("NOT done")
        targets = pointers.toDF("root", "_root", "_hops", "_done")
        for _ in range(JUMPS_PER_PASS):
            joined = unresolved.join(targets, "root")
            unresolved = joined.selectExpr(
                "node", "_root AS root", "hops + _hops AS hops", "_done AS done"
            )
        pointers = pointers.where("done").union(unresolved).hint("rebalance", "node")


def shortest_paths(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the minimum ``hops`` (at least one) from each ``source`` to every reachable ``target``.

    ``edges`` has ``src`` and ``dst`` columns; ``sources`` and ``targets`` have a ``node`` column. A non-source
    node with in-degree one is at a fixed offset from its upstream junction (a source, or a node with any other
    in-degree), so only junctions are searched. Lineage graphs have few junctions, and long chains between
    them add no search iterations.
    """
    edges = materialize(edges.select("src", "dst").dropna().distinct())
    sources = sources.select("node").dropna().distinct()
    targets = targets.select("node").dropna().distinct()
    node_occurrences = union_all(
        [
            edges.selectExpr("dst AS node", "src"),
            edges.selectExpr("src AS node"),
            sources.selectExpr("node", "true AS _source"),
        ]
    )
    unique_parent = when(
        (F.count("src") == 1) & (F.count("_source") == 0), F.min("src")
    )
    offsets = trace_to_roots(
        node_occurrences.groupBy("node").agg(unique_parent.alias("parent"))
    ).dropna()

    junction_in_edges = edges.join(
        offsets.where("hops = 0").selectExpr("node AS dst"), "dst", "left_semi"
    )
    links = junction_in_edges.join(
        offsets.withColumnRenamed("node", "src"), "src"
    ).groupBy("root", "dst")
    links = materialize(links.agg((F.min("hops") + 1).alias("_length")))
    junction_paths = _search_junctions(links, sources)

    target_offsets = offsets.join(targets, "node", "left_semi").selectExpr(
        "root", "node AS target", "hops AS _offset"
    )
    prefixes = union_all(
        [
            junction_paths,
            sources.selectExpr("node AS source", "node AS root", "0L AS hops"),
        ]
    )
    paths = fan_out_join(prefixes, target_offsets, "root", "source").withColumn(
        "hops", col("hops") + col("_offset")
    )
    return (
        paths.where("hops > 0")
        .groupBy("source", "target")
        .agg(F.min("hops").alias("hops"))
    )


def _search_junctions(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return candidate distances, including the shortest, from each ``source`` to each reachable junction ``root``.

    Only paths that improve on the best known distance are extended.
    """
    source_links = links.withColumnRenamed("root", "node").join(
        sources, "node", "left_semi"
    )
    frontier, frontier_size = materialize_with_count(
        source_links.selectExpr("node AS source", "dst AS root", "_length AS hops")
    )
    results = [frontier]
    while frontier_size:
        if len(results) > MAX_UNIONS:
            results = [materialize(union_all(results))]
        candidates = fan_out_join(frontier, links, "root", "source")
        candidates = candidates.selectExpr(
            "source", "dst AS root", "hops + _length AS _new"
        )
        distances = (
            union_all([candidates, *results])
            .groupBy("source", "root")
            .agg(F.min("_new").alias("_new"), F.min("hops").alias("_old"))
        )
        improved = distances.where("_new < _old OR _old IS NULL").selectExpr(
            "source", "root", "_new AS hops"
        )
        frontier, frontier_size = materialize_with_count(improved)
        results.append(frontier)
    return union_all(results)


def connected_components(edges: DataFrame, near: str = "src") -> DataFrame:
    """Return a ``component`` label for each ``node`` that ``edges`` (``src``, ``dst``) connects to another node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash
    node it is known to be connected to, which shrinks any graph by a constant fraction per iteration.
    Labels are then propagated back through the merges in reverse order. The first iteration batches edges
    by sorting on the ``near`` column; a good choice reduces later work, but any choice is correct.
    Once the remaining edges fit in one Arrow batch, a single task merges them all.
    """
    mappings = []
    max_batch_rows = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    edges, remaining = edges.where("src <> dst"), True
    while remaining:
        clustered = edges.hint("rebalance", near).sortWithinPartitions(near)
        mapping, node_count = materialize_with_count(
            _merge_locally(clustered, seed=len(mappings))
        )
        mappings.append(mapping)
        mapping = broadcast(mapping) if node_count <= MAX_BROADCAST_NODES else mapping
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(mapping.toDF(endpoint, "_into"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("_into", endpoint)
            )
        contracted = edges.where("src <> dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges, remaining = materialize_with_count(contracted.distinct())
        near = "src"
        if 0 < remaining <= max_batch_rows:
            mappings.append(
                materialize(
                    _merge_locally(
                        edges.coalesce(1), seed=len(mappings), as_one_batch=True
                    )
                )
            )
            break

    labels = mappings.pop()
    while mappings:
        relabelled = mappings.pop().join(
            labels.toDF("component", "_final"), "component", "left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return labels


def compute_component_labels(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``count - 1`` with the smallest node in their component, given edges from ``src`` to ``dst``.

    Uses vectorized union-find: attach each edge's larger root to its smaller root, then apply path compression.
    """
    parent = np.arange(count)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _merge_locally(
    edges: DataFrame, seed: int, as_one_batch: bool = False
) -> DataFrame:
    """Set each ``node``'s ``component`` to the lowest-hash node connected to it within any Arrow batch of edges."""

    def label_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in [pd.concat(batches)] if as_one_batch else batches:
            endpoint_codes, nodes = pd.factorize(
                pd.concat([batch["src"], batch["dst"]])
            )
            hashes = np.empty(len(nodes), np.int64)
            hashes[endpoint_codes] = np.concatenate(
                [batch["src_hash"], batch["dst_hash"]]
            )
            hash_order = np.argsort(hashes)
            nodes = nodes[hash_order]
            hashes = hashes[hash_order]
            labels = compute_component_labels(
                len(nodes), *np.argsort(hash_order)[endpoint_codes].reshape(2, -1)
            )
            yield pd.DataFrame(
                {"node": nodes, "leader": nodes[labels], "hash": hashes[labels]}
            )

    hash_columns = (
        xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_hash")
        for endpoint in ("src", "dst")
    )
    hashed = edges.select("src", "dst", *hash_columns)
    node_type = edges.schema["src"].dataType.simpleString()
    candidates = hashed.mapInPandas(
        label_batches, f"node {node_type}, leader {node_type}, hash bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "hash").alias("component"))
