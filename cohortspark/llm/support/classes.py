"""Blockwise pair comparison within groups, and clustering of the linked duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sign,
    struct,
    xxhash64,
    zeroifnull,
)

from cohortspark.llm.support.rows import original_id
from cohortspark.llm.support.steps import materialize
from cohortspark.operators.graph import connected_components, compute_component_labels
from cohortspark.operators.skew import adaptive_skew_join

# Per-task output for each linked digest: the number of rows it links to, and a representative of its component.
LINK_SUMMARY_SCHEMA = "digest binary, links long, leader binary"


def into_tiles(
    rows: DataFrame, group: str, block: Column, partner_blocks: Column
) -> DataFrame:
    """Replicate each row to every ``tile`` that pairs its ``block`` with one of its group's first ``partner_blocks``.

    ``side`` is 0 when a block is paired with itself. Otherwise it is -1 or 1 to distinguish the two blocks.
    """
    replicated = rows.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(0), partner_blocks - 1))
    )
    tile = xxhash64(group, least("block", "partner"), greatest("block", "partner"))
    side = sign(col("block") - col("partner")).cast("byte")
    return replicated.withColumns({"tile": tile, "side": side}).drop("block", "partner")


def tile_pairs(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each candidate pair once."""
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    return left, right, (sides[0] != 0) | (left[:, None] < right)


def summarize_links(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict:
    """Aggregate linked pairs into one row per linked member. ``members`` must have ``digest`` and ``copies`` columns."""
    copies = members["copies"].to_numpy()
    link_counts = np.zeros(len(members), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    linked_rows = np.flatnonzero(link_counts)
    digests = members["digest"]
    representatives = compute_component_labels(len(members), left, right)[linked_rows]
    return {
        "digest": digests.take(linked_rows),
        "links": link_counts[linked_rows],
        "leader": digests.take(representatives),
    }


def find_linked_components(summaries: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each linked ``digest``, given materialized link summaries."""
    edges = summaries.selectExpr("leader AS src", "digest AS dst")
    return connected_components(edges).withColumnRenamed("node", "digest")


def label_clusters(
    contents: DataFrame, components: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return ``n_links``, ``class_id`` and ``leads`` (true for the lowest id in a cluster) for each ``digest``.

    ``contents`` provides ``copies`` and ``first_id`` for every digest.
    """
    contents = contents.select("digest", "copies", "first_id")
    members = materialize(
        components.join(contents, "digest").join(
            summaries.groupBy("digest").sum("links"), "digest"
        )
    )
    representatives = members.groupBy("component").agg(
        F.min(struct("first_id", "digest")).alias("leader")
    )
    linked = adaptive_skew_join(members, representatives, "component").select(
        "digest", col("sum(links)").alias("links"), "leader"
    )
    return contents.join(linked, "digest", "left").select(
        "digest",
        (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        original_id(coalesce("leader.first_id", "first_id")).alias("class_id"),
        (coalesce("leader.digest", "digest") == col("digest")).alias("leads"),
    )
