"""Similarity join of documents on the Jaccard similarity of their word shingles, using a MinHash LSH forest."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.kernels.arrays import run_bounds
from cohortspark.llm.kernels.lsh_forest import LshForest
from cohortspark.llm.kernels.shingles import (
    minhash,
    shingle_hashes,
    shingle_sets,
    jaccard_similarities,
)
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support import classes
from cohortspark.llm.support.batches import (
    map_batches,
    map_whole_groups,
    numbers,
    batched_text_udf,
)
from cohortspark.llm.support.rows import join_results, digest, null_safe_id, text_bytes
from cohortspark.llm.support.steps import materialize, materialize_with_metrics
from cohortspark.operators.graph import connected_components
from cohortspark.session import get_shuffle_partitions

# Approximate upper limits on the texts and bytes per block. A task compares one pair of blocks (a tile) at a time.
BLOCK_TEXTS = 256
BLOCK_BYTES = 2 << 20
# Comparison groups with more blocks than this are oversized and are first split by an exact prefix filter.
SMALL_GROUP_MAX_BLOCKS = 4
# The prefix filter takes over a dozen shuffles, which cost each task more than comparing this many tiles directly.
FILTER_COST_IN_TILES = 4
_DIGIT_BYTES = 4


def link_similar_documents(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int
) -> DataFrame:
    """Add ``n_links``, the number of other similar rows, and ``class_id``, the minimum id in the row's cluster.

    Rows are similar if the exact Jaccard similarity of their shingles is at least the forest's threshold.
    Clusters are the connected components of these links. ``options`` are passed to :func:`cluster_texts`.

    Words are split on ASCII whitespace and compared without normalization. A text shorter than a shingle
    counts as one shingle, so all texts without words, including nulls, form one cluster. Duplicate rows link
    to each other. A cluster whose ids are all null has a null ``class_id``. Texts are never truncated, other
    columns are preserved, and empty input produces empty output.
    """
    clusters_df = materialize(
        cluster_texts(docs, forest, id_column, text_column, **options).drop("leads")
    )
    return join_results(docs, {"digest": digest(text_bytes(text_column))}, clusters_df)


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int
) -> DataFrame:
    """Keep exactly one row, the one with the minimum id, from each :func:`link_similar_documents` cluster."""
    representatives_df = materialize(
        cluster_texts(docs, forest, id_column, text_column, **options)
        .filter("leads")
        .select("digest")
    )
    keyed_df = docs.select(
        digest(text_bytes(text_column)), null_safe_id(id_column), struct("*")
    )
    deduplicated_df = (
        keyed_df.toDF("digest", "id", "row")
        .groupBy("digest")
        .agg(min_by("row", "id").alias("row"))
    )
    return deduplicated_df.join(representatives_df, "digest").select("row.*")


def cluster_texts(
    docs: DataFrame,
    forest: LshForest,
    id_column: str,
    text_column: str,
    shingle_words: int = 5,
    seed: int = 0,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the cluster of each distinct text, keyed by digest.

    Exact duplicates are aggregated first. Similar pairs are summarized within each task and never shuffled.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_signatures(array: pa.Array) -> pa.Array:
        signatures = minhash(
            Texts.of(array), shingle_words, forest.trees * forest.depth, seed
        ).view(np.uint8)
        return Texts(
            signatures.ravel(), np.arange(len(array) + 1) * signatures.shape[1]
        ).arrow()

    text = text_bytes(text_column)
    texts_df = docs.select(
        digest(text).alias("digest"),
        null_safe_id(id_column).alias("id"),
        text.alias("text"),
    )
    signatures_df = texts_df.withColumns(
        {
            "bytes": length("text"),
            "signature": batched_text_udf(compute_signatures, "binary")("text"),
        }
    )
    grouped_by_text = signatures_df.groupBy("digest", "bytes", "signature")
    contents = materialize(
        grouped_by_text.agg(count("*").alias("copies"), F.min("id").alias("first_id"))
    )

    def split_oversized_groups(oversized_df: DataFrame) -> DataFrame:
        member_texts_df = (
            texts_df.drop("id")
            .join(oversized_df, "digest", "left_semi")
            .dropDuplicates(["digest"])
        )
        return _circles(member_texts_df, forest.threshold, shingle_words)

    assignments_df = _assign_comparison_groups(
        contents, _match_prefixes(contents, forest), block_texts, split_oversized_groups
    )
    candidates_df = (
        texts_df.drop("id").dropDuplicates(["digest"]).join(assignments_df, "digest")
    )
    candidates_df = candidates_df.select("*", inline("visits")).drop("visits")
    tiles_df = classes.into_tiles(
        candidates_df, "home", pmod(xxhash64("digest"), "blocks"), col("blocks")
    )

    def verify_candidates(batch: pa.RecordBatch) -> Iterator[dict]:
        yield classes.summarize_links(
            batch, *_similar_pairs(batch, forest, shingle_words)
        )

    summaries_df = materialize(
        map_whole_groups(
            tiles_df, "tile", verify_candidates, classes.LINK_SUMMARY_SCHEMA
        )
    )
    return classes.label_clusters(
        contents, classes.find_linked_components(summaries_df), summaries_df
    )


def _match_prefixes(contents: DataFrame, forest: LshForest) -> DataFrame:
    """Return the ``node`` each ``digest`` shares with others in a ``tree``, and its comparison group (``home``).

    The forest is stored as one sorted, range-partitioned table, so a large node can span as many tasks as needed.
    """

    def match_batch(batch: pa.RecordBatch) -> dict:
        digits = Texts.of(batch["label"]).data.view(np.uint32).reshape(len(batch), -1)
        labels = np.column_stack([batch["tree"].to_numpy().astype(np.uint32), digits])
        row_indices, nodes, group_ids = forest.match(
            labels, Texts.of(batch["digest"]).data.view(np.int64)[::2]
        )
        return {
            "digest": batch["digest"].take(row_indices),
            "tree": batch["tree"].take(row_indices),
            "node": nodes,
            "home": group_ids,
        }

    label_bytes = forest.depth * _DIGIT_BYTES
    labels = F.array(
        *(
            substring("signature", 1 + tree * label_bytes, label_bytes)
            for tree in range(forest.trees)
        )
    )
    sort_columns = ["tree", "label", "digest"]
    leaves_df = contents.select(posexplode(labels), "digest").toDF(*sort_columns)
    sorted_leaves_df = leaves_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return map_batches(
        sorted_leaves_df, match_batch, "digest binary, tree int, node long, home long"
    )


def _assign_comparison_groups(
    contents: DataFrame,
    matches_df: DataFrame,
    block_texts: int,
    split_oversized_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each candidate's ``nodes`` and comparison groups (``visits``), with the number of ``blocks`` per group."""

    def compute_group_sizes(candidates_df: DataFrame) -> tuple[DataFrame, int]:
        """Return the group memberships with their group sizes, and the total tile count of the oversized groups."""
        memberships_df = candidates_df.select(
            "digest", "bytes", explode(array_distinct("nodes.home")).alias("home")
        )
        block_count = least(
            ceil(greatest(count("*") / block_texts, F.sum("bytes") / BLOCK_BYTES)),
            count("*"),
        )
        groups_df = memberships_df.groupBy("home").agg(
            count("*").alias("visitors"), block_count.alias("blocks")
        )
        tile_count = when(
            col("blocks") > SMALL_GROUP_MAX_BLOCKS, expr("blocks * (blocks + 1) DIV 2")
        )
        groups_df, metrics = materialize_with_metrics(
            groups_df.filter("visitors > 1"), tiles=F.sum(tile_count)
        )
        return memberships_df.join(groups_df, "home"), metrics["tiles"] or 0

    nodes_df = matches_df.groupBy("digest").agg(
        collect_list(struct("tree", "node", "home")).alias("nodes")
    )
    candidates_df = materialize(
        nodes_df.join(contents.select("digest", "bytes", "copies"), "digest")
    )
    sized_memberships_df, oversized_tile_count = compute_group_sizes(candidates_df)
    if oversized_tile_count > FILTER_COST_IN_TILES * get_shuffle_partitions(
        contents.sparkSession
    ):
        oversized_df = (
            sized_memberships_df.filter(col("blocks") > SMALL_GROUP_MAX_BLOCKS)
            .groupBy("digest")
            .agg(collect_list("home").alias("crowded"))
        )
        oversized_df = materialize(oversized_df)
        with_components_df = candidates_df.join(
            oversized_df.join(split_oversized_groups(oversized_df), "digest", "left"),
            "digest",
            "left",
        )

        def reassign_group(node: Column) -> Column:
            subgroup_id = xxhash64(node["home"], coalesce("circle", "digest"))
            group_id = when(
                array_contains("crowded", node["home"]), subgroup_id
            ).otherwise(node["home"])
            return node.withField("home", group_id)

        candidates_df = materialize(
            with_components_df.withColumn(
                "nodes", transform("nodes", reassign_group)
            ).select(*candidates_df.columns)
        )
        sized_memberships_df, _ = compute_group_sizes(candidates_df)
    assignments_df = sized_memberships_df.groupBy("digest").agg(
        collect_list(struct("home", "blocks")).alias("visits")
    )
    return assignments_df.join(candidates_df.drop("bytes"), "digest")


def _circles(texts_df: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Return the connected component (``circle``) of each ``digest`` that may be similar to another.

    Similar texts are always in the same component. Uses the prefix filter of Xiao, Wang, Lin and Yu (2008):
    with shingles sorted by ascending document frequency, the first one that two similar texts share is in the
    probing prefix of both, and in the shorter indexing prefix of the smaller text. Boilerplate shingles are
    frequent, so pages that share only a template stay in separate components.
    """

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        row_indices, hashes = shingle_hashes(Texts.of(batch["text"]), shingle_words)
        return {
            "digest": batch["digest"].take(row_indices),
            "size": np.bincount(row_indices)[row_indices],
            "shingle": hashes,
        }

    def is_in_prefix(min_overlap_ratio: float) -> Column:
        """Check whether a shingle and those after it make up at least ``min_overlap_ratio`` of the text's shingles."""
        return col("shared") - col("pos") >= col("size") * (min_overlap_ratio - 1e-9)

    shingles_df = materialize(
        map_batches(texts_df, explode_shingles, "digest binary, size int, shingle long")
    )
    shared_shingles_df = shingles_df.join(
        materialize(shingles_df.groupBy("shingle").count().filter("count > 1")),
        "shingle",
    )
    ranked_shingles = sort_array(collect_list(struct("count", "shingle")))[
        "shingle"
    ].alias("ranked")
    ranked_df = shared_shingles_df.groupBy("digest", "size").agg(
        ranked_shingles, count("*").alias("shared")
    )
    positions_df = ranked_df.select(
        "digest", "size", "shared", posexplode("ranked").alias("pos", "shingle")
    )
    in_index_prefix = is_in_prefix(2 * threshold / (1 + threshold)).alias("very_early")
    probe_prefix_df = materialize(
        positions_df.filter(is_in_prefix(threshold)).select(
            "digest", "shingle", in_index_prefix
        )
    )
    representatives_df = materialize(
        probe_prefix_df.filter("very_early")
        .groupBy("shingle")
        .agg(F.min("digest").alias("src"))
    )
    edges_df = materialize(
        probe_prefix_df.join(representatives_df, "shingle")
        .selectExpr("src", "digest AS dst")
        .distinct()
    )
    return connected_components(edges_df).selectExpr(
        "node AS digest", "component AS circle"
    )


def _similar_pairs(
    batch: pa.RecordBatch, forest: LshForest, shingle_words: int
) -> np.ndarray:
    """Return the row indices of the similar pairs in each tile.

    To avoid duplicates, a pair counts only in the comparison group of the first tree in which it matches.
    """
    tiles, sides, group_ids = numbers(batch, "tile", "side", "home")
    row_indices = pc.list_parent_indices(batch["nodes"]).to_numpy()
    trees, shared_nodes, node_group_ids = numbers(
        batch["nodes"].flatten(), "tree", "node", "home"
    )
    # Use the row index as a unique placeholder for trees in which the row shares no node.
    nodes = np.repeat(np.arange(len(batch))[:, None], forest.trees, axis=1)
    in_current_group = np.zeros(nodes.shape, bool)
    nodes[row_indices, trees], in_current_group[row_indices, trees] = (
        shared_nodes,
        node_group_ids == group_ids[row_indices],
    )
    shingles, offsets = shingle_sets(Texts.of(batch["text"]), shingle_words)

    pairs = [np.empty((2, 0), np.int64)]
    for start, stop in pairwise(run_bounds(tiles)):
        left, right, pair_mask = classes.tile_pairs(sides[start:stop])
        node_matches = nodes[start + left, None] == nodes[start + right]
        pair_mask &= (
            node_matches.any(axis=2)
            & in_current_group[start + left[:, None], node_matches.argmax(axis=2)]
        )
        if pair_mask.any():
            sizes = np.diff(offsets[start : stop + 1])
            pair_mask &= (
                jaccard_similarities(
                    shingles[offsets[start] : offsets[stop]], sizes, left, right
                )
                >= forest.threshold
            )
            left_indices, right_indices = np.nonzero(pair_mask)
            pairs.append(start + np.stack([left[left_indices], right[right_indices]]))
    return np.concatenate(pairs, axis=1)
