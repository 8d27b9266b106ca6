"""Hard negative mining for contrastive training: find other-label candidates within a percentage range of a positive's score."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cohortspark.llm.kernels.heaps import TopKHeaps
from cohortspark.llm.kernels.kd_tree import largest_magnitude
from cohortspark.llm.kernels.strassen import inner_products
from cohortspark.llm.support.scores import (
    SCORE_SCHEMA,
    clamped,
    decode_scores,
    score_desc_order,
    encode_scores,
)
from cohortspark.llm.support.steps import materialize
from cohortspark.llm.support.vectors import is_finite, to_padded_matrix
from cohortspark.operators.ordering import top_rows
from cohortspark.session import get_shuffle_partitions

# Number of label hash buckets (the "lane" column). Positives are searched for within a bucket.
NUM_BUCKETS = 256
# Anchors and candidates per tile, sized so that the tile's scores fit in the CPU cache.
TILE_ANCHORS, TILE_CANDIDATES = 128, 1024

_MATCH_SCHEMA = f"anchor_id long, id long, {SCORE_SCHEMA}"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    task_rows: int = 8192,
) -> DataFrame:
    """Return the top ``negatives`` within the score ``window`` for each of an anchor's top ``positives``.

    Both inputs contain integer vectors, scored by their exact inner product with the anchor. Candidates are
    ranked by descending score, then ascending id. A positive has the anchor's label and a different id. A
    negative has a different label and a score within ``window``, an inclusive percentage range of the positive's
    score, so a positive that scores below zero has no negatives. The output columns are ``anchor_id``,
    ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Each task processes about ``task_rows`` anchors and as many candidates, regardless of label skew. It multiplies
    them tile by tile with Strassen's algorithm and maintains top-k heaps, which Spark then merges. One pass over
    matching labels finds the positives, and a second pass over all candidates fills a heap for each window.

    Rows with a null id, a null label or an incomplete vector are ignored. Rows are deduplicated by id, keeping
    the minimum (label, vector). Shorter vectors are zero-padded. Scores that overflow a long are ranked exactly
    and clamped only in the output. Other columns are dropped, and the result is empty if either input
    is empty.
    """
    if min(positives, negatives, task_rows) < 1 or window[0] > window[1]:
        raise ValueError(
            "all sizes are at least 1, and a window does not end before it begins"
        )

    def prepare_vectors(df: DataFrame) -> DataFrame:
        vector = col(vector_column).cast("array<long>")
        label = col(label_column)
        valid = df.filter(isnotnull(id_column) & label.isNotNull() & is_finite(vector))
        projected = valid.select(col(id_column).cast("long"), label, vector).toDF(
            "id", "label", "vector"
        )
        deduplicated = projected.groupBy("id").agg(
            F.min(struct("label", "vector")).alias("row")
        )
        deduplicated = deduplicated.selectExpr(
            "id", "string(row.label) AS label", "row.vector"
        )
        return materialize(
            deduplicated.withColumn("lane", pmod(F.hash("label"), lit(NUM_BUCKETS)))
        )

    anchors, candidates = prepare_vectors(anchors), prepare_vectors(candidates)
    counts = _count_rows_per_bucket(anchors, candidates)

    positive_matches = _cross_blocks_with_shards(
        anchors,
        candidates,
        counts,
        task_rows,
        partial(_positive_heaps, size=positives),
        _MATCH_SCHEMA,
    )
    top_positives = top_rows(
        positive_matches, [*score_desc_order(), "id"], positives, ["anchor_id"]
    )
    positives_by_anchor = top_positives.groupBy("anchor_id").agg(
        collect_list(struct("id", "score", "wide_score")).alias("positives")
    )
    anchors_with_positives = anchors.join(
        materialize(positives_by_anchor).withColumnRenamed("anchor_id", "id"), "id"
    )

    single_bucket_inputs = (
        side.withColumn("lane", lit(0)) for side in (anchors_with_positives, candidates)
    )
    find_negatives = partial(_top_negatives_in_window, size=negatives, window=window)
    schema = f"{_MATCH_SCHEMA}, positive_id long, above long"
    negative_matches = _cross_blocks_with_shards(
        *single_bucket_inputs,
        counts.sum(axis=1, keepdims=True),
        task_rows,
        find_negatives,
        schema,
    )
    return top_rows(
        negative_matches,
        [*score_desc_order(), "id"],
        negatives,
        ["anchor_id", "positive_id"],
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "row_no AS rank",
        "id AS negative_id",
        "above AS positive_score",
        "score AS negative_score",
    )


def _count_rows_per_bucket(anchors: DataFrame, candidates: DataFrame) -> np.ndarray:
    """Return per-bucket row counts, with anchors in row 0 and candidates in row 1."""
    counts = np.zeros((2, NUM_BUCKETS), np.int64)
    combined = anchors.selectExpr("0 AS side", "lane").union(
        candidates.selectExpr("1 AS side", "lane")
    )
    for side, bucket, count in combined.groupBy("side", "lane").count().collect():
        counts[side, bucket] = count
    return counts


def _cross_blocks_with_shards(
    anchors: DataFrame,
    candidates: DataFrame,
    counts: np.ndarray,
    task_rows: int,
    find_matches: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash each bucket's anchors into blocks and candidates into shards, and run ``find_matches`` on every block-shard pair."""
    num_blocks, num_shards = (
        get(lit(split_counts.tolist()), col("lane"))
        for split_counts in -(-counts // task_rows)
    )

    def replicate_and_group(
        df: DataFrame, hash_column: str, replica_column: str
    ) -> DataFrame:
        split_counts = {"block": num_blocks, "shard": num_shards}
        assigned = df.filter((num_blocks > 0) & (num_shards > 0)).withColumn(
            hash_column, pmod(xxhash64("id"), split_counts[hash_column])
        )
        replicated = assigned.withColumn(
            replica_column,
            explode(sequence(lit(0).cast("long"), split_counts[replica_column] - 1)),
        )
        # Fix the partition count, since AQE would coalesce partitions that are small in bytes but expensive to compute.
        repartitioned = replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "lane", "block", "shard"
        )
        return repartitioned.groupBy("lane", "block", "shard")

    def process_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return find_matches(block, shard.sort_by("id"))

    return (
        replicate_and_group(anchors, "block", "shard")
        .cogroup(replicate_and_group(candidates, "shard", "block"))
        .applyInArrow(process_cogroup, schema)
    )


def _score_tiles(
    block: pa.Table, shard: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the anchor offset, candidate ids, score matrix and same-label mask for each tile."""
    if not (len(block) and len(shard)):
        return
    combined = pa.concat_tables(
        [side.select(["vector", "label"]) for side in (block, shard)]
    )
    vectors = to_padded_matrix(combined["vector"])
    labels = combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    (left, right), (left_labels, right_labels) = np.split(
        vectors, [len(block)]
    ), np.split(labels, [len(block)])
    ids = shard["id"].to_numpy()
    for offset in range(0, len(left), TILE_ANCHORS):
        rows = slice(offset, offset + TILE_ANCHORS)
        for columns in (
            slice(start, start + TILE_CANDIDATES)
            for start in range(0, len(right), TILE_CANDIDATES)
        ):
            operands = left[rows], right[columns]
            # Fall back to Python integers when scores could overflow int64.
            if (
                vectors.shape[1]
                * largest_magnitude(operands[0])
                * largest_magnitude(operands[1])
                >= 2**62
            ):
                operands = (operand.astype(object) for operand in operands)
            yield offset, ids[columns], inner_products(*operands), left_labels[
                rows, None
            ] == right_labels[columns]


def _positive_heaps(block: pa.Table, shard: pa.Table, size: int) -> pa.Table:
    heaps = TopKHeaps(len(block), size)
    anchor_ids = block["id"].to_numpy()
    for offset, ids, scores, same_label in _score_tiles(block, shard):
        heaps.offer(
            offset,
            scores,
            ids,
            same_label & (anchor_ids[offset : offset + len(scores), None] != ids),
        )
    heap_indices, ids, scores = heaps.entries()
    return pa.table(
        {
            "anchor_id": anchor_ids[heap_indices],
            "id": pa.array(ids, pa.int64()),
            **encode_scores(scores),
        }
    )


def _top_negatives_in_window(
    block: pa.Table, shard: pa.Table, size: int, window: tuple[int, int]
) -> pa.Table:
    positive_lists = block["positives"].combine_chunks()
    anchor_rows = pc.list_parent_indices(positive_lists).to_numpy()
    positives = positive_lists.flatten()
    positive_scores = np.array(
        decode_scores(positives.field("score"), positives.field("wide_score")), object
    )
    bounds = np.array(
        [-(-window[0] * positive_scores // 100), window[1] * positive_scores // 100]
    )
    clamped_bounds = np.frompyfunc(clamped, 1, 1)(bounds).astype(np.int64)

    heaps = TopKHeaps(len(positives), size)
    for offset, ids, scores, same_label in _score_tiles(block, shard):
        windows = slice(*anchor_rows.searchsorted([offset, offset + len(scores)]))
        lower, upper = (bounds if scores.dtype == object else clamped_bounds)[
            :, windows, None
        ]
        rows = anchor_rows[windows] - offset
        scores = scores[rows]
        heaps.offer(
            windows.start,
            scores,
            ids,
            ~same_label[rows] & (scores >= lower) & (scores <= upper),
        )

    heap_indices, ids, scores = heaps.entries()
    match_columns = {
        "anchor_id": block["id"].take(anchor_rows[heap_indices]),
        "id": pa.array(ids, pa.int64()),
    }
    positive_columns = {
        "positive_id": positives.field("id").take(heap_indices),
        "above": positives.field("score").take(heap_indices),
    }
    return pa.table(match_columns | encode_scores(scores) | positive_columns)
