"""Exact top-k search by integer inner product, with a KD-tree for each shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from cohortspark.llm.kernels.kd_tree import KdTree, largest_magnitude
from cohortspark.llm.support.scores import (
    MIN_LONG,
    SCORE_SCHEMA,
    score_desc_order,
    encode_scores,
)
from cohortspark.llm.support.steps import materialize, materialize_with_count
from cohortspark.llm.support.vectors import is_finite, to_padded_matrix
from cohortspark.operators.ordering import top_rows
from cohortspark.session import get_shuffle_partitions

_QUERY_KEY = ["query_id", "version"]
_HIT_COLUMNS = [*_QUERY_KEY, "id", "score", "wide_score"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Cast each element to double, multiply by ``scale`` and round down. Return null for a non-finite vector."""
    vector = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    return when(
        is_finite(vector), transform(vector, lambda value: floor(value * scale))
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top ``k`` candidates by ``score`` for each ``query_id``, with their ``rank``. Ties go to the lower id.

    Both inputs must contain integer vectors, e.g. from :func:`quantize`. Candidates are hash-partitioned into
    shards and queries into blocks, and each task searches one shard's tree for one block. Each query first
    searches a single shard. Its ``k``-th score there is the lower bound for pruning tree nodes in all other shards.
    Each shard is replicated per block and each block per shard, so equal sizes minimize the shuffle.

    Rows with a null id or an invalid vector are ignored, and a query never matches a candidate with its own id.
    Shorter vectors are zero-padded. Duplicate candidates are kept, while duplicate queries are deduplicated.
    Scores that overflow a long are ranked exactly and clamped only in the output. Other columns are dropped,
    and the result is empty if either input is empty.
    """
    if min(k, shard_rows, block_queries, leaf_size) < 1:
        raise ValueError("k and all sizes are at least 1")

    def deduplicate_vectors(df: DataFrame) -> tuple[DataFrame, int]:
        vector = col(vector_column).cast("array<long>")
        valid_df = df.filter(isnotnull(id_column) & is_finite(vector))
        hashed_df = valid_df.select(
            col(id_column).cast("long"), xxhash64(vector), vector
        )
        return materialize_with_count(
            hashed_df.toDF("id", "version", "vector")
            .groupBy("id", "version", "vector")
            .count()
        )

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        *keys, scores = _search_shard(query_table, candidate_table, k, leaf_size)
        return pa.table(
            dict(zip(_HIT_COLUMNS, np.array(keys, np.int64)))
            | encode_scores(scores.tolist())
        )

    def select_top_hits(hits: DataFrame) -> DataFrame:
        return top_rows(hits, [*score_desc_order(), "id"], k, _QUERY_KEY)

    (points, point_count), (query_df, query_count) = deduplicate_vectors(
        candidates
    ), deduplicate_vectors(queries)
    num_shards = max(1, math.ceil(point_count / shard_rows))
    primary_shard = pmod(xxhash64("id", "version"), lit(num_shards))
    points = points.withColumn("shard", primary_shard)
    query_df = query_df.select(
        col("id").alias("query_id"), "version", "vector", primary_shard.alias("home")
    )

    def search_shards(routed_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(1, math.ceil(queries_per_shard / block_queries))
        sides = (
            routed_queries.withColumn(
                "block", pmod(xxhash64("version", "query_id"), lit(num_blocks))
            ),
            points.withColumn(
                "block", explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
            ),
        )
        # Use a fixed partition count, since AQE would coalesce partitions that are small but compute-heavy.
        left, right = (
            side.repartition(
                get_shuffle_partitions(side.sparkSession), "shard", "block"
            )
            for side in sides
        )
        cogrouped = left.groupBy("shard", "block").cogroup(
            right.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_cogroup, f"query_id long, version long, id long, {SCORE_SCHEMA}"
        )

    initial_queries = query_df.withColumns(
        {"shard": col("home"), "floor": lit(MIN_LONG)}
    )
    initial_hits = materialize(
        select_top_hits(search_shards(initial_queries, query_count / num_shards))
    )
    lower_bounds = initial_hits.filter(col("row_no") == k).select(*_QUERY_KEY, "score")
    bounded_df = query_df.join(lower_bounds, _QUERY_KEY, "left").withColumn(
        "floor", coalesce("score", lit(MIN_LONG))
    )
    fanout_df = bounded_df.withColumn(
        "shard", explode(sequence(lit(0).cast("long"), lit(num_shards - 1)))
    )
    hits = initial_hits.select(*_HIT_COLUMNS).union(
        search_shards(fanout_df.filter("shard <> home").drop("score"), query_count)
    )
    return select_top_hits(hits).select(
        "query_id", col("row_no").alias("rank"), col("id").alias(id_column), "score"
    )


def _search_shard(
    query_table: pa.Table, candidate_table: pa.Table, k: int, leaf_size: int
) -> np.ndarray:
    if not (len(query_table) and len(candidate_table)):
        return np.empty((len(_HIT_COLUMNS), 0), np.int64)
    points = to_padded_matrix(
        candidate_table["vector"], to_padded_matrix(query_table["vector"]).shape[1]
    )
    queries = to_padded_matrix(query_table["vector"], points.shape[1])
    row_indices = np.repeat(
        np.arange(len(candidate_table)),
        np.minimum(candidate_table["count"].to_numpy(), k),
    )
    tree = KdTree(
        points[row_indices],
        candidate_table["id"].to_numpy()[row_indices],
        leaf_size,
        largest_magnitude(queries),
    )
    query_ids, versions, lower_bounds = (
        query_table[name].to_numpy() for name in (*_QUERY_KEY, "floor")
    )
    query_indices, ids, scores = tree.search(queries, query_ids, k, lower_bounds)
    query_indices = query_indices.astype(np.int64)
    return np.stack([query_ids[query_indices], versions[query_indices], ids, scores])
