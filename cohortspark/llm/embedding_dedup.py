"""Near-duplicate embedding detection using sorted random-projection LSH passes (Charikar, 2002)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.llm.kernels.arrays import counts_to_offsets, run_bounds
from cohortspark.llm.support import classes
from cohortspark.llm.support.batches import map_batches, map_whole_groups, numbers
from cohortspark.llm.support.rows import join_results, digest, null_safe_id
from cohortspark.llm.support.steps import materialize, materialize_with_count
from cohortspark.llm.support.vectors import is_finite, to_padded_matrix
from cohortspark.operators.frames import union_all
from cohortspark.operators.ordering import number_rows
from cohortspark.operators.skew import adaptive_skew_join

CODE_BITS = 62
# Passes run in groups of this size to limit how many copies of the vectors are on disk at once.
PASSES_AT_ONCE = 32
WINDOWS_PER_SLICE = 4
BLOCK_VECTORS = 1024
# Approximate cap on the members averaged into a component's centroid. The centroid does not affect the links found.
CENTROID_SAMPLE_SIZE = 128
# Real embeddings are clustered, so neighbours in sort order share more prefix bits than uniform vectors would.
_BUCKET_SKEW_BITS = 2


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the LSH similarity search.

    Each pass compares every vector with the preceding ``window`` vectors in sort order. The number of
    passes is chosen to reach ``recall`` for pairs at the cosine similarity ``threshold``.
    """

    threshold: float = 0.9
    window: int = 256
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1 and self.window > 0):
            raise ValueError(
                "the threshold and the recall lie between 0 and 1, and the window is positive"
            )

    def passes(self, count: int) -> int:
        """Return the pass count for the target recall, given that a pair is compared whenever its prefixes match."""
        if count <= self.window + 1:
            return 1
        collision_probability = (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.prefix_bits(count)
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_probability))

    def prefix_bits(self, count: int) -> float:
        """Return the prefix length that splits ``count`` vectors into window-sized buckets, except in dense regions."""
        return math.log2(max(count / self.window, 1)) + _BUCKET_SKEW_BITS


def link_similar_vectors(
    rows: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate vectors and add the ``n_links``, ``component_id`` and ``kept`` columns.

    ``component_id`` is the minimum ID in the row's connected component. ``kept`` is true if that is the row's own ID.

    Each pass sorts the distinct vectors by LSH code (the concatenated signs of random projections) and verifies
    the pairs in each window by double-precision cosine similarity. Prefix buckets larger than a window are
    compared exhaustively, so the target recall holds at any density. Pairs from all passes are merged into
    connected components. Because a cluster can exceed the window size, links are then recounted within each
    component: exactly for compact components, and as the distinct verified pairs across passes for sparse
    ones such as chains.

    Null, zero and non-finite vectors have no links. Shorter vectors are zero-padded. Duplicate rows link to
    each other. A row with a null ID is kept if every ID in its component is null.
    Other columns pass through, and empty input produces an empty result.
    """
    vector = col(vector_column)
    is_valid = is_finite(vector) & exists(vector, lambda value: value != 0)
    join_key = when(is_valid, digest(vector.cast("string")))
    valid_vectors = (
        rows.filter(is_valid)
        .select(vector, null_safe_id(id_column))
        .toDF("vector", "id")
    )
    grouped = valid_vectors.groupBy(
        digest(col("vector").cast("string")).alias("digest"), "vector"
    )
    contents, count = materialize_with_count(
        grouped.agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )

    passes = range(config.passes(count))
    pass_groups = (
        passes[start : start + PASSES_AT_ONCE] for start in passes[::PASSES_AT_ONCE]
    )
    codes = [
        materialize(_compute_lsh_codes(contents, config, pass_group))
        for pass_group in pass_groups
    ]
    members = materialize(
        _find_components(contents, codes, count, config, block_vectors).join(
            contents, "digest"
        )
    )
    link_counts = _count_links(
        members, codes, int(config.prefix_bits(count)), config.threshold, block_vectors
    )

    labelled = classes.label_clusters(
        contents, members.select("digest", "component"), link_counts
    )
    results = materialize(
        labelled.select("digest", "n_links", col("class_id").alias("component_id"))
    )
    row_id = col(id_column).cast("long")
    component_id = when(isnull("n_links"), row_id).otherwise(col("component_id"))
    return join_results(rows, {"digest": join_key}, results).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": row_id.eqNullSafe(component_id),
        }
    )


def _find_components(
    contents: DataFrame,
    codes: list[DataFrame],
    count: int,
    config: SearchConfig,
    block_vectors: int,
) -> DataFrame:
    """Assign a ``component`` to each linked ``digest``.

    Similar vectors that share a prefix in any pass are assigned to the same component.
    """
    window_links = union_all(
        [
            materialize(_compare_windows(contents, group_codes, config))
            for group_codes in codes
        ]
    )
    components = materialize(classes.find_linked_components(window_links))
    for group_codes in codes:
        # Rounding down is safe: a shorter prefix only adds candidate pairs to those the pass count assumes.
        buckets, row_count = materialize_with_count(
            _find_oversized_buckets(
                group_codes, components, int(config.prefix_bits(count)), config.window
            )
        )
        if row_count:
            edges, row_count = materialize_with_count(
                _compare_oversized_buckets(
                    contents, buckets, config.threshold, block_vectors
                )
            )
            components = (
                _merge_components(components, edges) if row_count else components
            )
    return components


def _compute_lsh_codes(
    contents: DataFrame, config: SearchConfig, passes: range
) -> DataFrame:
    """Compute the LSH ``code`` of each ``digest`` for each of the given passes."""

    def project(batch: pa.RecordBatch) -> dict:
        vectors = _rescale(batch["vector"])
        shape = (vectors.shape[1], CODE_BITS)
        projections = (
            np.random.default_rng([config.seed, pass_no]).standard_normal(shape)
            for pass_no in passes
        )
        codes = [
            (vectors @ projection > 0) @ (1 << np.arange(CODE_BITS)[::-1])
            for projection in projections
        ]
        digests = batch["digest"].take(np.tile(np.arange(len(batch)), len(passes)))
        return {
            "digest": digests,
            "pass_no": np.repeat(passes, len(batch)),
            "code": np.concatenate(codes),
        }

    return map_batches(
        contents.select("digest", "vector"),
        project,
        "digest binary, pass_no int, code long",
    )


def _compare_windows(
    contents: DataFrame, codes: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return link summaries for the verified pairs that fall within one window when sorted by LSH code."""

    def compare_slices(batch: pa.RecordBatch) -> Iterator[dict]:
        batch = batch.sort_by([("slice", "ascending"), ("rank", "ascending")])
        for slice_start, slice_stop in pairwise(run_bounds(batch["slice"].to_numpy())):
            members = batch[slice_start:slice_stop]
            vectors, pairs = _rescale(members["vector"]), []
            for start in range(0, len(members), config.window):
                block = vectors[start : start + 2 * config.window]
                left, right = np.nonzero(
                    _cosine_similarities(block[: config.window], block)
                    >= config.threshold
                )
                pairs.append(
                    start
                    + np.stack([left, right])[
                        :, (left < right) & (right <= left + config.window)
                    ]
                )
            yield classes.summarize_links(members, *np.concatenate(pairs, axis=1))

    ranked_codes = number_rows(
        codes, ["pass_no"], ["code", "digest"]
    ).withColumnRenamed("row_no", "rank")
    ranks = ranked_codes.groupBy("digest").agg(
        collect_list(struct("pass_no", "rank")).alias("ranks")
    )
    ranked_vectors = contents.join(ranks, "digest").select(
        "digest", "copies", "vector", inline("ranks")
    )
    # Replicate each slice's last window into the next slice so that pairs spanning the boundary are not missed.
    rows_per_slice = WINDOWS_PER_SLICE * config.window
    slice_ids = sequence(
        *(
            floor((col("rank") + offset) / rows_per_slice)
            for offset in (0, config.window)
        )
    )
    sliced = ranked_vectors.withColumn("slice", explode(slice_ids)).withColumn(
        "slice", xxhash64("pass_no", "slice")
    )
    return map_whole_groups(
        sliced.drop("pass_no"), "slice", compare_slices, classes.LINK_SUMMARY_SCHEMA
    )


def _find_oversized_buckets(
    codes: DataFrame, components: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the members of each ``prefix`` bucket that exceeds the window and spans more than one ``component``.

    The largest component in a bucket is flagged as its ``core``. Pairs within the core cannot connect new
    components, so a cluster already found by the window comparisons is not compared with itself again.
    """
    prefix = xxhash64("pass_no", shiftright("code", CODE_BITS - prefix_bits))
    bucketed = codes.select("digest", prefix.alias("prefix"))
    oversized_buckets = materialize(
        bucketed.groupBy("prefix").count().filter(col("count") > window + 1)
    )
    members = bucketed.join(oversized_buckets, "prefix", "left_semi").join(
        components, "digest", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "digest"))
    )
    component_counts = members.groupBy("prefix", "component").count()
    bucket_sizes = component_counts.groupBy("prefix").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.max("count").alias("core_vectors"),
        (F.sum("count") - F.max("count")).alias("fringe_vectors"),
    )
    members_with_sizes = adaptive_skew_join(
        members, bucket_sizes.filter("fringe_vectors > 0"), "prefix"
    )
    return members_with_sizes.withColumn(
        "core", col("component") == col("largest")
    ).drop("largest")


def _compare_oversized_buckets(
    contents: DataFrame, buckets: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return link summaries for components connected by a pair in ``buckets``, with component labels in ``digest``."""
    members = buckets.join(contents, "digest").withColumn("digest", col("component"))
    return _compare_non_core_pairs(members, "prefix", threshold, block_vectors).filter(
        "digest <> leader"
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, treating previously unlinked vectors as singleton components."""
    merged = materialize(classes.find_linked_components(edges))
    joined = components.join(
        merged.selectExpr("digest AS component", "component AS merged"),
        "component",
        "left",
    )
    relabelled = joined.select(
        "digest", coalesce("merged", "component").alias("component")
    )
    return materialize(
        relabelled.unionByName(merged.join(components, "digest", "left_anti"))
    )


def _count_links(
    members: DataFrame,
    codes: list[DataFrame],
    max_bits: int,
    threshold: float,
    block_vectors: int,
) -> DataFrame:
    """Return partial ``links`` counts for each ``digest`` within its component.

    A component's core consists of the members within half the threshold angle of its centroid. By the triangle
    inequality they all link to each other, so a tight cluster of any size needs only one cosine per member.
    Non-core (fringe) members are compared with the whole component, or only within their LSH cells if that is cheaper.
    """
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9

    @arrow_udf("boolean")
    def in_core(vectors: pa.Array, centroid_vectors: pa.Array) -> pa.Array:
        left, right = np.split(
            _rescale(
                pa.concat_arrays(
                    [vectors.cast(centroid_vectors.type), centroid_vectors]
                )
            ),
            2,
        )
        return pa.array(
            (left * right).sum(axis=1) > core_threshold * _norms(left) * _norms(right)
        )

    centroids = materialize(_compute_centroids(members, threshold))
    members = materialize(
        members.join(centroids, "component")
        .withColumn("core", in_core("vector", "centre"))
        .drop("centre")
    )
    is_core = col("core")
    sizes = members.groupBy("component").agg(
        F.sum(when(is_core, col("copies"))).alias("core_rows"),
        count_if(is_core).alias("core_vectors"),
        count_if(~is_core).alias("fringe_vectors"),
    )
    is_large = col("fringe_vectors") > 2 * block_vectors
    sizes, large_count = materialize_with_count(sizes, is_large)
    compact = members.join(sizes, "component")
    partial_counts = [
        compact.filter(is_core).select(
            "digest", (col("core_rows") - col("copies")).alias("links")
        )
    ]
    if large_count:
        cells, sparse_components = _cells(
            members, sizes.filter(is_large), union_all(codes), max_bits, block_vectors
        )
        compact = adaptive_skew_join(
            compact, sparse_components, "component", "left_anti"
        )
        cells = adaptive_skew_join(cells, sparse_components, "component", "left_semi")
        partial_counts += _compare_cells(
            members, materialize(cells), len(codes), threshold, block_vectors
        )
    partial_counts.append(
        _compare_non_core_pairs(compact, "component", threshold, block_vectors)
    )
    return union_all(df.select("digest", "links") for df in partial_counts)


def _cells(
    members: DataFrame,
    sizes: DataFrame,
    codes: DataFrame,
    max_bits: int,
    block_vectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each member's ``cell`` per pass, and the components that are cheaper to compare by cell than exhaustively.

    A cell is the subset of a component that shares an LSH prefix, with the prefix length chosen to give about one
    block of non-core vectors per cell. The pass count assumes a prefix of ``max_bits``. With a few bits fewer, as
    under the default settings, links are much less likely to be missed.
    """
    prefix_bits = least(
        ceil(log2(col("fringe_vectors") / block_vectors)), lit(max_bits)
    ).cast("int")
    with_bits = members.select("digest", "component", "core").join(
        sizes.withColumn("bits", prefix_bits), "component"
    )
    cell = xxhash64(
        "component", "pass_no", expr(f"shiftright(code, {CODE_BITS} - bits)")
    ).alias("cell")
    assignments = materialize(
        with_bits.join(codes, "digest").select(
            "digest", "component", "core", "pass_no", cell
        )
    )
    count_exprs = count_if("core").alias("core_vectors"), count_if(~col("core")).alias(
        "fringe_vectors"
    )
    cell_sizes = materialize(assignments.groupBy("component", "cell").agg(*count_exprs))
    costs = cell_sizes.groupBy("component").agg(
        F.sum(_tile_row_count(2 * block_vectors)).alias("by_cells")
    )
    sparse_components = sizes.join(costs, "component").filter(
        col("by_cells") < _tile_row_count(block_vectors)
    )
    return assignments.join(cell_sizes.drop("component"), "cell"), materialize(
        sparse_components.select("component")
    )


def _compare_cells(
    members: DataFrame,
    cells: DataFrame,
    groups: int,
    threshold: float,
    block_vectors: int,
) -> list[DataFrame]:
    """Return link summaries for the pairs that share a cell, where ``groups`` is the number of pass groups.

    The ``earlier`` column lists a member's cells in previous passes, so a pair is counted only in its first shared cell.
    """
    sorted_cells = sort_array(
        collect_list(struct("pass_no", "cell", "core_vectors", "fringe_vectors"))
    )
    member_cells = members.join(
        materialize(cells.groupBy("digest").agg(sorted_cells.alias("route"))), "digest"
    )
    summaries = []
    for start in range(0, groups * PASSES_AT_ONCE, PASSES_AT_ONCE):
        exploded = member_cells.select(
            "*", inline(F.slice("route", start + 1, PASSES_AT_ONCE))
        )
        exploded = exploded.withColumn(
            "earlier", F.slice("route.cell", 1, col("pass_no"))
        )
        summaries.append(
            materialize(
                _compare_non_core_pairs(
                    exploded, "cell", threshold, 2 * block_vectors, "earlier"
                )
            )
        )
    return summaries


def _block_counts(block_vectors: int) -> tuple[Column, Column]:
    """Return the number of non-core blocks and core blocks in a group."""
    return ceil(col("fringe_vectors") / block_vectors), ceil(
        col("core_vectors") / block_vectors
    )


def _tile_row_count(block_vectors: int) -> Column:
    """Return the number of rows that :func:`_compare_non_core_pairs` shuffles into a group's tiles."""
    non_core_blocks, core_blocks = (
        blocks.cast("double") for blocks in _block_counts(block_vectors)
    )
    return (
        col("fringe_vectors") * (non_core_blocks + core_blocks)
        + col("core_vectors") * non_core_blocks
    )


def _compare_non_core_pairs(
    members: DataFrame,
    group_column: str,
    threshold: float,
    block_vectors: int,
    history_column: str | None = None,
) -> DataFrame:
    """Compare all pairs in each group tile by tile, except those within its ``core``, and return link summaries.

    Each member row must include its group's ``core_vectors`` and ``fringe_vectors`` counts. Pairs whose
    ``history_column`` arrays match at any position have already been counted and are excluded.
    """

    def compare_tiles(batch: pa.RecordBatch) -> Iterator[dict]:
        tile_ids, sides = numbers(batch, "tile", "side")
        for start, stop in pairwise(run_bounds(tile_ids)):
            vectors = _rescale(batch["vector"][start:stop])
            left, right, mask = classes.tile_pairs(sides[start:stop])
            left_idx, right_idx = np.nonzero(
                mask
                & (_cosine_similarities(vectors[left], vectors[right]) >= threshold)
            )
            pairs = np.stack([left[left_idx], right[right_idx]])
            for cell_ids in (
                to_padded_matrix(batch[history_column][start:stop], min_width=0).T
                if history_column
                else ()
            ):
                pairs = pairs[:, cell_ids[pairs[0]] != cell_ids[pairs[1]]]
            yield classes.summarize_links(batch[start:stop], *pairs)

    is_core = col("core")
    vector_hash = xxhash64("vector")
    non_core_blocks, core_blocks = _block_counts(block_vectors)
    block = when(is_core, non_core_blocks + pmod(vector_hash, core_blocks)).otherwise(
        pmod(vector_hash, non_core_blocks)
    )
    paired_block_count = when(is_core, non_core_blocks).otherwise(
        non_core_blocks + core_blocks
    )
    tiles = classes.into_tiles(
        members.filter(non_core_blocks > 0), group_column, block, paired_block_count
    )
    tiles = tiles.select(
        "tile", "side", "digest", "copies", "vector", *filter(None, [history_column])
    )
    return map_whole_groups(tiles, "tile", compare_tiles, classes.LINK_SUMMARY_SCHEMA)


def _compute_centroids(members: DataFrame, threshold: float) -> DataFrame:
    """Compute the centroid (mean direction) of each component.

    In high dimensions, members are much closer to the centroid than to each other. Large components use the
    centroid of their densest region, since a long tail would pull the mean away from a tight cluster.
    """

    @arrow_udf("array<double>")
    def compute_mean_direction(vector_lists: pa.Array) -> pa.Array:
        vectors = _rescale(vector_lists.flatten())
        unit_vectors = vectors / _norms(vectors)[:, None]
        offsets = counts_to_offsets(vector_lists.value_lengths().to_numpy())
        for i in np.flatnonzero(np.diff(offsets) > CENTROID_SAMPLE_SIZE // 2):
            sample = unit_vectors[offsets[i] : offsets[i + 1]]
            adjacency = sample @ sample.T >= threshold
            sample[~adjacency[adjacency.sum(axis=1).argmax()]] = 0
        sums = np.add.reduceat(unit_vectors, offsets[:-1])
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * sums.shape[1], sums.ravel()
        )

    # Downsample large components before collect_list. Always keep the member whose digest labels the component.
    large_components = materialize(
        members.groupBy("component").count().filter(col("count") > CENTROID_SAMPLE_SIZE)
    )
    is_sampled = isnull("count") | (
        pmod(xxhash64("digest"), "count") < CENTROID_SAMPLE_SIZE
    )
    sampled = members.join(large_components, "component", "left").filter(
        is_sampled | (col("digest") == col("component"))
    )
    component_vectors = (
        materialize(sampled)
        .groupBy("component")
        .agg(collect_list("vector").alias("vectors"))
    )
    return component_vectors.select(
        "component", compute_mean_direction("vectors").alias("centre")
    )


def _rescale(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 and scale their largest magnitude to near 1 so squares do not overflow or underflow.

    Scaling by a power of two leaves cosine similarities unchanged.
    """
    matrix = to_padded_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.linalg.norm(rows, axis=1)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T / np.outer(_norms(left), _norms(right))
