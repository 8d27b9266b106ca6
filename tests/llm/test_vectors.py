"""Test near-duplicate vector detection and top-k search against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np

from cohortspark.llm import embedding_dedup
from cohortspark.llm.embedding_dedup import SearchConfig, link_similar_vectors
from cohortspark.llm.kernels import kd_tree
from cohortspark.llm.kernels.kd_tree import KdTree
from cohortspark.llm.support import classes
from cohortspark.llm.top_k_search import quantize, top_k
from tests.llm.corpus import by_id, label_components, with_conflicting_columns
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def table(spark, rows, *result_columns):
    return with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, list(rows)), "vector", *result_columns
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * unit(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )


def find_similar_rows(vectors: np.ndarray) -> list[list[int]]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    return [np.flatnonzero(row).tolist() for row in adjacency]


def test_link_counts_are_exact_for_clusters_larger_than_window(spark):
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(300, 32)))
    tight_cluster, loose_cluster = (
        rotate_vectors(np.tile(base_vectors[n], (200, 1)), cosine, rng)
        for n, cosine in ((0, 0.995), (1, 0.95))
    )
    chain = [
        math.cos(step / 5) * base_vectors[2] + math.sin(step / 5) * base_vectors[3]
        for step in range(20)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                base_vectors,
                tight_cluster,
                loose_cluster,
                chain,
                tight_cluster[:20],
                3 * loose_cluster[:20],
            ]
        )
    )
    linked_df = link_similar_vectors(
        table(spark, enumerate(vectors.tolist())),
        SearchConfig(window=8),
        block_vectors=50,
    )
    rows = by_id(linked_df, "vec_id")
    expected_links = find_similar_rows(vectors)
    assert [row["n_links"] for row in rows] == list(map(len, expected_links))
    assert [row["component_id"] for row in rows] == label_components(expected_links)
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)


def test_dense_cluster_without_centroid_row_skips_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    tiled_row_counts = []
    into_tiles = classes.into_tiles
    monkeypatch.setattr(
        classes,
        "into_tiles",
        lambda df, *args: tiled_row_counts.append(df.count()) or into_tiles(df, *args),
    )
    cluster = rotate_vectors(np.tile(unit(rng.normal(size=64)), (3000, 1)), 0.98, rng)
    linked_df = link_similar_vectors(
        create_df(
            spark, "vec_id long, embedding array<float>", enumerate(cluster.tolist())
        )
    )
    assert set(collect_tuples(linked_df, "n_links", "component_id")) == {
        (2999, 0)
    } and tiled_row_counts == [0]


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    originals = unit(rng.normal(size=(3000, 64)))
    above_threshold = rotate_vectors(originals[:1000], 0.9001, rng)
    below_threshold = rotate_vectors(originals[1000:2000], 0.8999, rng)
    vectors = np.vstack([originals, above_threshold, below_threshold])
    rows = by_id(
        link_similar_vectors(table(spark, enumerate(vectors.tolist()))), "vec_id"
    )
    assert (
        np.mean([row["component_id"] == n for n, row in enumerate(rows[3000:4000])])
        >= 0.99
    )
    assert not any(row["n_links"] for row in rows[1000:3000] + rows[4000:])


def test_high_recall_with_vectors_skewed_to_one_dense_topic(spark):
    rng = np.random.default_rng(6)
    topic_vectors = rotate_vectors(
        np.tile(unit(rng.normal(size=64)), (1500, 1)), math.sqrt(0.75), rng
    )
    vectors = np.vstack(
        [
            topic_vectors,
            rotate_vectors(topic_vectors[:1000], 0.905, rng),
            unit(rng.normal(size=(5000, 64))),
        ]
    )
    linked_df = link_similar_vectors(
        table(spark, enumerate(vectors.tolist())),
        SearchConfig(window=8),
        block_vectors=100,
    )
    rows = by_id(linked_df, "vec_id")
    expected_links = find_similar_rows(vectors)
    within_component_counts = [
        sum(rows[n]["component_id"] == row["component_id"] for n in neighbors)
        for row, neighbors in zip(rows, expected_links)
    ]
    assert [row["n_links"] for row in rows] == within_component_counts
    assert sum(within_component_counts) / sum(map(len, expected_links)) >= 0.99


def test_clusters_sharing_prefix_stay_separate_with_bounded_tile_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    tile_sizes = []
    into_tiles = classes.into_tiles

    def record_tile_sizes(*args):
        tiles_df = into_tiles(*args)
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return tiles_df

    monkeypatch.setattr(classes, "into_tiles", record_tile_sizes)
    centroid = unit(rng.normal(size=(1, 64)))
    vectors = rotate_vectors(
        np.repeat(
            np.vstack([centroid, rotate_vectors(centroid, 0.85, rng)]), 400, axis=0
        ),
        0.999,
        rng,
    )
    linked_df = link_similar_vectors(
        table(spark, enumerate(vectors.tolist())), block_vectors=50
    )
    assert set(collect_tuples(linked_df, "n_links", "component_id")) == {
        (399, 0),
        (399, 400),
    }
    assert tile_sizes and max(tile_sizes) < 150


def random_walk(
    start: np.ndarray, steps: int, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    return np.vstack(
        list(
            accumulate(
                range(steps),
                lambda previous, _: rotate_vectors(previous, cosine, rng),
                initial=start,
            )
        )
    )


def test_tile_rows_grow_subquadratically_with_chain_length(spark, monkeypatch):
    rng = np.random.default_rng(8)
    into_tiles = classes.into_tiles
    tile_row_counts = Counter()

    def record_tile_row_counts(df, group_column, *args):
        tiles_df = into_tiles(df, group_column, *args)
        tile_row_counts[length, group_column] += tiles_df.count()
        return tiles_df

    monkeypatch.setattr(classes, "into_tiles", record_tile_row_counts)
    chain = random_walk(unit(rng.normal(size=(1, 64))), 8000, 0.96, rng)
    for length in (2000, 8000):
        linked_df = link_similar_vectors(
            table(spark, enumerate(chain[:length].tolist())), block_vectors=128
        )
        actual_counts = [row["n_links"] for row in by_id(linked_df, "vec_id")]
        expected_counts = list(map(len, find_similar_rows(chain[:length])))
        assert np.all(np.less_equal(actual_counts, expected_counts)) and sum(
            actual_counts
        ) >= 0.999 * sum(expected_counts)
        assert tile_row_counts[length, "component"] == 0
    assert 0 < tile_row_counts[8000, "cell"] < 6.5 * tile_row_counts[2000, "cell"]


def test_long_tailed_cluster_links_are_counted_once_across_passes(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "PASSES_AT_ONCE", 12)
    rng = np.random.default_rng(9)
    compare_cells = embedding_dedup._compare_cells
    core_flags = []

    def record_core_flags(members_df, cells_df, *args):
        core_flags.extend(collect_tuples(cells_df.select("core").distinct()))
        return compare_cells(members_df, cells_df, *args)

    monkeypatch.setattr(embedding_dedup, "_compare_cells", record_core_flags)
    centroid = unit(rng.normal(size=(1, 64)))
    tail = random_walk(centroid, 1200, 0.98, rng)
    pair = random_walk(-centroid, 1, 0.95, rng)
    vectors = np.vstack(
        [
            rotate_vectors(np.repeat(centroid, 1500, axis=0), 0.999, rng),
            tail,
            tail[::9],
            pair,
        ]
    )
    linked_df = link_similar_vectors(
        table(spark, enumerate(vectors.tolist())),
        SearchConfig(recall=0.99999),
        block_vectors=25,
    )
    assert [row["n_links"] for row in by_id(linked_df, "vec_id")] == list(
        map(len, find_similar_rows(vectors))
    )
    assert core_flags == [(False,), (True,)]


def test_linking_handles_edge_case_vectors_and_ids(spark):
    isolated_rows = list(
        enumerate(
            [*INVALID_EMBEDDINGS, *INVALID_EMBEDDINGS, [], [0.0, 0.0], [0.0, 0.0]]
        )
    )
    linked_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300]),
        (None, [1e-300, 0.0, 0.0]),
    ]
    rows = by_id(
        link_similar_vectors(
            table(spark, isolated_rows + linked_rows, "KEPT", "n_links", "component_id")
        ),
        "vec_id",
    )
    actual = [(row["n_links"], row["component_id"], row["kept"]) for row in rows]
    assert (
        actual
        == [(0, n, True) for n, _ in isolated_rows]
        + [(3, 20, True)] * 2
        + [(3, 20, False)] * 2
    )


def test_empty_tables(spark):
    empty_df = table(spark, [])
    assert (
        link_similar_vectors(empty_df).collect()
        == top_k(empty_df, empty_df, 5).collect()
        == []
    )


def top_k_inner_products(
    rows: list[tuple[int, list[int]]], queries: list[tuple[int, list[int]]], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return sorted(hits)


def test_top_k_across_shards_with_many_ties(spark):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, size=(1500, 4)).tolist())
    )
    rows += [(2000 + n, [3, 3, 3, 3]) for n in range(500)] + [(2550, [0, 0, 0, 0])]
    vectors_df = table(spark, rows)
    result_df = top_k(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        5,
        shard_rows=400,
        block_queries=16,
        leaf_size=8,
    )
    assert collect_tuples(result_df) == top_k_inner_products(
        rows, [row for row in rows if row[0] % 50 == 0], 5
    )


def test_top_k_handles_edge_case_rows(spark):
    large_value = (2**30 + 1) / 256
    rows = [
        (1, [-0.001, 1.0]),
        (2, [large_value]),
        (2, [large_value]),
        (3, [large_value, 0.0, 1.0]),
        (None, [1.0]),
    ]
    rows += enumerate(INVALID_EMBEDDINGS, 10)
    vectors_df = table(spark, rows, "score", "rank").withColumn(
        "embedding", quantize("embedding", 256)
    )
    valid_rows = [(1, [-1, 256]), (2, [2**30 + 1]), (3, [2**30 + 1, 0, 256])]
    assert collect_tuples(top_k(vectors_df, vectors_df, 5)) == top_k_inner_products(
        [*valid_rows, valid_rows[1]], valid_rows, 5
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = table(spark, [(0, [1e30]), (1, [-1e30]), (2, [1.0])]).withColumn(
        "embedding", quantize("embedding", 256)
    )
    assert collect_tuples(top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, -(2**63)),
    ]


def test_clamped_scores_are_ranked_by_their_exact_values(spark):
    rows = [(n, [2**62 + n * 7 % 20]) for n in range(20)] + [
        (100, [2**62]),
        (101, [-(2**62)]),
    ]
    vectors_df = create_df(spark, "vec_id long, embedding array<long>", rows)
    result_df = top_k(
        vectors_df.filter("vec_id >= 100"), vectors_df, 3, shard_rows=8, leaf_size=2
    )
    assert collect_tuples(result_df, "query_id", "rank", "vec_id") == [
        hit[:3] for hit in top_k_inner_products(rows, rows[-2:], 3)
    ]


def test_kd_tree_prunes_nodes_that_cannot_reach_kth_score(monkeypatch):
    points = np.random.default_rng(3).integers(-1000, 1000, size=(20_000, 3))
    tree = KdTree(points, np.arange(len(points)), 16, 1000)
    scanned_counts = []
    original_products = KdTree._products
    monkeypatch.setattr(
        tree,
        "_products",
        lambda rows, query: scanned_counts.append(len(rows))
        or original_products(tree, rows, query),
    )
    *_, scores = tree.search(points[:1], np.array([0]), 5, floors=np.array([-(2**63)]))
    assert (
        scores.tolist() == sorted(points[1:] @ points[0], reverse=True)[:5]
        and sum(scanned_counts) < 500
    )
    scanned_counts.clear()
    assert not tree.search(
        points[:1], np.array([0]), 5, floors=np.array([4_000_000])
    ).size and scanned_counts == [1]


def test_batched_search_applies_min_scores_and_tie_breaking_per_query(monkeypatch):
    monkeypatch.setattr(kd_tree, "_CELLS_AT_ONCE", 10_000)
    rng = np.random.default_rng(4)
    points = rng.integers(-2, 3, size=(600, 3))
    ids = rng.permutation(600) // 2
    queries = rng.integers(-2, 3, size=(200, 3))
    min_scores = rng.integers(-5, 13, size=200)
    actual = KdTree(points, ids, 8, 2).search(queries, np.arange(200), 5, min_scores)
    reference_hits = top_k_inner_products(
        list(zip(ids.tolist(), points.tolist())), list(enumerate(queries.tolist())), 5
    )
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in reference_hits
        if score >= min_scores[query_id]
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)
