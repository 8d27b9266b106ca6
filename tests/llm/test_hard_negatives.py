"""Test hard negative mining against a brute-force reference that sorts all scores for each anchor."""

import math

import numpy as np
import pytest

from cohortspark.llm import hard_negatives
from cohortspark.llm.hard_negatives import mine_hard_negatives
from cohortspark.llm.kernels import strassen
from cohortspark.llm.kernels.heaps import TopKHeaps
from cohortspark.llm.top_k_search import quantize
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_tuples

LABELLED_VECTOR_SCHEMA = "vec_id long, embedding array<long>, label int"


def table(spark, rows, schema=LABELLED_VECTOR_SCHEMA):
    return with_conflicting_columns(
        create_df(spark, schema, rows),
        "vector",
        "lane",
        "block",
        "score",
        "rank",
        "anchor_id",
    )


def brute_force(
    anchors, candidates, max_positives=5, max_negatives=10, window=(30, 90)
):
    def clamp_to_int64(score):
        return max(-(2**63), min(score, 2**63 - 1))

    for anchor_id, vector, label in anchors:
        scored = [
            (sum(a * b for a, b in zip(vector, other)), n, other_label == label)
            for n, other, other_label in candidates
        ]
        scored.sort(key=lambda entry: (-entry[0], entry[1]))
        for pos_score, pos_id, _ in [
            entry for entry in scored if entry[2] and entry[1] != anchor_id
        ][:max_positives]:
            negatives = [
                (s, n)
                for s, n, same_label in scored
                if not same_label
                and window[0] * pos_score <= 100 * s <= window[1] * pos_score
            ]
            for rank, (neg_score, neg_id) in enumerate(negatives[:max_negatives], 1):
                yield anchor_id, pos_id, rank, neg_id, clamp_to_int64(
                    pos_score
                ), clamp_to_int64(neg_score)


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (2, 2, 2), (33, 65, 47), (7, 64, 129), (40, 3, 40)]
)
def test_strassen_matches_matmul_for_any_shape(shape):
    rng, (rows, inner, columns) = np.random.default_rng(0), shape
    left = rng.integers(-(2**27), 2**27, (rows, inner))
    right = rng.integers(-(2**27), 2**27, (columns, inner))
    assert (strassen.inner_products(left, right, leaf_side=2) == left @ right.T).all()
    bigints = left.astype(object) << 70
    assert (
        strassen.inner_products(bigints, right.astype(object), leaf_side=4)
        == bigints @ right.T.astype(object)
    ).all()


def test_strassen_uses_seven_products_per_level_and_tolerates_intermediate_overflow(
    monkeypatch,
):
    leaf_calls, einsum = [], np.einsum
    monkeypatch.setattr(
        np, "einsum", lambda *args: leaf_calls.append(1) or einsum(*args)
    )
    left = np.diag(np.full(64, 2**63 - 1))
    assert (
        strassen.inner_products(left, np.eye(64, dtype=np.int64)) == left
    ).all() and len(leaf_calls) == 7 * 7


def test_heaps_are_independent_of_tile_boundaries_and_order():
    rng = np.random.default_rng(1)
    scores = rng.integers(-2, 3, (20, 500))
    eligible = rng.random((20, 500)) < np.linspace(0, 1, 20)[:, None] ** 4
    heaps = TopKHeaps(20, 4)
    for start, stop in [(300, 500), (0, 3), (3, 300)]:
        heaps.offer(
            0, scores[:, start:stop], np.arange(start, stop), eligible[:, start:stop]
        )
    top_ids = (
        sorted(np.flatnonzero(mask), key=lambda n: -row[n])[:4]
        for row, mask in zip(scores, eligible)
    )
    assert set(zip(*heaps.entries())) == {
        (row, n, scores[row, n]) for row, ids in enumerate(top_ids) for n in ids
    }


@pytest.mark.parametrize("task_rows, width", [(8192, 37), (60, 3)])
def test_mining_is_exact_with_ties_duplicates_and_label_skew(spark, task_rows, width):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (1500, width))
    labels = rng.integers(0, 300, 1500)
    vectors[rng.random(1500) < 0.3], labels[rng.random(1500) < 0.4] = vectors[0], 7
    rows = list(zip(range(-100, 1400), vectors.tolist(), labels.tolist()))
    mined_df = mine_hard_negatives(
        table(spark, rows[::10]), table(spark, rows), task_rows=task_rows
    )
    assert collect_tuples(mined_df) == sorted(brute_force(rows[::10], rows)) != []


def test_skewed_label_is_split_across_tasks(spark, monkeypatch):
    original_positive_heaps = hard_negatives._positive_heaps

    def build_heaps_with_row_limit(block, shard, size):
        if max(len(block), len(shard)) > 150:
            raise MemoryError
        return original_positive_heaps(block, shard, size)

    monkeypatch.setattr(hard_negatives, "_positive_heaps", build_heaps_with_row_limit)
    df = table(
        spark,
        [(n, [10 - 5 * (n == 0)], n == 0) for n in range(600)],
        LABELLED_VECTOR_SCHEMA.replace("int", "boolean"),
    )
    assert mine_hard_negatives(df, df, positives=1, task_rows=100).count() == 599


def test_window_is_inclusive_and_positive_scoring_below_zero_has_no_negatives(spark):
    positives = [(1, [100], 0), (2, [0], 0), (3, [-100], 0)]
    negatives = [
        (1000 + score, [score], 1) for score in (-90, -50, -30, 0, 29, 30, 90, 91)
    ]
    assert collect_tuples(
        mine_hard_negatives(
            table(spark, [(0, [1], 0)]), table(spark, positives + negatives)
        )
    ) == [(0, 1, 1, 1090, 100, 90), (0, 1, 2, 1030, 100, 30), (0, 2, 1, 1000, 0, 0)]


def test_scores_exceeding_int64_are_ranked_exactly(spark):
    rows = [
        (n, [2**62 - 2**58 * (n * 7 % 13), 1, -n], n % 2) for n in range(13)
    ] + [(13, [0, 2, 0], 0)]
    mined_df = mine_hard_negatives(
        table(spark, rows), table(spark, rows), 2, 3, task_rows=4
    )
    assert collect_tuples(mined_df) == sorted(brute_force(rows, rows, 2, 3)) != []


def test_handles_invalid_duplicate_and_empty_input(spark):
    valid = [
        (0, [2.0, 2.0], 0),
        (1, [3.0, 2.0], 0),
        (2, [2.0], 1),
        (3, [], 1),
        (4, [1.0, 2.0, 9.0], 2),
    ]
    invalid = [
        (5, None, 1),
        (6, [2.0, None], 1),
        (7, [2.0, math.nan], 1),
        (8, [math.inf], 0),
        (9, [2.0], None),
    ]
    duplicates = [valid[0], valid[2], (2, [3.0], 1), (None, [2.0], 1)]
    df = table(
        spark,
        valid + invalid + duplicates,
        LABELLED_VECTOR_SCHEMA.replace("<long>", "<double>"),
    )
    df = df.withColumn("embedding", quantize("embedding", 1))
    assert (
        collect_tuples(mine_hard_negatives(df, df))
        == sorted(brute_force(valid, valid))
        != []
    )
    assert (
        collect_tuples(mine_hard_negatives(df.limit(0), df))
        == collect_tuples(mine_hard_negatives(df, df.limit(0)))
        == []
    )
    with pytest.raises(ValueError):
        mine_hard_negatives(df, df, window=(90, 30))
