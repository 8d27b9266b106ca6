from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortspark.llm import jaccard_join
from cohortspark.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from cohortspark.llm.kernels.lsh_forest import LshForest
from cohortspark.llm.kernels.shingles import minhash
from cohortspark.llm.kernels.texts import Texts
from cohortspark.llm.support import classes
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    label_components,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df

CHAIN_WORDS = words_of(generate_text(2, 400))
CORPUS = [
    *EDGE_CASE_TEXTS,
    *(
        apply_random_edits(generate_text(1, 150), 1 + seed % 3, seed)
        for seed in range(120)
    ),
    *[generate_text(1, 150)] * 30,
    *(" ".join(CHAIN_WORDS[start : start + 100]) for start in range(0, 300, 8)),
    # Texts with 100, 80 and 79 shingles. The first two are exactly at the similarity threshold.
    *(" ".join(words_of(generate_text(3, 104))[:count]) for count in (104, 84, 83)),
    *(f"{generate_text(4, 60)} {generate_text(500 + seed, 20)}" for seed in range(30)),
    *(
        "a b c",
        "a\nb  c",
        "a b c d",
        generate_text(5, 30_000),
        apply_random_edits(generate_text(5, 30_000), 200, 0),
    ),
]


def find_similar_rows(texts: list[str | None]) -> list[list[int]]:
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        for words in map(words_of, texts)
    ]

    def is_similar(left: set, right: set) -> bool:
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    return [
        [
            n
            for n, right in enumerate(shingles)
            if right is not left and is_similar(left, right)
        ]
        for left in shingles
    ]


@pytest.mark.parametrize(
    "block_texts, batch_rows", [(256, 10_000), (16, 50)], ids=["whole", "in pieces"]
)
def test_links_and_clusters_match_brute_force(
    spark, configure, block_texts, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rows = by_id(
        link_similar_documents(documents(spark, CORPUS), block_texts=block_texts)
    )
    links = find_similar_rows(CORPUS)
    assert [row["n_links"] for row in rows] == list(map(len, links))
    assert [row["class_id"] for row in rows] == label_components(links)


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(1, 200)
    rows = [
        (None, text),
        (7, text),
        (3, apply_random_edits(text, 1, 0)),
        (3, apply_random_edits(text, 1, 0)),
        (3, "other"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "CLASS_ID", "n_links", "leads"
    )
    deduped = by_id(drop_near_duplicates(docs))
    assert sorted((row["text"], row["doc_id"]) for row in deduped) == [
        ("alone", None),
        ("other", 3),
        (rows[2][1], 3),
    ]
    assert deduped[0].keys() == set(docs.columns)
    linked = {
        (row["text"], row["class_id"], row["n_links"])
        for row in by_id(link_similar_documents(docs))
    }
    assert linked == {
        (text, 3, 3),
        (rows[2][1], 3, 3),
        ("other", 3, 0),
        ("alone", None, 0),
    }


def test_empty_table(spark):
    assert link_similar_documents(documents(spark, [])).collect() == []


def test_recall_at_threshold_matches_lsh_forest_estimate():
    forest, depth, pair_count = LshForest(), 10, 1500
    originals = [words_of(generate_text(seed, 54)) for seed in range(pair_count)]
    texts = Texts.of(
        pa.array([" ".join(words[:count]) for count in (54, 44) for words in originals])
    )
    left, right = minhash(texts, 5, forest.trees * depth, seed=0).reshape(
        2, pair_count, forest.trees, depth
    )
    prefix_lengths = np.cumprod(left == right, axis=2).sum(axis=2).max(axis=1)
    for length in range(1, depth + 1):
        assert (prefix_lengths >= length).mean() == pytest.approx(
            forest.recall(length), abs=0.012
        )
    assert forest.recall(prefix_lengths.min() + 1) < forest.target_recall


@pytest.mark.parametrize("slice_rows", [1, 3, 100])
@pytest.mark.parametrize(
    "target_recall, depth", [(0.99, 7), (0.9999, 6), (0.99999, 5), (1 - 1e-9, 3)]
)
def test_prefixes_are_shortened_to_meet_target_recall_for_any_slice_size(
    target_recall, depth, slice_rows
):
    labels = np.unique(
        np.random.default_rng(0).integers(0, 2, (90, 8), np.uint32), axis=0
    ).repeat(2, axis=0)[1:-1]
    forest = LshForest(target_recall=target_recall)
    bucket_by_row = {}
    for start in range(0, len(labels), slice_rows):
        slice_labels = labels[start : start + slice_rows]
        rows, *bucket_keys = forest.match(
            slice_labels, start + np.arange(len(slice_labels))
        )
        bucket_by_row |= dict(zip(start + rows, zip(*bucket_keys)))
    for left, right in combinations(range(len(labels)), 2):
        same_bucket = left in bucket_by_row and bucket_by_row[
            left
        ] == bucket_by_row.get(right)
        assert same_bucket == (labels[left] == labels[right])[: depth + 1].all()
    with pytest.raises(ValueError):
        LshForest(trees=2)


@pytest.mark.parametrize("own_words", [30, 16])
def test_pages_that_only_share_a_template_are_not_compared(
    spark, monkeypatch, own_words
):
    tiled_counts, into_tiles = [], classes.into_tiles
    monkeypatch.setattr(
        classes,
        "into_tiles",
        lambda *args: tiled_counts.append(into_tiles(*args).count())
        or into_tiles(*args),
    )
    pages = [
        f"{generate_text(1, 100)} {generate_text(1000 + n, own_words, 10**5)}"
        for n in range(2000)
    ]
    near_duplicates = [f"{page} more" for page in pages[:100]]
    rows = by_id(
        link_similar_documents(documents(spark, pages + near_duplicates), block_texts=8)
    )
    assert [row["class_id"] for row in rows] == [*range(2000), *range(100)]
    assert tiled_counts[0] < 5 * len(rows)


def test_bucket_with_few_tiles_skips_candidate_filtering(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "201"})
    monkeypatch.setattr(
        jaccard_join,
        "_circles",
        lambda *_: pytest.fail("the filter costs more than these tiles"),
    )
    pages = [f"{generate_text(1, 150)} page{n}" for n in range(120)]
    rows = by_id(link_similar_documents(documents(spark, pages), block_texts=24))
    assert [(row["class_id"], row["n_links"]) for row in rows] == [(0, 119)] * 120
