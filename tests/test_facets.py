"""Test facet aggregations on arrays, nulls and empty input."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import clauses as q
from cohortspark.operators import facets
from tests.support import at, create_df, collect_tuples

SCHEMA = "root_id string, kind string, tags array<string>, depths array<double>, created timestamp"
DOCUMENTS = [
    ("s10", "x", ["a", "a", "b"], [-0.5, -4.0, 0.0], at(2023, 12, 31, 23, 59)),
    ("s14", "x", ["b", None], [10.0, None, -0.0], at(2024, 1, 1)),
    ("s9", None, ["c"], [], at(2024, 1, 16)),
    ("t", "y", [None], None, None),
]


@pytest.fixture(scope="module")
def documents(spark):
    return create_df(spark, SCHEMA, DOCUMENTS)


def test_terms_facet_counts_each_document_once_per_term(documents):
    top_terms_df = facets.terms_facet(documents, "tags", 2, last=F.max("root_id"))
    assert collect_tuples(top_terms_df, "row_no", "term", "doc_count", "last") == [
        (1, "b", 2, "s14"),
        (2, "a", 1, "s10"),
    ]
    assert collect_tuples(
        facets.terms_facets(documents, ["tags", "kind", "colour"], 1)
    ) == [("kind", 1, "x", 2, 1), ("tags", 1, "b", 2, 2)]


def test_value_counts(documents):
    counts_df = facets.value_counts(documents, ["tags", "depths", "created", "colour"])
    assert collect_tuples(counts_df) == [
        ("colour", 0, 0, 4),
        ("created", 3, 3, 1),
        ("depths", 5, 4, 2),
        ("tags", 5, 3, 1),
    ]


def test_aggregations_handle_empty_input(documents):
    empty_df = documents.filter("root_id = 'nobody'")
    assert collect_tuples(facets.value_counts(empty_df, ["tags"])) == [
        ("tags", 0, 0, 0)
    ]
    assert collect_tuples(facets.compute_field_stats(empty_df, ["depths"])) == [
        ("depths", 0, None, None, 0.0, None, None, None)
    ]
    assert collect_tuples(
        facets.filter_buckets(empty_df, {"all": q.match_all()}, last=("max", "root_id"))
    ) == [("all", 0, None)]
    for result_df in (
        facets.histogram(empty_df, "depths", 5),
        facets.percentiles(empty_df, "depths", [50]),
        facets.composite_pages(empty_df, ["kind"]),
    ):
        assert result_df.count() == 0


def test_buckets_can_overlap_and_ids_compare_lexicographically(documents):
    buckets = facets.range_buckets(
        "depths", {"low": (None, 0), "rest": (0, None)}, missing="none"
    )
    counts_df = facets.filter_buckets(
        documents,
        {**buckets, "s": q.prefix("root_id", "s")},
        last=("max", "root_id"),
        deepest=("max", "depths"),
    )
    assert collect_tuples(counts_df) == [
        ("low", 1, "s10", 0.0),
        ("none", 2, "t", None),
        ("rest", 2, "s14", 10.0),
        ("s", 3, "s9", 10.0),
    ]


def test_metrics_aggregate_all_array_elements(documents):
    metrics = {
        agg_name: (agg_name, "depths")
        for agg_name in ("min", "max", "count", "sum", "avg")
    }
    metrics_df = facets.filter_buckets(
        documents, {"all": q.match_all(), "y": q.term("kind", "y")}, **metrics
    )
    assert collect_tuples(metrics_df) == [
        ("all", 4, -4.0, 10.0, 5, 5.5, 1.1),
        ("y", 1, None, None, 0, 0.0, None),
    ]


def test_histograms_keep_empty_buckets(documents):
    assert collect_tuples(facets.histogram(documents, "depths", 5)) == [
        (-5, 1),
        (0, 2),
        (5, 0),
        (10, 1),
    ]
    assert collect_tuples(facets.histogram(documents, "depths", 7.5)) == [
        (-7.5, 1),
        (0.0, 2),
        (7.5, 1),
    ]
    weekly_counts = [
        (date(2023, 12, 25), 1),
        (date(2024, 1, 1), 1),
        (date(2024, 1, 8), 0),
        (date(2024, 1, 15), 1),
    ]
    assert (
        collect_tuples(facets.date_histogram(documents, "created", "week"))
        == weekly_counts
    )
    assert collect_tuples(facets.date_histogram(documents, "created", "quarter")) == [
        (date(2023, 10, 1), 1),
        (date(2024, 1, 1), 2),
    ]
    assert collect_tuples(facets.date_histogram(documents, "created", "day"))[:2] == [
        (date(2023, 12, 31), 1),
        (date(2024, 1, 1), 1),
    ]


def test_percentiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "same": [1.0] * 50,
        "many": [rng.choice([0.0, round(rng.gauss(0, 9), 1)]) for _ in range(2000)],
    }
    df = create_df(
        spark,
        "kind string, depth double",
        [(kind, value) for kind in groups for value in [*groups[kind], None]],
    )
    percents = [0, 0.1, 25, 50, 99.9, 100]
    expected = [
        (kind, pct, pytest.approx(np.percentile(groups[kind], pct)), len(groups[kind]))
        for kind in sorted(groups)
        for pct in percents
    ]
    assert (
        collect_tuples(facets.percentiles(df, "depth", percents, ["kind"])) == expected
    )


def test_facet_tree_supports_array_column_at_top_level(documents):
    assert collect_tuples(facets.facet_tree(documents, {"tags": 1, "kind": 5})) == [
        (1, "b", None, 2),
        (2, "b", "x", 2),
    ]


def test_keyset_pagination_matches_composite_pages(documents):
    pages, after_key = [], None
    while page := collect_tuples(
        facets.composite_page(documents, ["tags", "depths"], 2, after_key)
    ):
        pages, after_key = [*pages, page], page[-1][:2]
    expected = [
        (*row[:3], page_no, row[3])
        for page_no, page in enumerate(pages, 1)
        for row in page
    ]
    assert (
        len(pages) == 4
        and collect_tuples(facets.composite_pages(documents, ["tags", "depths"], 2))
        == expected
    )
