"""Tests for query clauses, relevance scoring and pagination."""

import itertools
import math
import random
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import col

from cohortspark.functions.text import (
    edit_distance,
    phrase_count,
    phrase_position,
    tokenize_query,
    tokens,
)
from cohortspark.operators import clauses as q
from cohortspark.operators.facets import terms_facet
from cohortspark.operators.index import Index
from cohortspark.operators.mapping import apply_mapping, text
from cohortspark.operators.relevance import Bm25Params
from cohortspark.operators.search import (
    SearchRequest,
    SearchResponse,
    SortKey,
    paginate_hits,
    search,
)
from tests.brute_force import alignment_distance
from tests.support import (
    at,
    executed_plan,
    create_df,
    create_policies_df,
    collect_tuples,
)

SCHEMA = """root_id string, snapshot_ids array<string>, code string, depth double, tags array<string>, notes string,
    created timestamp, files array<struct<kind: string, size: bigint>>"""
DOCUMENTS = [
    (
        "a",
        ["S"],
        "9",
        1.0,
        ["B", "Y"],
        "Cell-line, cell line",
        at(2023, 1, 1),
        [{"kind": "bam", "size": 1}, {"kind": "vcf", "size": 9}],
    ),
    (
        "b",
        ["S"],
        "12346",
        10.0,
        ["M", None],
        "line cell",
        at(2022, 12, 31, 23),
        [None, {"kind": "bam", "size": 9}],
    ),
    ("c", ["S"], "1%_\\\n", None, [None], "", None, []),
    ("d", ["S"], None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def index(spark):
    return apply_mapping(create_df(spark, SCHEMA, DOCUMENTS), {"notes": text()})


def get_scores(index, query):
    return dict(
        collect_tuples(
            SearchResponse(index, SearchRequest(query)).all_hits, "root_id", "_score"
        )
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (q.term("code", 9), "a"),
        (q.term("depth", "10"), "b"),
        (q.term("notes", "Cell"), ""),
        (q.term("files.kind", "vcf"), "a"),
        (q.term("Code", "9"), ""),
        (q.terms("tags", ["Y", "Z"]), "a"),
        (q.terms("files.size", [9]), "ab"),
        (q.terms("code", []), ""),
        (q.value_range("code", lte="12346"), "bc"),
        (q.value_range("tags", gt="C", lt="X"), "b"),
        (q.value_range("created", gte=date(2023, 1, 1)), "a"),
        (q.value_range("created", lt="2023-01-01T01:00:00+01:00"), "b"),
        (q.wildcard("code", "1*"), "bc"),
        (q.wildcard("code", "1%_\\?"), "c"),
        (q.wildcard("code", "1%"), ""),
        (q.prefix("notes", "li"), "ab"),
        (q.regexp("code", "9|1.3"), "a"),
        (q.exists("notes"), "abc"),
        (q.exists("tags"), "ab"),
        (q.exists("files.colour"), ""),
        (q.match("notes", "LINE river"), "ab"),
        (q.match("notes", "LINE river", operator="and"), ""),
        (q.match("notes", "lien clel", operator="and", fuzziness=1), "ab"),
        (q.match_phrase("notes", "cell line"), "a"),
        (q.match_phrase("notes", "?"), ""),
        (q.fuzzy("code", "21346", 1), "b"),
        (q.fuzzy("code", "21346", 1, transpositions=False), ""),
        (q.fuzzy("code", "21346", 2, prefix_length=1), ""),
        (q.fuzzy("tags", "Q", 1, max_expansions=1), "a"),
        (
            q.nested(
                "files", lambda file: (file["kind"] == "bam") & (file["size"] > 5)
            ),
            "b",
        ),
        (q.bool_query(), "abcd"),
        (q.bool_query(filter=[q.exists("code")], should=[q.term("code", "9")]), "abc"),
        (q.bool_query(should=[q.term("tags", "M"), q.term("depth", 1)]), "ab"),
        (
            q.bool_query(
                should=[q.exists("code"), q.negate(q.term("tags", "Y"))],
                minimum_should_match=2,
            ),
            "bc",
        ),
    ],
)
def test_clause_and_negation_match_complementary_documents(index, query, expected):
    assert "".join(get_scores(index, query)) == expected
    assert set(get_scores(index, q.negate(query))) == set("abcd") - set(expected)


@pytest.mark.parametrize(
    "query",
    [
        q.value_range("depth", gte="deep"),
        q.value_range("created", lt=5),
        q.term("code", True),
        q.term("depth", "nan"),
    ],
)
def test_rejects_value_incompatible_with_field_type(index, query):
    with pytest.raises(ValueError, match="does not fit"):
        query(index)


def test_relevance_scores(index):
    def bm25(term_freq, doc_length):
        return (
            math.log(1 + 0.5 / 2.5)
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 3))
        )

    cell_query = q.term("notes", "cell")
    assert get_scores(index, cell_query) == pytest.approx(
        {"a": bm25(2, 4), "b": bm25(1, 2)}
    )
    assert get_scores(index, q.match_phrase("notes", "cell line")) == pytest.approx(
        {"a": 2 * bm25(2, 4)}
    )
    assert get_scores(index, q.term("code", "9", boost=2)) == pytest.approx(
        {"a": 2 * math.log(1 + 2.5 / 1.5)}
    )
    assert get_scores(
        index, q.boosting(cell_query, q.term("tags", "M"), 0.5)
    ) == pytest.approx({"a": bm25(2, 4), "b": bm25(1, 2) / 2})
    assert get_scores(
        index, q.dis_max([q.exists("tags", 4), q.exists("code", 2)], 0.5)
    ) == {"a": 5, "b": 5, "c": 2}

    idf_only_hits = SearchResponse(
        index, SearchRequest(cell_query, bm25=Bm25Params(k1=0))
    ).all_hits
    assert dict(collect_tuples(idf_only_hits, "root_id", "_score")) == pytest.approx(
        dict.fromkeys("ab", math.log(1.2))
    )

    nested_bool_query = q.exists("tags")
    for _ in range(6):
        nested_bool_query = q.bool_query(
            should=[nested_bool_query, q.match_none()], boost=2
        )
    assert get_scores(index, nested_bool_query) == {"a": 64, "b": 64}


def test_unauthorized_documents_do_not_affect_hits_counts_or_scores(spark, index):
    unauthorized_docs = create_df(
        spark,
        SCHEMA,
        [
            {
                "root_id": "h",
                "snapshot_ids": ["T"],
                "code": "9",
                "notes": "cell aine aline",
            }
        ],
    )
    query = q.bool_query(
        should=[
            q.match("notes", "cell"),
            q.term("code", "9"),
            q.fuzzy("notes", "mine", 1, max_expansions=1),
        ]
    )
    request = SearchRequest(query, {"codes": partial(terms_facet, name="code")})

    def run_search(documents):
        response = search(
            documents, create_policies_df(spark, ann=["S"], bob=["T"]), "ann", request
        )
        return (
            collect_tuples(response.hits),
            collect_tuples(response.total),
            collect_tuples(response.aggregations["codes"]),
        )

    assert run_search(
        index.unionByName(apply_mapping(unauthorized_docs, {"notes": text()}))
    ) == run_search(index)


def test_max_hits_overrides_size_and_default_query_matches_all(spark, index):
    policies = create_policies_df(spark, ann=["S"])
    request = SearchRequest(size=1, fields=["code"])
    assert collect_tuples(search(index, policies, "ann", request, max_hits=2).hits) == [
        (1, "a", 1.0, "9"),
        (2, "b", 1.0, "12346"),
    ]
    count_response = search(index, policies, "ann", request, max_hits=0)
    assert (count_response.hits.count(), collect_tuples(count_response.total)) == (
        0,
        [(4,)],
    )
    assert collect_tuples(search(index, policies, "stranger").total) == [(0,)]


def test_multi_index_search_merges_hits(spark, index):
    donor_index = create_df(
        spark,
        "root_id string, snapshot_ids array<string>, sex string",
        [("a", ["S"], "f"), ("b", ["T"], "f")],
    )
    request = SearchRequest(
        q.bool_query(should=[q.terms("sex", ["f"]), q.terms("code", ["9"])])
    )
    hits = search(
        {"samples": index, "donors": donor_index},
        create_policies_df(spark, ann=["S"]),
        "ann",
        request,
    ).hits
    assert collect_tuples(hits, "row_no", "_index", "root_id") == [
        (1, "donors", "a"),
        (2, "samples", "a"),
    ]


def test_keyset_pagination_returns_each_hit_once(spark):
    rng = random.Random(1)
    rows = [
        (f"{n:02d}", rng.choice([None, "x", "y"]), rng.choice([None, 0.1 + 0.2, 2.0]))
        for n in range(30)
    ]
    hits = create_df(spark, "root_id string, code string, _score double", rows)
    sort_keys = [SortKey("code"), SortKey("_score", descending=True)]
    seen_ids, cursor = [], None
    while page := collect_tuples(
        paginate_hits(hits, sort_keys, 4, after=cursor),
        "row_no",
        "code",
        "_score",
        "root_id",
    ):
        seen_ids = seen_ids + [row[-1] for row in page]
        cursor = page[-1][1:]
    assert seen_ids == [
        row[0]
        for row in sorted(rows, key=lambda row: (row[1] or "z", -(row[2] or 0), row[0]))
    ]


def test_stored_index_search_uses_pushdown_and_precomputed_tokens(
    spark, tmp_path, index
):
    stored_index = Index(spark, tmp_path).create({"notes": text()}, index).read()
    request = SearchRequest(
        q.bool_query(must=[q.match("notes", "cell")], filter=[q.term("code", "9")]),
        fields=[],
    )
    plan = executed_plan(
        search(stored_index, create_policies_df(spark, ann=["S"]), "ann", request).hits
    )
    assert "EqualTo(code,9)" in plan and "TakeOrderedAndProject" in plan
    assert not any(
        fragment in plan
        for fragment in ("regexp_extract_all", "depth", "Exchange", "Python")
    )


def test_queries_and_documents_are_tokenized_identically(spark):
    texts = ["Don't 3.14 lane_4", "CAFÉ проба 样本 ΟΔΟΣ İ ½", "?!", "a a a b"]
    tokenized_df = create_df(
        spark, "text string", [(value,) for value in texts]
    ).withColumn("words", tokens("text"))
    assert dict(collect_tuples(tokenized_df)) == {
        value: tokenize_query(value) for value in texts
    }
    words = col("words")
    phrase_stats = tokenized_df.filter("text = 'a a a b'").select(
        phrase_count(words, ["a", "a"]), phrase_position(words, ["a", "b"])
    )
    assert collect_tuples(phrase_stats) == [(2, 3)]


@pytest.mark.parametrize("target", ["", "ca", "ab𝔠a"])
def test_edit_distance_matches_reference_for_all_short_words(spark, target):
    words = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("abc𝔠", repeat=length)
    ]
    distances_df = create_df(
        spark, "word string", [(word,) for word in words]
    ).withColumn("d", edit_distance(col("word"), target, 2))
    reference_distances = {word: alignment_distance(word, target) for word in words}
    assert dict(collect_tuples(distances_df)) == {
        word: distance if distance <= 2 else None
        for word, distance in reference_distances.items()
    }
