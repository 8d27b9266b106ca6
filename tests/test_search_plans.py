"""Check search execution plans for redundant tokenization and for predicate pushdown."""

import pytest

from cohortspark.operators import clauses as q
from cohortspark.operators.search import SearchRequest
from cohortspark.plans.repository import ANALYST, Repository
from cohortspark.plans.search.filters import search_phrase
from cohortspark.plans.search.ranking import rank_bm25, rank_boosting, rank_multi_match
from tests.support import executed_plan


@pytest.mark.parametrize(
    "job, fields",
    [(rank_bm25, 1), (rank_boosting, 1), (rank_multi_match, 3), (search_phrase, 1)],
)
def test_each_text_field_is_analyzed_once(spark, data_root, job, fields):
    assert (
        executed_plan(job(spark, str(data_root / "sf0.001"))).count(
            "regexp_extract_all(lower("
        )
        == fields
    )


def test_keyword_filter_is_pushed_down_in_scored_text_query(spark, data_root):
    query = q.bool_query(
        must=[q.match("notes", "blood")], filter=[q.term("population", "VEL")]
    )
    hits = (
        Repository(spark, str(data_root / "sf0.001"))
        .search(ANALYST, SearchRequest(query))
        .all_hits
    )
    assert "EqualTo(population,VEL)" in executed_plan(hits)
