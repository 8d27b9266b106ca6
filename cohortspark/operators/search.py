"""Access-controlled search: hits, total count and aggregations over the documents a member can access."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    lit,
    struct,
)

from cohortspark.operators.access import filter_visible_documents
from cohortspark.operators.clauses import Clause, match_all
from cohortspark.operators.fields import get_field_or_empty, field_values
from cohortspark.operators.frames import union_labelled
from cohortspark.operators.index import Index
from cohortspark.operators.mapping import analyze_once, drop_token_columns
from cohortspark.operators.ordering import top_rows
from cohortspark.operators.policies import PolicyStore
from cohortspark.operators.relevance import Bm25Params, RelevanceScorer

# Round scores to this many decimals when sorting, so floating-point error does not affect the order of hits.
SCORE_DECIMALS = 9

# Any function of the matching documents, such as a facet bound to a field.
Aggregation = Callable[[DataFrame], DataFrame]


class SortKey(NamedTuple):
    """A sort field and direction. Nulls always sort last. Arrays sort by their min, or max if ``descending``."""

    field: str
    descending: bool = False


BY_SCORE = (SortKey("_score", descending=True),)


@dataclass(frozen=True)
class SearchRequest:
    """Search parameters. ``post_filter`` applies only to hits and the total; ``min_score`` also affects aggregations.

    ``after`` is the pagination cursor: one value per sort key, then a root id. ``fields`` limits the fields returned.
    """

    query: Clause | None = None
    aggregations: Mapping[str, Aggregation] = field(default_factory=dict)
    size: int = 10
    sort: Sequence[SortKey] = BY_SCORE
    offset: int = 0
    after: Sequence[Any] | None = None
    fields: Sequence[str] | None = None
    post_filter: Clause | None = None
    min_score: float | None = None
    bm25: Bm25Params = Bm25Params()


class SearchResponse:
    """The results of a search request over the documents in ``visible_df``. Each property is computed lazily."""

    def __init__(self, visible_df: DataFrame, request: SearchRequest):
        self._visible = visible_df
        self._request = request
        self._condition = (request.query or match_all())(visible_df)

    @cached_property
    def _scored(self) -> DataFrame:
        score = self._condition.score(
            RelevanceScorer(self._visible, self._condition.terms, self._request.bm25)
        )
        analyzed_df = analyze_once(
            self._visible, (name for name, _ in self._condition.terms)
        )
        scored_df = analyzed_df.filter(self._condition.matches).withColumn(
            "_score", score
        )
        return (
            scored_df
            if self._request.min_score is None
            else scored_df.filter(col("_score") >= self._request.min_score)
        )

    @cached_property
    def matches(self) -> DataFrame:
        """The matching documents used for aggregations. Scoring is skipped unless ``min_score`` is set."""
        if self._request.min_score is None:
            return self._visible.filter(self._condition.matches)
        return self._scored.drop("_score")

    @cached_property
    def all_hits(self) -> DataFrame:
        """The full cohort: all hits with their ``_score``, unsorted and unpaginated."""
        return self._post_filtered(self._scored)

    @cached_property
    def hits(self) -> DataFrame:
        """The requested page of hits, with ``_score`` and a page-relative ``row_no``."""
        request = self._request
        page_df = drop_token_columns(
            paginate_hits(
                self.all_hits, request.sort, request.size, request.offset, request.after
            )
        )
        if request.fields is None:
            return page_df
        metadata_columns = [
            name
            for name in ("row_no", "_index", "root_id", "_score")
            if name in page_df.columns
        ]
        return page_df.select(*dict.fromkeys([*metadata_columns, *request.fields]))

    @cached_property
    def total(self) -> DataFrame:
        """A single row with the exact number of hits as ``doc_count``."""
        return self._post_filtered(self.matches).agg(count("*").alias("doc_count"))

    @cached_property
    def aggregations(self) -> dict[str, DataFrame]:
        return {
            name: aggregate(self.matches)
            for name, aggregate in self._request.aggregations.items()
        }

    def _post_filtered(self, documents: DataFrame) -> DataFrame:
        post_filter = self._request.post_filter
        return (
            documents
            if post_filter is None
            else documents.filter(post_filter(self._visible).matches)
        )


def search(
    index: DataFrame | Mapping[str, DataFrame],
    policies: DataFrame,
    member: str,
    request: SearchRequest | None = None,
    max_hits: int | None = None,
) -> SearchResponse:
    """Search one index or a mapping of named indexes as ``member``. Multi-index hits include an ``_index`` column.

    The access filter is applied first, so documents the member cannot access never affect hits, counts
    or scores. ``max_hits`` overrides the request size; use 0 to get only the total and aggregations.
    """
    if isinstance(index, Mapping):
        visible_df = union_labelled(
            {
                name: filter_visible_documents(df, policies, member)
                for name, df in index.items()
            },
            "_index",
        )
    else:
        visible_df = filter_visible_documents(index, policies, member)
    request = request or SearchRequest()
    return SearchResponse(
        visible_df, request if max_hits is None else replace(request, size=max_hits)
    )


def search_written(
    index_path: str,
    policies: DataFrame,
    member: str,
    request: SearchRequest | None = None,
) -> SearchResponse:
    """Search the current state of the index at ``index_path`` using its stored tokens. Raise if no index exists there.

    Grants come from the persisted policies that govern the index, falling back to ``policies`` if none exist.
    """
    index = Index(policies.sparkSession, index_path)
    if (policy_source := index.governor()) and PolicyStore(
        policy_source
    ).table.exists():
        policies = PolicyStore(policy_source).table.read()
    return search(index.read(), policies, member, request)


def multi_search(
    index: DataFrame,
    policies: DataFrame,
    member: str,
    queries: Mapping[str, Clause],
    scored: bool = False,
) -> DataFrame:
    """Run several queries in one scan and return all matches with ``query_name`` and, if ``scored``, ``_score``."""
    visible_df = filter_visible_documents(index, policies, member)
    conditions = {name: query(visible_df) for name, query in queries.items()}
    scorer = (
        RelevanceScorer(
            visible_df, {term for cond in conditions.values() for term in cond.terms}
        )
        if scored
        else None
    )
    query_results = []
    for name, condition in conditions.items():
        score_columns = (
            [condition.score_or_zero(scorer).alias("_score")] if scored else []
        )
        query_results.append(
            struct(
                lit(name).alias("query_name"),
                condition.matches.alias("_matches"),
                *score_columns,
            )
        )
    return (
        visible_df.select(inline(array(*query_results)), "*")
        .filter("_matches")
        .drop("_matches")
    )


def paginate_hits(
    hits: DataFrame,
    sort: Sequence[SortKey] = BY_SCORE,
    size: int = 10,
    offset: int = 0,
    after: Sequence[Any] | None = None,
) -> DataFrame:
    """Return one page of sorted hits with a 1-based ``row_no``, breaking ties by root id.

    Each task retains ``offset + size`` rows, so use the ``after`` cursor for deep pagination.
    """
    sort_keys = _with_tiebreaker(sort)
    if after is not None:
        hits = hits.filter(sorts_after(hits, sort_keys, after))
    page_df = top_rows(hits, _sort_expressions(hits, sort_keys), size, offset=offset)
    return page_df.withColumn("row_no", col("row_no") - offset)


def top_hits_per_group(
    hits: DataFrame, name: str, size: int = 1, sort: Sequence[SortKey] = BY_SCORE
) -> DataFrame:
    """Return the top hits per ``group_value`` of a field, with a 1-based ``row_no``. Size 1 collapses on the field."""
    exploded_df = hits.withColumn(
        "group_value", explode(field_values(hits, name, distinct=True))
    )
    return top_rows(
        exploded_df,
        _sort_expressions(hits, _with_tiebreaker(sort)),
        size,
        ["group_value"],
    )


def sorts_after(
    df: DataFrame, sort_keys: Sequence[SortKey], after: Sequence[Any]
) -> Column:
    """Build a keyset pagination predicate for rows that sort strictly after the ``after`` cursor."""
    if len(after) != len(sort_keys):
        raise ValueError(
            f"the last key seen needs a value for each of {[key.field for key in sort_keys]}"
        )
    is_after = lit(False)
    for key, cursor_value in zip(reversed(sort_keys), reversed(after)):
        value = _sort_value(df, key)
        if cursor_value is None:
            is_after = value.isNull() & is_after
        else:
            bound = get_field_or_empty(df, key.field, analyzed=False).literal(
                cursor_value
            )
            bound = F.round(bound, SCORE_DECIMALS) if key.field == "_score" else bound
            is_after = (
                value.isNull()
                | (value < bound if key.descending else value > bound)
                | ((value == bound) & is_after)
            )
    return is_after


def _with_tiebreaker(sort: Sequence[SortKey]) -> list[SortKey]:
    return (
        list(sort)
        if any(key.field == "root_id" for key in sort)
        else [*sort, SortKey("root_id")]
    )


def _sort_expressions(df: DataFrame, sort_keys: Sequence[SortKey]) -> list[Column]:
    order_by = [
        (desc_nulls_last if key.descending else asc_nulls_last)(_sort_value(df, key))
        for key in sort_keys
    ]
    return [*order_by, asc("_index")] if "_index" in df.columns else order_by


def _sort_value(df: DataFrame, key: SortKey) -> Column:
    if key.field == "_score":
        return F.round("_score", SCORE_DECIMALS)
    sort_field = get_field_or_empty(df, key.field, analyzed=False)
    if sort_field.is_list:
        return (
            array_max(sort_field.column)
            if key.descending
            else array_min(sort_field.column)
        )
    return sort_field.column
