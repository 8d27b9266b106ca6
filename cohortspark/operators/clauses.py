"""Composable search clauses that nest to any depth and compile to native column expressions.

A clause on an array matches if any element matches. Nulls never match a clause, so they match its
negation. A field that is missing from the index matches nothing.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    isnotnull,
    length,
    lit,
    when,
)

from cohortspark.functions.arrays import evaluate_once
from cohortspark.functions.text import (
    edit_distance,
    contains_phrase,
    phrase_count,
    tokenize_query,
    terms_found,
    wildcard_match,
)
from cohortspark.operators.fields import Field, field_values, find_field
from cohortspark.operators.relevance import RelevanceScorer, Term

MAX_FUZZINESS = 2


@dataclass(frozen=True, eq=False)
class Condition:
    """A clause bound to an index.

    ``matches`` may be null for a non-match; coalescing it to false would prevent Parquet predicate pushdown.
    ``score`` is valid only for matching rows and requires the statistics of ``terms``.
    """

    matches: Column
    score: Callable[[RelevanceScorer], Column]
    terms: frozenset[Term] = frozenset()

    def holds(self) -> Column:
        return coalesce(self.matches, lit(False))

    def score_or_zero(self, scorer: RelevanceScorer) -> Column:
        return when(self.matches, self.score(scorer)).otherwise(0.0)


Clause = Callable[[DataFrame], Condition]


def match_all(boost: float = 1.0) -> Clause:
    return lambda _: _constant_condition(lit(True), boost)


def match_none() -> Clause:
    return lambda _: _constant_condition(lit(False), 0.0)


def term(name: str, value: Any, boost: float = 1.0) -> Clause:
    """Match an exact value, scored by relevance. On a text field, the unanalyzed value is compared with each token."""

    def bind(field: Field) -> Condition:
        return Condition(
            field.equals(value),
            lambda scorer: scorer.score(field, value) * boost,
            frozenset([(name, value)]),
        )

    return _field_clause(name, bind)


def terms(name: str, values: Sequence[Any], boost: float = 1.0) -> Clause:
    """Match any of ``values`` with a constant score. Use on ``root_id`` to fetch documents by id."""

    def bind(field: Field) -> Condition:
        literals = [field.literal(value) for value in values]
        if not literals:
            return _constant_condition(lit(False), boost)
        matches = (
            arrays_overlap(field.column, array(*literals))
            if field.is_list
            else field.column.isin(literals)
        )
        return _constant_condition(matches, boost)

    return _field_clause(name, bind)


def value_range(
    name: str,
    *,
    gt: Any = None,
    gte: Any = None,
    lt: Any = None,
    lte: Any = None,
    boost: float = 1.0,
) -> Clause:
    """Match if a single value satisfies all bounds, compared in the field's type. A type mismatch is an error."""
    bounds = [
        (operator.gt, gt),
        (operator.ge, gte),
        (operator.lt, lt),
        (operator.le, lte),
    ]

    def bind(field: Field) -> Condition:
        typed_bounds = [
            (compare, field.literal(bound))
            for compare, bound in bounds
            if bound is not None
        ]

        def is_in_range(value: Column) -> Column:
            return value.isNotNull() & _all(
                compare(value, bound) for compare, bound in typed_bounds
            )

        return _constant_condition(field.any(is_in_range), boost)

    return _field_clause(name, bind)


def wildcard(name: str, pattern: str, boost: float = 1.0) -> Clause:
    """Match an entire value against a pattern, where ``*`` matches zero or more characters and ``?`` exactly one."""
    return _match_any_value(name, lambda value: wildcard_match(value, pattern), boost)


def prefix(name: str, value_prefix: str, boost: float = 1.0) -> Clause:
    return _match_any_value(name, lambda value: value.startswith(value_prefix), boost)


def regexp(name: str, pattern: str, boost: float = 1.0) -> Clause:
    """Match an entire value against a Java regular expression."""
    return _match_any_value(
        name, lambda value: value.rlike(rf"(?s)\A(?:{pattern})\z"), boost
    )


def exists(name: str, boost: float = 1.0) -> Clause:
    """Match if the field has a non-null value. An empty string matches; an empty array does not."""
    return _field_clause(
        name,
        lambda field: _constant_condition(field.any(isnotnull), boost),
        analyzed=False,
    )


def nested(
    path: str, predicate: Callable[[Column], Column], boost: float = 1.0
) -> Clause:
    """Match if any single struct in the array at ``path`` satisfies the entire predicate."""
    return _match_any_value(path, predicate, boost)


def match(
    name: str,
    text: str,
    operator: str = "or",
    zero_terms: str = "none",
    fuzziness: int = 0,
    boost: float = 1.0,
) -> Clause:
    """Match any (``or``) or all (``and``) tokens of ``text``, scored by BM25. Keyword fields match the whole value.

    If ``text`` has no tokens, ``zero_terms`` controls whether ``none`` or ``all`` of the documents match.
    """
    if operator not in ("or", "and") or zero_terms not in ("none", "all"):
        raise ValueError(
            "operator must be 'or' or 'and', and zero_terms 'none' or 'all'"
        )
    tokens = tokenize_query(text)
    unique_tokens = list(dict.fromkeys(tokens))

    def bind(documents: DataFrame) -> Condition:
        field = find_field(documents, name)
        if field is None or not field.is_text:
            return (
                fuzzy(name, text, fuzziness, boost=boost)
                if fuzziness
                else term(name, text, boost)
            )(documents)
        if not tokens:
            return _constant_condition(lit(zero_terms == "all"), boost)
        min_matches = len(unique_tokens) if operator == "and" else 1
        if fuzziness:
            fuzzy_clauses = [fuzzy(name, token, fuzziness) for token in unique_tokens]
            return bool_query(
                should=fuzzy_clauses, minimum_should_match=min_matches, boost=boost
            )(documents)
        return Condition(
            array_size(terms_found(field.column, unique_tokens)) >= min_matches,
            lambda scorer: _sum(scorer.score(field, token) for token in tokens) * boost,
            frozenset((name, token) for token in tokens),
        )

    return bind


def match_phrase(name: str, text: str, boost: float = 1.0) -> Clause:
    """Match the tokens of ``text`` consecutively and in order. Keyword fields require an exact match."""
    tokens = tokenize_query(text)

    def bind(documents: DataFrame) -> Condition:
        field = find_field(documents, name)
        if field is None or not field.is_text or not tokens:
            return match(name, text, boost=boost)(documents)
        phrase_frequency = phrase_count(field.column, tokens)

        def score(scorer: RelevanceScorer) -> Column:
            idf = sum(scorer.rarity(field, token) for token in tokens)
            return boost * idf * scorer.saturation(field, phrase_frequency)

        return Condition(
            contains_phrase(field.column, tokens),
            score,
            frozenset((name, token) for token in tokens),
        )

    return bind


def expand_term(
    documents: DataFrame,
    name: str,
    value: str,
    fuzziness: int = MAX_FUZZINESS,
    prefix_length: int = 0,
    max_expansions: int = 50,
    transpositions: bool = True,
) -> dict[str, int]:
    """Return up to ``max_expansions`` field values closest to ``value``, mapped to their edit distances.

    Candidates must be within ``fuzziness`` edits of ``value`` and share its first ``prefix_length`` characters.
    Ties are broken by value in ascending order.
    """
    if not 0 <= fuzziness <= MAX_FUZZINESS:
        raise ValueError(f"fuzziness must be from 0 to {MAX_FUZZINESS}")
    word = col("word")
    words = documents.select(explode(field_values(documents, name)).alias("word"))
    candidates = words.filter(
        word.startswith(value[:prefix_length])
        & (F.abs(length(word) - len(value)) <= fuzziness)
    )
    # Sort instead of filtering: a filter would be pushed below the distinct and evaluated for every occurrence.
    distances = candidates.distinct().withColumn(
        "distance", edit_distance(word, value, fuzziness, transpositions)
    )
    nearest = distances.orderBy(asc_nulls_last("distance"), "word").take(max_expansions)
    return {
        row["word"]: row["distance"] for row in nearest if row["distance"] is not None
    }


def fuzzy(
    name: str,
    value: str,
    fuzziness: int = MAX_FUZZINESS,
    prefix_length: int = 0,
    max_expansions: int = 50,
    transpositions: bool = True,
    boost: float = 1.0,
) -> Clause:
    """Match any value from :func:`expand_term`, scoring a document's closest match as ``boost / (1 + distance)``."""

    def bind(documents: DataFrame) -> Condition:
        expansions = expand_term(
            documents,
            name,
            value,
            fuzziness,
            prefix_length,
            max_expansions,
            transpositions,
        )
        by_distance = {
            dist: [word for word in expansions if expansions[word] == dist]
            for dist in expansions.values()
        }
        return dis_max(
            [
                terms(name, words, boost / (1 + dist))
                for dist, words in by_distance.items()
            ]
        )(documents)

    return bind


def bool_query(
    must: Sequence[Clause] = (),
    filter: Sequence[Clause] = (),
    should: Sequence[Clause] = (),
    must_not: Sequence[Clause] = (),
    minimum_should_match: int | None = None,
    boost: float = 1.0,
) -> Clause:
    """Match all of ``must`` and ``filter``, none of ``must_not``, and at least ``minimum_should_match`` of ``should``.

    The score is the sum over ``must`` and the matching ``should`` clauses. By default, ``should`` clauses are
    optional when ``must`` or ``filter`` is given; otherwise at least one of them has to match.
    """
    min_matches = (
        int(bool(should) and not must and not filter)
        if minimum_should_match is None
        else minimum_should_match
    )

    def bind(documents: DataFrame) -> Condition:
        required, filters, optional, excluded = (
            [clause(documents) for clause in group]
            for group in (must, filter, should, must_not)
        )
        predicates = [cond.matches for cond in required + filters] + [
            ~cond.holds() for cond in excluded
        ]
        if min_matches == 1:
            predicates.append(_any(cond.matches for cond in optional))
        elif min_matches > 1:
            predicates.append(
                _sum(cond.holds().cast("int") for cond in optional) >= min_matches
            )

        def score(scorer: RelevanceScorer) -> Column:
            scores = [cond.score(scorer) for cond in required] + [
                cond.score_or_zero(scorer) for cond in optional
            ]
            return _sum(scores) * boost

        return Condition(_all(predicates), score, _collect_terms(required + optional))

    return bind


def negate(clause: Clause) -> Clause:
    """Match exactly the documents that ``clause`` does not match, including those with missing values."""
    return bool_query(must_not=[clause])


def boosting(positive: Clause, negative: Clause, negative_boost: float) -> Clause:
    """Match ``positive``, multiplying the score by ``negative_boost`` where ``negative`` also matches."""

    def bind(documents: DataFrame) -> Condition:
        return function_score(
            positive, when(negative(documents).matches, negative_boost).otherwise(1.0)
        )(documents)

    return bind


def dis_max(clauses: Sequence[Clause], tie_breaker: float = 0.0) -> Clause:
    """Match any clause. The score is the highest clause score plus ``tie_breaker`` times the sum of the others."""

    def bind(documents: DataFrame) -> Condition:
        conditions = [clause(documents) for clause in clauses]

        def combine_scores(scores: Column) -> Column:
            max_score = array_max(scores)
            return max_score + tie_breaker * (
                aggregate(scores, lit(0.0), lambda acc, x: acc + x) - max_score
            )

        def score(scorer: RelevanceScorer) -> Column:
            return evaluate_once(
                array(lit(0.0), *(cond.score_or_zero(scorer) for cond in conditions)),
                combine_scores,
            )

        return Condition(
            _any(cond.matches for cond in conditions), score, _collect_terms(conditions)
        )

    return bind


def multi_match(
    names: Sequence[str], text: str, tie_breaker: float = 0.0, operator: str = "or"
) -> Clause:
    """Apply :func:`match` to multiple fields and combine the scores with :func:`dis_max`."""
    return dis_max([match(name, text, operator) for name in names], tie_breaker)


def constant_score(clause: Clause, boost: float = 1.0) -> Clause:
    return lambda documents: _constant_condition(clause(documents).matches, boost)


def function_score(clause: Clause, factor: Column) -> Clause:
    """Multiply the score of ``clause`` by a per-document expression without changing which documents match."""

    def bind(documents: DataFrame) -> Condition:
        inner = clause(documents)
        return Condition(
            inner.matches, lambda scorer: inner.score(scorer) * factor, inner.terms
        )

    return bind


def _constant_condition(matches: Column, score: float) -> Condition:
    return Condition(matches, lambda _: lit(float(score)))


def _field_clause(
    name: str, bind: Callable[[Field], Condition], analyzed: bool = True
) -> Clause:
    def clause(documents: DataFrame) -> Condition:
        field = find_field(documents, name, analyzed)
        return bind(field) if field else match_none()(documents)

    return clause


def _match_any_value(
    name: str, predicate: Callable[[Column], Column], boost: float
) -> Clause:
    return _field_clause(
        name, lambda field: _constant_condition(field.any(predicate), boost)
    )


def _collect_terms(conditions: Iterable[Condition]) -> frozenset[Term]:
    return frozenset().union(*(cond.terms for cond in conditions))


def _all(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, lit(True))


def _any(predicates: Iterable[Column]) -> Column:
    return reduce(operator.or_, predicates, lit(False))


def _sum(scores: Iterable[Column]) -> Column:
    return reduce(operator.add, scores, lit(0.0))
