"""Jobs that select cohorts with term, range, pattern, full-text and nested queries. Each returns all matches."""

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_size,
    col,
    from_json,
    lit,
    sort_array,
    transform,
    when,
)

from cohortspark.functions.text import (
    phrase_count,
    phrase_position,
    tokenize_query,
    terms_found,
)
from cohortspark.operators import clauses as q
from cohortspark.operators.mapping import analyze_once, token_column
from cohortspark.operators.search import SearchRequest, SearchResponse, multi_search
from cohortspark.plans.repository import ANALYST, Repository

NOTE_TOKENS = token_column("notes")


def _run_queries(
    repository: Repository,
    member: str,
    queries: dict[str, q.Clause],
    scored: bool = False,
) -> DataFrame:
    return multi_search(
        repository.sample_index(), repository["policies"], member, queries, scored
    )


def search_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Filter by exact terms on keyword, array, id and text fields. Query terms are not tokenized or lowercased."""
    queries = {
        "term": q.term("population", "VEL"),
        "terms": q.terms("phase1_e_platform", ["SOLVA", "NANORA"]),
        "whole_value": q.term("phase1_lc_centers", "BLYX"),
        "list": q.terms("centers", ["CORV", "DUNE"]),
        "ids": q.terms("root_id", ["KQ00002", "KQ00004", "nobody"]),
        "token": q.term("population_description", "river"),
        "upper_token": q.term("population_description", "River"),
        "no_terms": q.terms("population", []),
    }
    repository = Repository(spark, data_dir, output_dir, index_path)
    return _run_queries(repository, member, queries).select("query_name", "root_id")


def search_ranges(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Run range queries on numeric, timestamp, string and array fields, comparing in each field's data type."""
    queries = {
        "number": q.value_range("ebv_coverage", gte=10, lt=20),
        "open_ended": q.value_range("total_lc_sequence", gt=30_000_000_000),
        "date": q.value_range(
            "date_created", gte=datetime(2023, 1, 1), lt=datetime(2024, 1, 1)
        ),
        "text": q.value_range("family_id", gt="FM12", lte="FM2"),
        "list": q.value_range("centers", gte="C", lt="E"),
    }
    repository = Repository(spark, data_dir, output_dir, index_path)
    return _run_queries(repository, member, queries).select("query_name", "root_id")


def search_patterns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Run constant-score wildcard, prefix and regular expression queries on keyword fields."""
    queries = {
        "wildcard": q.wildcard("root_id", "VZ*1?", boost=12),
        "literal": q.wildcard("family_id", "FM_*"),
        "list_wildcard": q.wildcard("centers", "?LY*"),
        "prefix": q.prefix("phase1_lc_centers", "ARQ,"),
        "regexp": q.regexp("family_id", "FM[1-4][0-9]*[05]"),
    }
    matches = _run_queries(
        Repository(spark, data_dir, output_dir, index_path),
        member,
        queries,
        scored=True,
    )
    return matches.selectExpr("query_name", "root_id", "_score AS score")


def search_missing_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Find documents where a field is present or missing. Negated clauses also match documents with no value."""
    queries = {
        "has_notes": q.exists("notes"),
        "no_centers": q.negate(q.exists("centers")),
        "not_lumex": q.negate(q.term("phase1_e_platform", "LUMEX")),
        "not_arq": q.negate(q.term("centers", "ARQ")),
        "not_high": q.negate(q.value_range("ebv_coverage", gte=10)),
        "unknown_field": q.exists("colour"),
    }
    repository = Repository(spark, data_dir, output_dir, index_path)
    return _run_queries(repository, member, queries).select("query_name", "root_id")


def search_match_text(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    any_of: str = "Saliva, CAFÉ проба",
    all_of: str = "low-coverage Blood",
    index_path: str | None = None,
) -> DataFrame:
    """Run full-text queries on ``notes`` that require any or all query terms, and count the matched terms."""
    queries = {
        "any": q.match("notes", any_of),
        "all": q.match("notes", all_of, operator="and"),
        "empty_none": q.match("notes", "?!"),
        "empty_all": q.match("notes", "?!", zero_terms="all"),
        "keyword": q.match("population", "OSK"),
    }
    query_name = col("query_name")
    matched_term_count = (
        when(
            query_name == "any",
            array_size(terms_found(col(NOTE_TOKENS), tokenize_query(any_of))),
        )
        .when(query_name == "all", len(set(tokenize_query(all_of))))
        .otherwise((query_name == "keyword").cast("int"))
    )
    matches = _run_queries(
        Repository(spark, data_dir, output_dir, index_path), member, queries
    )
    return matches.select(
        "query_name", "root_id", matched_term_count.alias("matched_terms")
    )


def search_phrase(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    phrase: str = "Cell line",
    index_path: str | None = None,
) -> DataFrame:
    """Run an exact phrase query on ``notes`` and return each match's occurrence count and first position."""
    visible_docs = analyze_once(
        Repository(spark, data_dir, output_dir, index_path).visible_samples(member),
        ["notes"],
    )
    matches = visible_docs.filter(q.match_phrase("notes", phrase)(visible_docs).matches)
    note_tokens = col(NOTE_TOKENS)
    phrase_tokens = tokenize_query(phrase)
    return matches.select(
        "root_id",
        phrase_count(note_tokens, phrase_tokens).cast("bigint").alias("phrase_count"),
        phrase_position(note_tokens, phrase_tokens)
        .cast("bigint")
        .alias("first_position"),
    )


def search_fuzzy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    word: str = "coverage",
    fuzziness: int = 2,
    index_path: str | None = None,
) -> DataFrame:
    """Run a fuzzy search by expanding a word to the closest terms, by edit distance, in the visible notes."""
    visible_docs = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    distances = q.expand_term(visible_docs, "notes", word, fuzziness)
    matches = SearchResponse(
        visible_docs, SearchRequest(q.terms("notes", list(distances)))
    ).matches
    doc_terms = matches.select(
        "root_id",
        sort_array(terms_found(col(NOTE_TOKENS), list(distances))).alias(
            "matched_terms"
        ),
    )
    distance_map = from_json(lit(json.dumps(distances)), "map<string,int>")
    return doc_terms.withColumn(
        "distance",
        array_min(transform("matched_terms", lambda term: distance_map[term])),
    )


def search_nested_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    file_format: str = "bam",
    platform: str = "SOLVA",
    min_bytes: int = 10_000_000_000,
    index_path: str | None = None,
) -> DataFrame:
    """Find samples where the same file matches format, platform and minimum size. Count those files and their bytes."""

    def is_match(file: Column) -> Column:
        return (
            (file["file_format"] == file_format)
            & (file["platform"] == platform)
            & (file["size_bytes"] >= min_bytes)
        )

    repository = Repository(spark, data_dir, output_dir, index_path)
    matches = repository.search(
        member, SearchRequest(q.nested("data_files", is_match))
    ).matches
    return matches.withColumn(
        "_sizes", F.filter("data_files", is_match)["size_bytes"]
    ).select(
        "root_id",
        array_size("_sizes").cast("bigint").alias("matching_files"),
        aggregate(
            "_sizes", lit(0).cast("bigint"), lambda total, size: total + size
        ).alias("matching_bytes"),
    )


def search_bool(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Select a cohort with nested must, filter, should and must-not clauses, summing the must and should scores."""
    origin_query = q.bool_query(
        should=[
            q.constant_score(q.term("population", "VEL")),
            q.constant_score(q.term("centers", "ARQ"), 0.25),
        ],
        boost=3,
    )
    cohort_query = q.bool_query(
        must=[q.match_all(1.2)],
        filter=[q.terms("super_population", ["NRV", "KOA", "ZEP"])],
        must_not=[q.term("phase1_e_platform", "IONQUE"), q.term("centers", "HALQ")],
        should=[
            q.constant_score(q.term("gender", "female"), 2),
            q.value_range("ebv_coverage", gte=15, boost=0.5),
            origin_query,
        ],
        minimum_should_match=2,
    )
    hits = (
        Repository(spark, data_dir, output_dir, index_path)
        .search(member, SearchRequest(cohort_query))
        .all_hits
    )
    return hits.selectExpr("root_id", "_score AS score")
