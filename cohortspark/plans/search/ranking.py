"""Jobs that rank, sort and paginate search hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log

from cohortspark.operators import clauses as q
from cohortspark.operators import search
from cohortspark.operators.frames import union_labelled
from cohortspark.operators.search import SearchRequest, SortKey
from cohortspark.plans.repository import ANALYST, GUEST, Repository


def rank_bm25(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    text: str = "Blood sample contamination",
    size: int = 10,
    index_path: str | None = None,
) -> DataFrame:
    """Return the top hits for ``text`` in ``notes``, scored by BM25 over the documents visible to the member."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    hits = repository.search(
        member, SearchRequest(q.match("notes", text), size=size)
    ).hits
    return hits.selectExpr("row_no", "root_id", "_score AS score")


def rank_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    text: str = "coverage",
    unwanted: str = "failed withdrawn",
    index_path: str | None = None,
) -> DataFrame:
    """Score all notes that match ``text``, halving the score of those that also contain a term from ``unwanted``."""
    negative_query = q.match("notes", unwanted)
    query = q.boosting(q.match("notes", text), negative_query, negative_boost=0.5)
    hits = (
        Repository(spark, data_dir, output_dir, index_path)
        .search(member, SearchRequest(query))
        .all_hits
    )
    return hits.select(
        "root_id",
        negative_query(hits).holds().alias("demoted"),
        col("_score").alias("score"),
    )


def rank_multi_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    text: str = "northern river",
    size: int = 100,
    index_path: str | None = None,
) -> DataFrame:
    """Search all text fields, ranking by the best field's score plus the other scores weighted by a tie breaker."""
    query = q.multi_match(
        ["notes", "population_description", "super_population_description"],
        text,
        tie_breaker=0.3,
    )
    hits = (
        Repository(spark, data_dir, output_dir, index_path)
        .search(member, SearchRequest(query, size=size))
        .hits
    )
    return hits.selectExpr("row_no", "root_id", "_score AS score")


def rank_function_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = GUEST,
    size: int = 100,
    index_path: str | None = None,
) -> DataFrame:
    """Rank female samples by a constant score multiplied by their log-scaled EBV coverage."""
    factor = log(2 + greatest("ebv_coverage", lit(0.0)))
    query = q.function_score(q.constant_score(q.term("gender", "female"), 2), factor)
    hits = (
        Repository(spark, data_dir, output_dir, index_path)
        .search(member, SearchRequest(query, size=size))
        .hits
    )
    return hits.selectExpr("row_no", "root_id", "ebv_coverage", "_score AS score")


def page_sorted_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    size: int = 10,
    index_path: str | None = None,
) -> DataFrame:
    """Return pages of documents sorted by population and coverage, using both offset and keyset pagination."""
    visible_docs = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    documents = visible_docs.select("root_id", "population", "ebv_coverage")
    sort_keys = [SortKey("population"), SortKey("ebv_coverage", descending=True)]
    pages = {
        "first": search.paginate_hits(documents, sort_keys, size),
        "offset": search.paginate_hits(documents, sort_keys, size, offset=20),
        "after": search.paginate_hits(
            documents, sort_keys, size, after=("OSK", 12.5, "KQ")
        ),
        "after_null": search.paginate_hits(
            documents, sort_keys, size, after=("VEL", None, "KQ")
        ),
    }
    return union_labelled(pages, "page_name").select(
        "page_name", "row_no", *documents.columns
    )


def top_hits_per_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Return the top three samples per population and the top sample per family by ``total_lc_sequence``."""
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    sort_keys = [SortKey("total_lc_sequence", descending=True)]
    groups = {
        group_field: search.top_hits_per_group(documents, group_field, size, sort_keys)
        for group_field, size in (("population", 3), ("family_id", 1))
    }
    return union_labelled(groups, "group_field").select(
        "group_field", "group_value", "row_no", "root_id", "total_lc_sequence"
    )
