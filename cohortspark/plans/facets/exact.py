"""Exact facets and statistics of the sample documents."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from cohortspark.operators import clauses as q
from cohortspark.operators import facets
from cohortspark.operators.search import SearchRequest
from cohortspark.plans.repository import ANALYST, GUEST, Repository

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def facet_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = GUEST,
    fields: Sequence[str] = ("population", "phase1_lc_centers", "family_id", "centers"),
    size: int = 10,
    index_path: str | None = None,
) -> DataFrame:
    """Count documents for the top values of keyword and array fields, with a combined count for all other values."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    return facets.terms_facets(repository.visible_samples(member), fields, size)


def facet_value_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    fields: Sequence[str] = (
        "root_id",
        "population",
        "family_id",
        "ebv_coverage",
        "centers",
    ),
    index_path: str | None = None,
) -> DataFrame:
    """Count values, distinct values and documents with a missing value for each field."""
    return facets.value_counts(
        Repository(spark, data_dir, output_dir, index_path).visible_samples(member),
        fields,
    )


def facet_filter_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Count documents in overlapping range and filter buckets, with each bucket's max id, coverage and file size."""
    coverage_ranges = {"low": (None, 10), "middle": (5, 30), "high": (30, None)}
    buckets = {
        **facets.range_buckets("ebv_coverage", coverage_ranges, missing="missing"),
        "vel": q.term("population", "VEL"),
        "arq": q.term("centers", "ARQ"),
        "nobody": q.term("population", "XXX"),
        "all": q.match_all(),
    }
    return facets.filter_buckets(
        Repository(spark, data_dir, output_dir, index_path).visible_samples(member),
        buckets,
        max_root_id=("max", "root_id"),
        max_ebv_coverage=("max", "ebv_coverage"),
        max_file_bytes=("max", "data_files.size_bytes"),
    )


def facet_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    fields: Sequence[str] = (
        "ebv_coverage",
        "total_lc_sequence",
        "data_files.size_bytes",
    ),
    index_path: str | None = None,
) -> DataFrame:
    """Summarize the numeric fields of the female samples: count, min, max, sum, mean and dispersion."""
    response = Repository(spark, data_dir, output_dir, index_path).search(
        member, SearchRequest(q.term("gender", "female"))
    )
    return facets.compute_field_stats(response.matches, fields)


def facet_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    percents: Sequence[float] = PERCENTS,
    index_path: str | None = None,
) -> DataFrame:
    """Compute exact percentiles of EBV coverage for each super-population."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    documents = repository.search(
        member, SearchRequest(q.exists("super_population"))
    ).matches
    return facets.percentiles(documents, "ebv_coverage", percents, ["super_population"])


def facet_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    field: str = "ebv_coverage",
    interval: float = 5,
    index_path: str | None = None,
) -> DataFrame:
    """Compute a fixed-width histogram of a numeric field, including empty buckets."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    return facets.histogram(repository.visible_samples(member), field, interval)


def facet_date_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Count documents by creation month, with a running total, monthly change and three-month moving average."""
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    monthly_counts = facets.date_histogram(documents, "date_created", "month")
    return facets.bucket_series(monthly_counts, window=3).withColumnRenamed(
        "bucket_start", "month_start"
    )


def facet_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Drill down from super-population to population to sequencing center, with the mean coverage of each bucket."""
    level_sizes = {"super_population": 3, "population": 3, "centers": 2}
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    tree = facets.facet_tree(
        documents, level_sizes, mean_ebv_coverage=avg("ebv_coverage")
    )
    return tree.withColumnRenamed("centers", "center")


def facet_composite_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    size: int = 10,
    after_key: Sequence[Any] | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Count documents by population, platform and center. Return all pages, or only the one following ``after_key``."""
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    fields = ["population", "phase1_e_platform", "centers"]
    if after_key is None:
        pages = facets.composite_pages(documents, fields, size)
    else:
        pages = facets.composite_page(documents, fields, size, after_key)
    return pages.withColumnRenamed("centers", "center")
