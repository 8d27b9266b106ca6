"""Approximate facets that accept a bounded error in exchange for a fixed-size shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import sketches
from cohortspark.operators.cleaning import flatten_records
from cohortspark.plans.facets.exact import PERCENTS
from cohortspark.plans.repository import ANALYST, Repository


def approx_facet_cardinality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    index_path: str | None = None,
) -> DataFrame:
    """Estimate the number of distinct families and of distinct words in ``notes`` per super-population."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    documents = repository.visible_samples(member).dropna(subset=["super_population"])
    return sketches.approx_cardinality(
        documents,
        ["super_population"],
        approx_families="family_id",
        approx_words="notes",
    )


def approx_facet_percentiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    percents: Sequence[float] = PERCENTS,
    index_path: str | None = None,
) -> DataFrame:
    """Estimate percentiles of file size for each file format."""
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    files = flatten_records(documents, "data_files").dropna(subset=["file_format"])
    estimates = sketches.approx_percentiles(
        files, "size_bytes", percents, ["file_format"]
    )
    return estimates.selectExpr(
        "file_format", "pct", "value_count", "pct_value AS approx_bytes"
    )


def approx_top_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    min_support: float = 0.01,
    index_path: str | None = None,
) -> DataFrame:
    """Find all ``notes`` terms that occur in at least a ``min_support`` fraction of documents, with estimated counts."""
    documents = Repository(spark, data_dir, output_dir, index_path).visible_samples(
        member
    )
    return sketches.frequent_terms(
        documents, "notes", min_support, error=min_support / 10
    )
