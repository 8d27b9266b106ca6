"""Queries across snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.operators import snapshots
from cohortspark.operators.access import filter_discoverable_snapshots
from cohortspark.operators.frames import union_labelled
from cohortspark.operators.overlap import find_similar_snapshots
from cohortspark.plans.repository import ANALYST, Repository


def union_snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    population: str = "VEL",
) -> DataFrame:
    """List a population's samples across all sample snapshots, labelled with the snapshot name."""
    repository = Repository(spark, data_dir, output_dir)
    samples = repository["sample_info"].filter(col("population") == population)
    roots = snapshots.get_requested_roots(
        repository.sample_snapshots(), repository["snapshot_roots"], "snapshot_name"
    )
    snapshot_samples = snapshots.select_roots(samples, "sample_id", roots)
    return snapshot_samples.select(
        "snapshot_name", "sample_id", "population", "population_description"
    )


def find_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    text: str | None = "panel",
    name: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Search snapshots the member has a role on. Return a newest-first page, a name-sorted page and the total count."""
    repository = Repository(spark, data_dir, output_dir)
    matches = snapshots.search_snapshots(
        repository["snapshots"], text, name, snapshot_id
    )
    matches = filter_discoverable_snapshots(matches, repository["policies"], member)
    pages = {
        "newest": snapshots.paginate_catalog(matches),
        "by_name": snapshots.paginate_catalog(
            matches, "snapshot_name", descending=False, offset=1, limit=25
        ),
    }
    return union_labelled(pages, "request_name").select(
        "request_name",
        "row_no",
        "snapshot_id",
        "snapshot_name",
        "description",
        "created_at",
        "total",
    )


def list_root_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign row numbers to each sample snapshot's root ids in ascending order, including duplicates."""
    repository = Repository(spark, data_dir, output_dir)
    return snapshots.number_root_ids(
        repository["sample_info"],
        "sample_id",
        repository.roots_of(repository.sample_snapshots()),
    )


def snapshot_overlap(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_jaccard: float = 0.5,
) -> DataFrame:
    """Find all near-duplicate snapshot pairs by the Jaccard similarity of their root values."""
    repository = Repository(spark, data_dir, output_dir)
    return find_similar_snapshots(
        repository.roots_of(repository["snapshots"]), min_jaccard
    )
