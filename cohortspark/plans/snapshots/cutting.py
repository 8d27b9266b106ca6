"""Jobs that extract and write all snapshots of each asset."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.model import Asset
from cohortspark.operators.frames import union_labelled
from cohortspark.operators.snapshot_requests import read_claims
from cohortspark.operators.snapshots import SnapshotExtract, create_snapshots
from cohortspark.plans.repository import (
    DONOR_LIBRARIES,
    SAMPLE_BAM,
    SAMPLE_PEDIGREE,
    Repository,
)


def cut_catalogued(repository: Repository, asset: Asset) -> SnapshotExtract:
    """Extract and write an asset's catalogued snapshots. Snapshots created by a request are left unchanged."""
    catalog = repository.snapshots_of(asset).join(
        read_claims(repository.workspace), "snapshot_id", "left_anti"
    )
    return create_snapshots(
        repository.workspace,
        repository.dataset(asset),
        asset,
        repository.roots_of(catalog),
    )


def create_pedigree_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create snapshots of the selected samples and their families' pedigree rows."""
    extract = cut_catalogued(Repository(spark, data_dir, output_dir), SAMPLE_PEDIGREE)
    columns = ["row_id", "family_id", "population", "relationship"]
    aligned_tables = {
        "sample_info": extract.tables["sample_info"]
        .withColumnRenamed("sample_id", "row_id")
        .select("snapshot_id", *columns),
        "pedigree": extract.tables["pedigree"]
        .withColumnRenamed("individual_id", "row_id")
        .select("snapshot_id", *columns),
    }
    return union_labelled(aligned_tables, "table_name").select(
        "snapshot_id", "table_name", *columns
    )


def create_bam_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create snapshots of the selected samples and their alignment file ids."""
    extract = cut_catalogued(Repository(spark, data_dir, output_dir), SAMPLE_BAM)
    return union_labelled(extract.tables, "table_name").select(
        "snapshot_id",
        "table_name",
        "sample_id",
        "population",
        "bam_file_path",
        "bam_file_ref",
    )


def create_lab_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create snapshots of the selected donors with their biosamples, related activities and resulting libraries."""
    extract = cut_catalogued(Repository(spark, data_dir, output_dir), DONOR_LIBRARIES)
    return union_labelled(extract.tables, "record_kind").select(
        "snapshot_id", "record_kind", "record_id", "load_tag"
    )
