"""Drift detection for donor snapshots, based on the laboratory load history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cohortspark.functions.times import load_tag_column
from cohortspark.operators import versions
from cohortspark.operators.frames import union_all
from cohortspark.operators.loading import filter_valid_versions
from cohortspark.operators.snapshots import get_snapshots_by_name, get_requested_roots
from cohortspark.plans.ingest.tables import LAB_KEY, LAB_LOADS
from cohortspark.plans.repository import DONOR_LIBRARIES, Repository

# Excluded from comparison: these track when a record was loaded or saved, not its content.
_METADATA_COLUMNS = ("load_tag", "modified_at")


def lab_snapshot_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Compare each donor snapshot, as of its creation time, with a current extract of the same donors.

    This shows a data steward which snapshots to republish. Every record in either extract is returned as added,
    dropped, revised or unchanged, with any changed fields, such as consent. The ``snapshot_drift`` report counts
    records by status for each snapshot. Pass a load tag as ``as_of`` to override every snapshot's creation time.
    """
    repository = Repository(spark, data_dir, output_dir)
    catalog = repository.snapshots_of(DONOR_LIBRARIES)
    if snapshot_names is not None:
        catalog = get_snapshots_by_name(catalog, snapshot_names)
    catalog_with_as_of = catalog.withColumn(
        "as_of", load_tag_column("created_at") if as_of is None else lit(as_of)
    )
    roots = get_requested_roots(
        catalog_with_as_of, repository["snapshot_roots"], "as_of"
    )

    kinds = list(DONOR_LIBRARIES.columns)
    records = _get_all_record_versions(repository).filter(
        col("record_kind").isin(kinds)
    )
    history = versions.with_validity(records, LAB_KEY)
    fields = records.drop(*LAB_KEY, *_METADATA_COLUMNS).columns
    tables = {kind: history.filter(col("record_kind") == kind) for kind in kinds}
    drift_records = union_all(
        versions.drift(tables, DONOR_LIBRARIES, roots, LAB_KEY, fields).values()
    )
    drift_records = repository.workspace.report("drifted_records").replace(
        drift_records
    )

    statuses = (versions.ADDED, versions.DROPPED, versions.REVISED, versions.UNCHANGED)
    counts = (
        count_if(col("drift") == status).alias(f"{status}_records")
        for status in statuses
    )
    report_rows = union_all([drift_records, catalog.select("snapshot_id")])
    repository.workspace.report("snapshot_drift").replace(
        report_rows.groupBy("snapshot_id").agg(*counts)
    )
    return drift_records


def _get_all_record_versions(repository: Repository) -> DataFrame:
    """Return the record versions already merged into the workspace, plus those pending the next merge."""
    source_versions = filter_valid_versions(repository["lab_records"], LAB_KEY)
    target = repository.workspace.table(LAB_LOADS)
    if not target.exists():
        return source_versions
    return union_all(
        [
            target.read(),
            source_versions.join(target.read(), [*LAB_KEY, "load_tag"], "left_anti"),
        ]
    )
