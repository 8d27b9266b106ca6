"""Jobs that index the sample snapshots and check indexing progress."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.operators import indexing, repairs
from cohortspark.operators.documents import Builder, column_builder
from cohortspark.operators.frames import union_all
from cohortspark.operators.snapshots import get_snapshots_by_name
from cohortspark.operators.withdrawals import WithdrawalStore
from cohortspark.plans.indexing.maintenance import SampleIndexJob
from cohortspark.plans.repository import (
    BUILD_TIME,
    SAMPLE_ASSETS,
    SAMPLE_MAPPING,
    Repository,
)
from cohortspark.session import run_concurrently

SAMPLE_BUILDER = column_builder(list(SAMPLE_MAPPING), BUILD_TIME)
COMPARED_FIELDS = ("family_id", "population", "ebv_coverage")


def index_sample_snapshots(
    job: SampleIndexJob,
    snapshot_names: Sequence[str] | None = None,
    root_table: str = "sample_info",
    root_column: str = "sample_id",
    builder: Builder = SAMPLE_BUILDER,
    update: bool = True,
    keep_membership: bool = False,
) -> DataFrame:
    """Index the named snapshots (all by default) into the job's index. Rejected root IDs are quarantined."""
    repository = job.repository
    change = indexing.index_snapshots(
        job.documents,
        repository.sample_snapshots(),
        repository["snapshot_roots"],
        repository[root_table],
        root_column,
        builder,
        update,
        snapshot_names,
        keep_membership,
    )
    return job.commit(change, "rejected_roots").select(
        "root_id", "snapshot_ids", "date_created", *SAMPLE_MAPPING, "notes"
    )


def index_snapshots_replace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild every root's document, resetting its membership to the last snapshot that contains it."""
    return index_sample_snapshots(
        SampleIndexJob(spark, data_dir, output_dir), snapshot_names, update=True
    )


def index_snapshots_keep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] | None = None,
) -> DataFrame:
    """Build documents only for new roots, and add snapshot memberships to existing documents."""
    return index_sample_snapshots(
        SampleIndexJob(spark, data_dir, output_dir), snapshot_names, update=False
    )


def index_snapshots_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild every root's document, e.g. after sample corrections, keeping memberships so no reader loses access."""
    return index_sample_snapshots(
        SampleIndexJob(spark, data_dir, output_dir),
        snapshot_names,
        keep_membership=True,
    )


def resume_indexing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index and return the roots left pending by interrupted runs. Idempotent: a rerun finds nothing pending."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    catalog = job.repository.sample_snapshots()
    samples = job.repository["sample_info"]

    def report_pending_roots() -> DataFrame:
        backlog = indexing.find_pending_roots(
            job.documents,
            catalog,
            job.repository["snapshot_roots"],
            samples,
            "sample_id",
        )
        return job.workspace.report("pending_work").replace(backlog)

    pending, _ = run_concurrently(
        spark,
        report_pending_roots,
        lambda: indexing.require_unique_roots(job.documents),
    )
    roots = pending.selectExpr("snapshot_id", "root_id AS root_value")
    change = indexing.index_snapshots(
        job.documents,
        catalog,
        roots,
        samples,
        "sample_id",
        SAMPLE_BUILDER,
        update=False,
    )
    job.commit(change)
    return pending


def repair_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] | None = None,
    fields: Sequence[str] = tuple(SAMPLE_MAPPING),
    dry_run: bool = False,
    index_path: str | None = None,
) -> DataFrame:
    """Repair missing, surplus and outdated documents in the named sample snapshots (or all), and return the repairs.

    Unlike ``resume_indexing``, which only adds, this also removes stale memberships, revoking the access they
    grant, and corrects ``fields``. Only the affected documents are written, in a single write. A subsequent audit
    or rerun finds no discrepancies. With ``dry_run``, only the ``index_repairs`` report is written.
    """
    job = SampleIndexJob(spark, data_dir, output_dir, index_path)
    catalog = job.repository.sample_snapshots()
    samples = job.repository["sample_info"]
    if snapshot_names is not None:
        catalog = get_snapshots_by_name(catalog, snapshot_names)
    indexing.require_unique_roots(job.documents)
    roots = job.repository["snapshot_roots"]
    plan = repairs.plan_repairs(
        job.documents, catalog, roots, samples, "sample_id", fields
    )
    plan = job.workspace.report("index_repairs").replace(plan)
    if not dry_run:
        job.commit(
            repairs.apply_repairs(
                job.documents,
                plan,
                catalog,
                samples,
                "sample_id",
                fields,
                SAMPLE_BUILDER,
            )
        )
    return plan


def index_high_water_marks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Return each snapshot's document count and maximum root ID."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    return indexing.compute_high_water_marks(
        repository.documents(), repository["snapshots"]
    )


def reconcile_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = COMPARED_FIELDS,
    index_path: str | None = None,
) -> DataFrame:
    """Compare the index with each sample snapshot, counting missing, surplus and outdated documents."""
    repository = Repository(spark, data_dir, output_dir, index_path)
    return _reconcile(repository, repository.sample_snapshots(), fields).drop(
        "max_root_id"
    )


def audit_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = COMPARED_FIELDS,
    *,
    index_path: str,
) -> DataFrame:
    """Return an existing index's progress and its discrepancies with the source tables, per sample snapshot.

    Withdrawn snapshots are included. They have no roots, so any of their remaining documents count as surplus.
    This job is read-only and raises an error if there is no index at ``index_path``.
    """
    repository = Repository(spark, data_dir, output_dir, index_path)
    all_snapshots = union_all(
        [repository["snapshots"], WithdrawalStore(repository.workspace).read()]
    )
    sample_snapshots = all_snapshots.filter(
        col("asset_name").isin([asset.name for asset in SAMPLE_ASSETS])
    )
    return _reconcile(
        repository, sample_snapshots.dropDuplicates(["snapshot_id"]), fields
    ).selectExpr(
        "snapshot_id",
        "indexed_count AS doc_count",
        "max_root_id",
        "missing_count AS pending_count",
        "surplus_count",
        "outdated_count",
    )


def _reconcile(
    repository: Repository, catalog: DataFrame, fields: Sequence[str]
) -> DataFrame:
    roots = repository["snapshot_roots"]
    samples = repository["sample_info"]
    return indexing.reconcile(
        repository.documents(), catalog, roots, samples, "sample_id", fields
    )
