"""Publish, retire and delete snapshots.

These jobs update their workspace's catalog, root values, policies and sample index. Each job first records its
intent, either a name claim or a withdrawal, so that an interrupted run can be retried. The index is written
after the other tables, so a failed run leaves it unchanged.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from cohortspark.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cohortspark.functions.times import timestamp_literal
from cohortspark.model import Asset
from cohortspark.operators import clauses as q
from cohortspark.operators import snapshots
from cohortspark.operators.access import (
    SNAPSHOT_POLICY_FILTER,
    explode_memberships,
    get_readable_snapshot_ids,
    reader_grants,
    filter_visible_documents_per_member,
)
from cohortspark.operators.frames import create_string_df, union_all, union_labelled
from cohortspark.operators.indexing import (
    apply_document_changes,
    index_from_snapshot_table,
    put_documents,
    trim_memberships,
)
from cohortspark.operators.policies import build_snapshot_grants
from cohortspark.operators.pooling import CHOSEN, pool_roots
from cohortspark.operators.search import SearchRequest
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshot_requests import (
    CREATED,
    NAME_TAKEN,
    SnapshotRequests,
    claim_names,
    read_claims,
    build_single_request,
    read_requests,
)
from cohortspark.operators.withdrawals import ERASED, RETIRED, WithdrawalStore
from cohortspark.plans.indexing.maintenance import SampleIndexJob
from cohortspark.plans.indexing.snapshots import (
    SAMPLE_BUILDER,
    audit_index,
    resume_indexing,
)
from cohortspark.plans.repository import (
    ANALYST,
    ASSETS,
    GUEST,
    SAMPLE_ASSETS,
    SAMPLE_PEDIGREE,
    Repository,
)
from cohortspark.plans.snapshots.cutting import cut_catalogued
from cohortspark.session import run_concurrently
from cohortspark.sources.raw_files import StoredFiles
from cohortspark.sources.scratch import materialize, materialize_measured, scratch_scope
from cohortspark.sources.tables import DELETED

# Default retention cutoff: stored snapshots created before this time have expired.
RETENTION_START = datetime(2022, 7, 1, tzinfo=UTC)


def create_requested_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_per_line: bool = False,
    *,
    requests_path: str,
) -> DataFrame:
    """Create, share and index the snapshots requested in JSON files, rejecting invalid or already used names.

    Returns each request with its outcome. Successful requests also include their current row counts, readers and
    document count. A rejected request changes nothing, and rerunning the same files only completes pending work.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    outcomes = _publish_snapshots(
        job, read_requests(StoredFiles(spark, requests_path), one_per_line), ASSETS
    )

    readers = reader_grants(job.repository["policies"]).groupBy("snapshot_id")
    summary = outcomes.join(
        readers.agg(collect_sorted_set("member_email").alias("readers")),
        "snapshot_id",
        "left",
    )
    summary = _with_counts(
        job.repository, summary, pedigree_rows="table_name = 'pedigree'"
    )
    details = {
        name: col(name)
        for name in ("sample_rows", "pedigree_rows", "readers", "doc_count")
    }
    details["readers"] = coalesce_to_empty_array("readers")
    detail_cols = (
        when(col("outcome") == CREATED, value).alias(name)
        for name, value in details.items()
    )
    return summary.select(
        "request_id",
        col("snapshot_name").alias("requested_name"),
        "outcome",
        *detail_cols,
    )


def publish_cohort_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    query: q.Clause = q.term("super_population", "NRV"),
    asset: Asset = SAMPLE_PEDIGREE,
    snapshot_name: str | None = None,
    readers: Sequence[str] = (GUEST,),
) -> DataFrame:
    """Create a snapshot from the samples matching a member's search, share it with readers, and index it.

    Returns each sample with its row counts in the snapshot, and whether it was visible to all readers before and
    after publishing. A unique name is generated by default. An invalid or already used name raises an error and
    nothing is written. Rerunning under the same name requires the same member, cohort, asset and readers.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    repository = job.repository
    policies = job.repository["policies"]
    name = f"cohort_{uuid.uuid4().hex}" if snapshot_name is None else snapshot_name
    cohort = materialize(
        repository.search(member, SearchRequest(query)).matches.select(
            "root_id", "snapshot_ids"
        )
    )
    snapshot = _publish_snapshot(job, name, asset, cohort, readers, member)

    def get_reader_visibility(
        documents: DataFrame, policies: DataFrame, column: str
    ) -> DataFrame:
        viewers = filter_visible_documents_per_member(
            documents, policies, readers
        ).groupBy("root_id")
        return viewers.agg((count("*") == len(set(readers))).alias(column))

    result = cohort.select("root_id").join(
        _count_rows_per_sample(repository, asset, snapshot), "root_id", "left"
    )
    result = result.join(
        get_reader_visibility(cohort, policies, "seen_before"), "root_id", "left"
    )
    result = result.join(
        get_reader_visibility(
            repository.documents(), repository["policies"], "seen_after"
        ),
        "root_id",
        "left",
    )
    return result.fillna(0).fillna(False)


def publish_replication_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    pooled_names: Sequence[str] | None = None,
    avoided_names: Sequence[str] = ("panel_south",),
    asset: Asset = SAMPLE_PEDIGREE,
    snapshot_name: str | None = None,
    readers: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Pool a member's snapshots into a new snapshot with no sample or family overlap with an earlier study.

    Pools only snapshots of ``asset`` that the member can read: those in ``pooled_names``, or all by default. Returns
    each of their samples as ``chosen``, ``excluded`` or ``related``, and whether it ``is_indexed`` under the new
    snapshot. The snapshot is built from the current tables and shared with the member and ``readers``. Its name is
    claimed as in :func:`publish_cohort_snapshot`.

    If any of ``avoided_names`` is not a sample snapshot the member can read, every sample is ``unverified``, so the
    result leaks nothing about hidden snapshots. Nothing is published if no sample is chosen or ``dry_run`` is set.
    """
    if any(isinstance(names, str) for names in (pooled_names, avoided_names, readers)):
        raise TypeError("names and readers are given as lists")
    job = SampleIndexJob(spark, data_dir, output_dir)
    repository = job.repository
    is_avoided = col("snapshot_name").isin(list(avoided_names))
    is_pooled = col("asset_name") == asset.name
    if pooled_names is not None:
        is_pooled &= col("snapshot_name").isin(list(pooled_names))
    sources = (
        repository.sample_snapshots()
        .filter(is_pooled | is_avoided)
        .withColumn("is_avoided", is_avoided)
    )
    sources, source_metrics = materialize_measured(
        sources.join(
            get_readable_snapshot_ids(repository["policies"], member).distinct(),
            "snapshot_id",
            "left_semi",
        ),
        avoided=collect_set(when(is_avoided, col("snapshot_name"))),
    )

    pool = pool_roots(
        sources,
        repository["snapshot_roots"],
        repository["sample_info"],
        "sample_id",
        "family_id",
    )
    if set(source_metrics["avoided"] or ()) != set(avoided_names):
        pool = pool.withColumn("outcome", lit("unverified"))
    is_chosen = col("outcome") == CHOSEN
    pool, pool_metrics = materialize_measured(pool, chosen=count_if(is_chosen))
    if dry_run or not pool_metrics["chosen"]:
        return pool.withColumn("is_indexed", lit(False))

    name = f"replication_{uuid.uuid4().hex}" if snapshot_name is None else snapshot_name
    snapshot_id = (
        _publish_snapshot(
            job, name, asset, pool.filter(is_chosen), [member, *readers], member
        )
        .first()
        .snapshot_id
    )
    indexed_documents = repository.documents().filter(
        array_contains("snapshot_ids", snapshot_id)
    )
    return pool.join(
        indexed_documents.selectExpr("root_id", "true AS is_indexed"), "root_id", "left"
    ).fillna(False)


def _publish_snapshot(
    job: SampleIndexJob,
    name: str,
    asset: Asset,
    cohort: DataFrame,
    readers: Sequence[str],
    member: str,
) -> DataFrame:
    request = build_single_request(
        name, asset.name, cohort.selectExpr("root_id AS root_value"), readers, member
    )
    outcomes = _publish_snapshots(job, request, [asset])
    if (outcome := outcomes.first()["outcome"]) != CREATED:
        raise ValueError(
            f"the snapshot name {name!r} is {'taken already' if outcome == NAME_TAKEN else 'not valid'}"
        )
    return outcomes


def _publish_snapshots(
    job: SampleIndexJob, requests: SnapshotRequests, assets: Sequence[Asset]
) -> DataFrame:
    """Claim the requested names and publish the accepted requests in one batch.

    A snapshot is complete once it is in the catalog. Rerunning its request never recreates or reshares it.
    """
    repository = job.repository
    catalog = job.repository["snapshots"]
    outcomes = claim_names(
        job.workspace, catalog, requests, [asset.name for asset in assets]
    )
    accepted = union_all([catalog.limit(0), outcomes.filter(col("outcome") == CREATED)])
    accepted = accepted.join(
        catalog.selectExpr("snapshot_id", "true AS _complete"), "snapshot_id", "left"
    )
    accepted, used_assets = materialize_measured(
        accepted.withColumn(
            "created_at", coalesce("submitted_at", timestamp_literal(datetime.now(UTC)))
        ),
        by_any=collect_set("asset_name"),
        by_new=collect_set(when(isnull("_complete"), col("asset_name"))),
    )

    if used_assets["by_new"]:
        pending = accepted.filter("_complete IS NULL")
        id_cols = ["request_id", "snapshot_id"]
        catalog_table, roots_table, _ = repository.writable(
            "snapshots", "snapshot_roots", "policies"
        )
        roots = adaptive_skew_join(
            requests.roots, pending.select(*id_cols), "request_id"
        ).select("snapshot_id", "root_value")
        roots = roots_table.upsert(roots, ["snapshot_id"])
        for asset in (asset for asset in assets if asset.name in used_assets["by_new"]):
            asset_roots = snapshots.get_requested_roots(
                pending.filter(col("asset_name") == asset.name), roots
            )
            snapshots.create_snapshots(
                job.workspace, repository.dataset(asset), asset, asset_roots
            )
        readers = adaptive_skew_join(
            requests.readers, pending.select(*id_cols), "request_id"
        )
        repository.policies().share(build_snapshot_grants(readers), "published")
        catalog_table.upsert(pending.select(*catalog.columns), ["snapshot_id"])

    if indexed_assets := [
        asset
        for asset in assets
        if asset.name in used_assets["by_any"] and asset.root_table == "sample_info"
    ]:
        samples = union_all(
            snapshots.read_snapshots(job.workspace, asset, "sample_info", accepted)
            for asset in indexed_assets
        )
        job.commit(
            index_from_snapshot_table(
                job.documents, accepted, samples, "sample_id", SAMPLE_BUILDER
            ),
            "rejected_roots",
        )
    return outcomes


def _count_rows_per_sample(
    repository: Repository, asset: Asset, snapshot: DataFrame
) -> DataFrame:
    read_table = partial(
        snapshots.read_snapshots, repository.workspace, asset, ids=snapshot
    )
    samples = (
        read_table("sample_info")
        .groupBy(col("sample_id").alias("root_id"), "family_id")
        .count()
    )
    pedigree = (
        read_table("pedigree")
        if any(hop.to_table == "pedigree" for hop in asset.hops())
        else samples.limit(0)
    )
    families = pedigree.groupBy("family_id").agg(count("*").alias("_relatives"))
    counts = [
        F.sum("count").alias("sample_rows"),
        F.sum("_relatives").alias("pedigree_rows"),
    ]
    return (
        adaptive_skew_join(samples, families, "family_id", "left")
        .groupBy("root_id")
        .agg(*counts)
    )


def _with_counts(
    repository: Repository, snapshots_df: DataFrame, **table_filters: str
) -> DataFrame:
    """Add each snapshot's ``doc_count``, stored ``sample_rows``, and a row count per ``table_filters`` predicate."""
    table_filters = {"sample_rows": "table_name = 'sample_info'", **table_filters}
    sums = (
        F.sum(when(expr(predicate), col("row_count"))).alias(name)
        for name, predicate in table_filters.items()
    )
    row_counts = (
        snapshots.count_stored_rows(repository.workspace)
        .groupBy("snapshot_id")
        .agg(*sums)
    )
    doc_counts = (
        explode_memberships(repository.documents())
        .groupBy("snapshot_id")
        .agg(count("*").alias("doc_count"))
    )
    result = snapshots_df.join(row_counts, "snapshot_id", "left").join(
        doc_counts, "snapshot_id", "left"
    )
    return result.fillna(0, [*table_filters, "doc_count"])


def retire_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] = ("open_release",),
    index_path: str | None = None,
) -> DataFrame:
    """Remove the named snapshots, and orphaned snapshot references, from the catalog, policies and index.

    Documents that belong to no other snapshot are deleted. Returns every document with its outcome.
    A name missing from the catalog is treated as already retired, so reruns are safe. The snapshots'
    tables become inaccessible, but remain in storage until they are deleted.
    """
    job = SampleIndexJob(spark, data_dir, output_dir, index_path)
    repository = job.repository
    catalog = job.repository["snapshots"]
    should_retire = col("snapshot_name").isin(list(snapshot_names))
    granted_ids = (
        repository["policies"]
        .filter(SNAPSHOT_POLICY_FILTER)
        .selectExpr("resource_id AS snapshot_id")
    )
    references = (
        granted_ids,
        repository["snapshot_roots"],
        explode_memberships(job.documents),
    )
    referenced_ids = union_all(df.select("snapshot_id") for df in references).distinct()
    # A claimed snapshot missing from the catalog is either still being created or already withdrawn.
    orphaned_ids = referenced_ids.join(
        union_all([catalog, read_claims(job.workspace)]), "snapshot_id", "left_anti"
    )
    _withdraw_snapshots(
        repository, union_all([catalog.filter(should_retire), orphaned_ids]), RETIRED
    )

    trimmed = materialize(
        trim_memberships(job.documents, catalog.filter(~should_retire))
    )
    job.commit(apply_document_changes(job.documents, trimmed.drop("removed_count")))

    unchanged = job.documents.selectExpr(
        "root_id", "snapshot_ids", "0L AS removed_count", "'unchanged' AS outcome"
    )
    outcome = when(col(DELETED), "deleted").otherwise("trimmed").alias("outcome")
    return put_documents(
        unchanged, trimmed.select("root_id", "snapshot_ids", "removed_count", outcome)
    )


def delete_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    snapshot_ids: Sequence[str] | DataFrame,
) -> DataFrame:
    """Withdraw active, retired or partially created snapshots by ID and erase their stored tables.

    Returns each ID as ``deleted`` with its ``removed_rows``, even on a rerun, or as ``not_found``.
    The dataset and file catalog are unchanged. The library never removes files written by an earlier run.
    Files containing erased rows are no longer read, and are listed in the ``files_to_remove`` report.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    workspace = job.workspace
    withdrawals = WithdrawalStore(job.workspace)
    if not isinstance(snapshot_ids, DataFrame):
        snapshot_ids = create_string_df(spark, "snapshot_id", snapshot_ids)
    requested_ids = materialize(snapshot_ids.select("snapshot_id").dropna().distinct())

    known_snapshots = union_all(
        [job.repository["snapshots"], read_claims(workspace), withdrawals.read()]
    )
    known_snapshots = known_snapshots.select(
        "snapshot_id", "snapshot_name", "asset_name"
    ).dropna(subset=["snapshot_name"])
    matched = materialize(
        known_snapshots.join(requested_ids, "snapshot_id", "left_semi").distinct()
    )
    row_counts = snapshots.count_stored_rows(workspace, matched).groupBy("snapshot_id")
    deletions = matched.join(
        row_counts.agg(F.sum("row_count").alias("removed_rows")), "snapshot_id", "left"
    ).fillna(0)
    _withdraw_snapshots(job.repository, deletions, ERASED)

    files_to_remove = create_string_df(
        spark, "file_path", snapshots.erase_snapshots(workspace, matched)
    )
    workspace.report("files_to_remove").upsert(files_to_remove, ["file_path"])
    trimmed = materialize(
        trim_memberships(job.documents, matched, keep=False).drop("removed_count")
    )
    job.commit(apply_document_changes(job.documents, trimmed))

    erased = withdrawals.read().filter(col("withdrawal") == ERASED)
    outcomes = requested_ids.join(erased, "snapshot_id", "left")
    return outcomes.select(
        "snapshot_id",
        coalesce("withdrawal", lit("not_found")).alias("outcome"),
        "removed_rows",
    )


def _withdraw_snapshots(
    repository: Repository, entries: DataFrame, withdrawal_type: str
) -> None:
    """Record the withdrawal and revoke access. Also clean up after any previously interrupted withdrawal."""
    catalog, roots, _ = repository.writable("snapshots", "snapshot_roots", "policies")
    withdrawals = WithdrawalStore(repository.workspace)
    withdrawals.record(entries, withdrawal_type)
    repository.policies().close(withdrawals.read())
    for table in (catalog, roots):
        withdrawn_ids = (
            table.read()
            .select("snapshot_id")
            .distinct()
            .join(withdrawals.read(), "snapshot_id", "left_semi")
        )
        table.upsert(withdrawn_ids.withColumn(DELETED, lit(True)), ["snapshot_id"])


def delete_stored_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    created_before: datetime = RETENTION_START,
) -> DataFrame:
    """Write the sample snapshots, delete those expired or missing from the catalog, and report what remains.

    Includes stored row counts and index document counts for every snapshot, to verify that deleted snapshots
    are empty and retained snapshots are intact.
    """
    repository = Repository(spark, data_dir, output_dir)
    root = repository.workspace.root
    stored = repository.sample_snapshots()
    with scratch_scope(spark):
        run_concurrently(
            spark,
            *(partial(cut_catalogued, repository, asset) for asset in SAMPLE_ASSETS),
        )

    referenced_ids = repository["snapshot_roots"].select("snapshot_id").distinct()
    orphaned_ids = referenced_ids.join(
        union_all([repository["snapshots"], read_claims(repository.workspace)]),
        "snapshot_id",
        "left_anti",
    )
    prior_deletions = (
        WithdrawalStore(repository.workspace).read().filter(col("withdrawal") == ERASED)
    )
    ids = union_all(
        [
            stored.filter(col("created_at") < timestamp_literal(created_before)),
            orphaned_ids,
            prior_deletions,
        ]
    )
    outcomes = delete_snapshots(spark, data_dir, root, snapshot_ids=ids)

    outcomes = outcomes.join(
        stored.select("snapshot_id"), "snapshot_id", "full"
    ).fillna("kept", "outcome")
    summary = _with_counts(
        repository, outcomes, related_rows="table_name <> 'sample_info'"
    )
    is_known = col("outcome") != "not_found"
    count_cols = ("removed_rows", "sample_rows", "related_rows", "doc_count")
    return summary.select(
        "snapshot_id",
        "outcome",
        *(when(is_known, zeroifnull(c)).alias(c) for c in count_cols),
    )


def audit_stored_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_names: Sequence[str] = ("open_release",),
) -> DataFrame:
    """Audit the persisted index at three stages: as stored, after retiring snapshots, and after resuming indexing."""
    job = SampleIndexJob(spark, data_dir, output_dir)
    job.repository.writable("snapshots", "snapshot_roots", "policies")
    audit = partial(
        audit_index,
        spark,
        data_dir,
        job.workspace.root,
        index_path=job.written_index().path,
    )
    stages = {"stored": audit()}
    retire_snapshots(spark, data_dir, job.workspace.root, snapshot_names)
    stages["retired"] = audit()
    resume_indexing(spark, data_dir, job.workspace.root)
    return union_labelled(stages | {"resumed": audit()}, "stage_name")
