"""Jobs that update access policies and audit what each member can read."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from cohortspark.operators import access, audience
from cohortspark.operators.access_history import (
    build_grant_periods,
    filter_active_periods,
    summarize_revisions,
)
from cohortspark.operators.clauses import Clause, term
from cohortspark.operators.facets import term_counts
from cohortspark.operators.frames import create_string_df, union_labelled
from cohortspark.operators.lookups import LookupKeys
from cohortspark.operators.policies import PolicyStore, build_snapshot_grants
from cohortspark.operators.search import SearchRequest
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshots import get_snapshots_by_name
from cohortspark.plans.indexing.maintenance import SampleIndexJob
from cohortspark.plans.repository import ANALYST, GUEST, STAFF, Repository
from cohortspark.session import run_concurrently
from cohortspark.sources.scratch import materialize


def apply_policy_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending grants and revocations from the log to the stored policies, and list each policy's members."""
    repository = Repository(spark, data_dir, output_dir)
    repository.policies().apply_log(repository["policy_changes"])
    return access.list_policy_members(repository["policies"])


def share_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    role: str = "reader",
    *,
    snapshot_names: Sequence[str],
    members: Sequence[str],
) -> DataFrame:
    """Grant members a role on snapshots and return the grants. Raises if a snapshot name is unknown."""
    repository = Repository(spark, data_dir, output_dir)
    grants = _build_grants(repository, snapshot_names, members, role)
    repository.policies().share(grants)
    return grants


def revoke_access(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    role: str = "reader",
    *,
    snapshot_names: Sequence[str],
    members: Sequence[str],
) -> DataFrame:
    """Revoke members' role on snapshots and return the revoked grants. Raises if a snapshot name is unknown."""
    repository = Repository(spark, data_dir, output_dir)
    grants = _build_grants(repository, snapshot_names, members, role)
    repository.policies().revoke(grants)
    return grants


def _build_grants(
    repository: Repository,
    snapshot_names: Sequence[str],
    members: Sequence[str],
    role: str,
) -> DataFrame:
    if isinstance(members, str):
        raise TypeError(f"expected a list of members, not the text {members!r}")
    snapshots = get_snapshots_by_name(repository["snapshots"], snapshot_names)
    member_email = explode(lit(list(members)).cast("array<string>"))
    return build_snapshot_grants(
        snapshots.withColumn("member_email", member_email), role
    )


def list_policy_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after_revision: int,
) -> DataFrame:
    """List all jobs' policy revisions after ``after_revision``, with their grants, revocations, time and reason."""
    repository = Repository(spark, data_dir, output_dir)
    revisions = summarize_revisions(
        repository.given("policies"), PolicyStore(repository.workspace).journal()
    )
    return revisions.filter(col("revision") > after_revision)


def undo_policy_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
    *,
    revision: int,
) -> DataFrame:
    """Revert one revision of the stored policies, preserving all later changes, and return its grants.

    Unlike a plain revocation, this preserves any role that a member held before the revision. A revision
    that never took effect has no grants. The job is idempotent, and a ``dry_run`` makes no changes.
    """
    repository = Repository(spark, data_dir, output_dir)
    return PolicyStore(repository.workspace).undo(
        revision, repository.given("policies"), dry_run
    )


def share_revoke_and_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    members: Sequence[str] = (ANALYST, GUEST, STAFF),
    query: Clause = term("super_population", "NRV"),
    facet: str = "population",
) -> DataFrame:
    """Search the stored index as each member before the logged changes, after the grants, and after the revocations.

    The index is written once, so any differences in hits, scores, totals and facets come from the policy changes.
    """
    job = SampleIndexJob(spark, data_dir, output_dir)
    index, policies = run_concurrently(
        spark, job.written_index, job.repository.policies
    )
    request = SearchRequest(
        query, aggregations={facet: partial(term_counts, name=facet)}
    )

    def search_as_member(member: str) -> DataFrame:
        response = Repository(spark, data_dir, job.workspace.root, index.path).search(
            member, request
        )
        sections = {
            "hit": response.all_hits.selectExpr("root_id AS item", "_score AS score"),
            "total": response.total,
            "facet": response.aggregations[facet].selectExpr(
                "string(term) AS item", "doc_count"
            ),
        }
        return union_labelled(sections, "section_name")

    def search_as_each_member() -> DataFrame:
        results = run_concurrently(
            spark, *(partial(search_as_member, member) for member in members)
        )
        return union_labelled(dict(zip(members, results)), "member_email")

    latest_changes = materialize(
        access.get_latest_changes(job.repository["policy_changes"])
    )
    stages = {"before": search_as_each_member()}
    for stage, change_kind in (("shared", "add"), ("revoked", "remove")):
        policies.apply_log(latest_changes.filter(col("change_kind") == change_kind))
        stages[stage] = search_as_each_member()
    return union_labelled(stages, "stage_name")


def readable_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the snapshots that each member can read."""
    return access.list_readable_snapshots_per_member(
        Repository(spark, data_dir, output_dir)["policies"]
    )


def visible_document_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact number of documents visible to each member."""
    repository = Repository(spark, data_dir, output_dir)
    return audience.count_documents_per_member(
        repository.documents(), repository["policies"]
    )


def member_population_facets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    platform: str = "LUMEX",
    size: int = 10,
) -> DataFrame:
    """Compute each member's population facet over the samples of one platform that they can read."""
    repository = Repository(spark, data_dir, output_dir)
    index = repository.documents()
    matches = index.filter(term("phase1_e_platform", platform)(index).matches)
    return audience.compute_member_facets(
        matches, repository["policies"], "population", size
    )


def access_change_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the documents that each member would gain or lose access to under the logged policy changes."""
    repository = Repository(spark, data_dir, output_dir)
    return audience.compute_change_impact(
        repository.documents(), repository["policies"], repository["policy_changes"]
    )


def reader_access_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root_ids: Sequence[str] | None = None,
    after_change: int | None = None,
    as_written: bool = False,
) -> DataFrame:
    """List every period in which a member had read access to a snapshot, with the snapshot's current document count.

    ``root_ids`` restricts the count to those documents and the output to snapshots containing any of them, to audit
    who could have seen a sample. ``after_change`` keeps only the periods active immediately after that change.
    By default the policy change log is replayed over the input policies. With ``as_written``, the journal of all
    jobs' revisions is replayed instead, giving the periods that searches actually enforced. ``reads_now`` indicates
    whether the member can read the snapshot under the latest stored policies.
    """
    repository = Repository(spark, data_dir, output_dir)
    changes = (
        PolicyStore(repository.workspace).journal()
        if as_written
        else repository["policy_changes"]
    )
    history = repository.given("policies"), changes
    periods = build_grant_periods(
        *(df.filter(access.READER_GRANT_FILTER) for df in history)
    )
    if after_change is not None:
        periods = filter_active_periods(periods, after_change)
    periods = periods.withColumnRenamed("resource_id", "snapshot_id").drop(
        "resource_type", "policy_name"
    )

    lookup_keys = (
        None
        if root_ids is None
        else LookupKeys(create_string_df(spark, "root_id", root_ids), "root_id")
    )
    doc_counts = (
        access.explode_memberships(repository.documents(lookup_keys))
        .groupBy("snapshot_id")
        .agg(count("*").alias("doc_count"))
    )
    current_grants = (
        access.reader_grants(repository["policies"])
        .distinct()
        .withColumn("reads_now", lit(True))
    )
    flagged_periods = periods.join(
        current_grants, ["member_email", "snapshot_id"], "left"
    ).fillna({"reads_now": False})
    periods_with_counts = adaptive_skew_join(
        flagged_periods,
        doc_counts,
        "snapshot_id",
        "left" if root_ids is None else "inner",
    )
    return periods_with_counts.select(
        *flagged_periods.columns, zeroifnull("doc_count").alias("doc_count")
    )


def approx_member_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute low-cost approximate distinct counts of the documents and families that each member can access."""
    repository = Repository(spark, data_dir, output_dir)
    return audience.estimate_reach(
        repository.documents(),
        repository["policies"],
        approx_docs="root_id",
        approx_families="family_id",
    )
