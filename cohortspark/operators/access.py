"""Access control. Reading a snapshot's documents requires its ``reader`` role; access is denied by default.

This only filters queries. It does not protect the Parquet files from someone who can read them directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    col,
    explode,
    expr,
    lit,
    when,
)

from cohortspark.functions.arrays import contains_any, collect_sorted_set
from cohortspark.operators.frames import get_latest_rows, union_all, union_labelled
from cohortspark.operators.skew import salted_join
from cohortspark.sources.scratch import materialize

POLICY_KEY_COLUMNS = ["resource_type", "resource_id", "policy_name"]
GRANT_KEY_COLUMNS = [*POLICY_KEY_COLUMNS, "member_email"]

# Predicates for snapshot policies and for the only role that grants access to a snapshot's documents.
SNAPSHOT_POLICY_FILTER = "resource_type = 'datasnapshot'"
READER_GRANT_FILTER = f"{SNAPSHOT_POLICY_FILTER} AND policy_name = 'reader'"

# Maximum number of a member's grants to inline in the query plan (about 1 MB of ids).
MAX_INLINE_GRANTS = 20_000


def reader_grants(policies: DataFrame) -> DataFrame:
    """Return the ``member_email`` and ``snapshot_id`` of each reader grant, including duplicates."""
    return policies.filter(READER_GRANT_FILTER).selectExpr(
        "member_email", "resource_id AS snapshot_id"
    )


def get_readable_snapshot_ids(policies: DataFrame, member: str) -> DataFrame:
    return (
        reader_grants(policies)
        .filter(col("member_email") == member)
        .select("snapshot_id")
    )


def filter_visible_documents(
    documents: DataFrame,
    policies: DataFrame,
    member: str,
    max_inline: int = MAX_INLINE_GRANTS,
) -> DataFrame:
    """Filter one index's documents to those in a snapshot that ``member`` can read, returning each once.

    Normally the grants are inlined as a set filter on the scan, avoiding a shuffle. With more than
    ``max_inline`` grants, this falls back to a semi join on the readable document ids, materialized once.
    """
    grants = get_readable_snapshot_ids(policies, member)
    grant_rows = grants.take(max_inline + 1)
    if len(grant_rows) <= max_inline:
        return documents.filter(
            contains_any("snapshot_ids", {row[0] for row in grant_rows})
        )
    readable = salted_join(
        explode_memberships(documents),
        grants.distinct(),
        ["snapshot_id"],
        "root_id",
        "left_semi",
    )
    return documents.join(
        materialize(readable.select("root_id").distinct()), "root_id", "left_semi"
    )


def filter_visible_documents_per_member(
    documents: DataFrame,
    policies: DataFrame,
    members: Sequence[str],
    max_inline: int = MAX_INLINE_GRANTS,
) -> DataFrame:
    """Apply :func:`filter_visible_documents` for a few members, labelling each row with ``member_email``.

    Uses a single scan if their combined grants can be inlined in the query plan.
    """
    members = list(dict.fromkeys(members))
    grants = (
        reader_grants(policies)
        .filter(col("member_email").isin(members))
        .take(max_inline + 1)
    )
    if len(grants) > max_inline:
        documents_by_member = {
            email: filter_visible_documents(documents, policies, email, max_inline)
            for email in members
        }
        return union_labelled(documents_by_member, "member_email")
    snapshots_by_member = {
        email: {snapshot for member, snapshot in grants if member == email}
        for email in members
    }
    readers = array(
        *(
            when(contains_any("snapshot_ids", ids), email)
            for email, ids in snapshots_by_member.items()
        )
    )
    return documents.select(
        explode(array_compact(readers.cast("array<string>"))).alias("member_email"), "*"
    )


def explode_memberships(documents: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document and distinct snapshot, with ``snapshot_id``, ``root_id`` and ``columns``."""
    exploded = documents.select(
        explode(array_distinct("snapshot_ids")).alias("snapshot_id"),
        "root_id",
        *columns,
    )
    return exploded.dropna(subset=["snapshot_id"])


def filter_discoverable_snapshots(
    catalog: DataFrame, policies: DataFrame, member: str
) -> DataFrame:
    """Filter the catalog to the snapshots on which ``member`` has any role."""
    grants = policies.filter(SNAPSHOT_POLICY_FILTER).filter(
        col("member_email") == member
    )
    return catalog.join(
        grants.selectExpr("resource_id AS snapshot_id").distinct(),
        "snapshot_id",
        "left_semi",
    )


def list_readable_snapshots_per_member(policies: DataFrame) -> DataFrame:
    """Return each member's readable ``snapshot_ids`` (sorted ascending, possibly empty) and their count."""
    readable_ids = collect_sorted_set(
        when(expr(READER_GRANT_FILTER), col("resource_id"))
    )
    member_snapshots = policies.groupBy("member_email").agg(
        readable_ids.alias("snapshot_ids")
    )
    return member_snapshots.withColumn(
        "snapshot_count", array_size("snapshot_ids").cast("bigint")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest ``add`` or ``remove`` for each grant by ``change_id``. Also supports streaming DataFrames."""
    return get_latest_rows(
        changes.filter(col("change_kind").isin("add", "remove")),
        GRANT_KEY_COLUMNS,
        ["change_id"],
    )


def apply_changes(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change log and return the distinct active grants, using a single shuffle.

    An existing grant is treated as an ``add`` with a null ``change_id``, which sorts before every change.
    """
    existing = policies.select(*GRANT_KEY_COLUMNS, lit("add").alias("change_kind"))
    history = union_all(
        [existing, changes.select(*GRANT_KEY_COLUMNS, "change_kind", "change_id")]
    )
    return (
        get_latest_changes(history)
        .filter("change_kind = 'add'")
        .select(*GRANT_KEY_COLUMNS)
    )


def list_policy_members(policies: DataFrame) -> DataFrame:
    """Return each policy's distinct ``members`` (sorted ascending) and their count."""
    policy_members = policies.groupBy(*POLICY_KEY_COLUMNS).agg(
        collect_sorted_set("member_email").alias("members")
    )
    return policy_members.withColumn(
        "member_count", array_size("members").cast("bigint")
    )
