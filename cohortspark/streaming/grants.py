"""Maintain the table of snapshot reader grants from a stream of policy changes."""

from pyspark.sql import DataFrame

from cohortspark.operators.access import (
    READER_GRANT_FILTER,
    get_latest_changes,
    reader_grants,
)
from cohortspark.operators.policies import PolicyStore
from cohortspark.sources.scratch import materialize
from cohortspark.sources.tables import DELETED, StoredTable
from cohortspark.sources.workspace import Workspace
from cohortspark.streaming.feed import catch_up


def maintain_grants(
    changes: DataFrame, workspace: Workspace, policies: DataFrame
) -> StoredTable:
    """Maintain the ``reader_grants`` table, seeded from ``policies``, recording the latest change to each grant.

    Spark's state store holds the latest change for every grant, including revoked ones, so a late ``add``
    never undoes a newer ``remove``. Each micro-batch writes only the affected grants, updating the
    workspace's policies first so that the next search reflects the changes.
    """
    policy_store = PolicyStore(workspace)
    grants_table = workspace.table("reader_grants")
    null_change_columns = [
        "bigint(NULL) AS last_change_id",
        "timestamp(NULL) AS last_changed_at",
    ]
    grants_table.create(
        reader_grants(policy_store.table.create(policies))
        .distinct()
        .selectExpr("*", *null_change_columns)
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        batch_changes = materialize(batch.hint("rebalance"))
        policy_store.apply_log(batch_changes)
        grant_updates = batch_changes.selectExpr(
            "member_email",
            "resource_id AS snapshot_id",
            "change_id AS last_change_id",
            "changed_at AS last_changed_at",
            f"change_kind = 'remove' AS {DELETED}",
        )
        grants_table.upsert(grant_updates, ["member_email", "snapshot_id"])

    catch_up(
        get_latest_changes(changes.filter(READER_GRANT_FILTER)),
        workspace,
        "reader_grants",
        process_batch,
        "update",
    )
    return grants_table
