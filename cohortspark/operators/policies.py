"""Update stored policies. A change writes only the affected grants and never modifies the index.

Each change is a numbered revision, written to the journal first and committed by the write to the policy table.
Journal entries reference the previous committed revision, so a revision that fails between the two writes is
never referenced and is ignored.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, when

from cohortspark.functions.times import timestamp_literal
from cohortspark.operators.access import (
    GRANT_KEY_COLUMNS,
    SNAPSHOT_POLICY_FILTER,
    get_latest_changes,
)
from cohortspark.operators.access_history import RESTORED, REVOKED, plan_undo
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.withdrawals import WithdrawalStore
from cohortspark.sources.scratch import materialize_with_count, materialize_measured
from cohortspark.sources.tables import DELETED, IdempotencyKey
from cohortspark.sources.workspace import Workspace

SNAPSHOT_ROLES = ("reader", "discoverer", "steward", "custodian")
_APPLIED_CHANGES_TABLE = "applied_policy_changes"
_APPLIED_CHANGES_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GRANT_KEY_COLUMNS), "applied_id bigint"]
)
_JOURNAL_TABLE = "policy_journal"
_JOURNAL_SCHEMA = """change_id bigint, follows bigint, changed_at timestamp, cause string, change_kind string,
    resource_type string, resource_id string, policy_name string, member_email string"""


def build_snapshot_grants(members: DataFrame, role: str = "reader") -> DataFrame:
    """Build a grant of ``role`` for each ``snapshot_id`` and ``member_email`` pair."""
    if role not in SNAPSHOT_ROLES:
        raise ValueError(f"a snapshot has the roles {SNAPSHOT_ROLES}, not {role!r}")
    return members.select(
        lit("datasnapshot"), "snapshot_id", lit(role), "member_email"
    ).toDF(*GRANT_KEY_COLUMNS)


class PolicyStore:
    """The policy table controlling access to a workspace's indexes. New grants on withdrawn snapshots are ignored."""

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self.table = workspace.table("policies")
        self._journal = workspace.table(_JOURNAL_TABLE)

    def share(self, grants: DataFrame, cause: str = "shared") -> None:
        """Upsert grants. Existing or duplicate grants are safe to pass, and grants with null fields are ignored."""
        self._write(
            grants.select(*GRANT_KEY_COLUMNS, lit(False).alias(DELETED))
            .dropna()
            .distinct(),
            cause,
        )

    def revoke(self, grants: DataFrame, cause: str = "revoked") -> None:
        """Delete the given grants, including any duplicates. Nonexistent grants are safe to pass."""
        self._write(
            grants.select(*GRANT_KEY_COLUMNS, lit(True).alias(DELETED)).distinct(),
            cause,
        )

    def close(self, snapshots: DataFrame) -> None:
        """Revoke every role on the given snapshots."""
        resource_ids = snapshots.selectExpr("snapshot_id AS resource_id")
        self.revoke(
            adaptive_skew_join(
                self.table.read().filter(SNAPSHOT_POLICY_FILTER),
                resource_ids,
                "resource_id",
                "left_semi",
            ),
            "withdrawn",
        )

    def apply_log(self, changes: DataFrame) -> None:
        """Apply each grant's latest ``add`` or ``remove``, unless it or a later change has already been applied.

        This makes it safe to replay a log or apply late-arriving batches without overwriting newer changes.
        """
        latest_changes = get_latest_changes(changes).join(
            self._workspace.rows(_APPLIED_CHANGES_TABLE, _APPLIED_CHANGES_SCHEMA),
            GRANT_KEY_COLUMNS,
            "left",
        )
        pending_changes, pending_count = materialize_with_count(
            latest_changes.filter("applied_id IS NULL OR change_id > applied_id")
        )
        if pending_count:
            self._write(
                pending_changes.selectExpr(
                    *GRANT_KEY_COLUMNS, f"change_kind = 'remove' AS {DELETED}"
                ),
                "logged",
            )
            self._workspace.table(_APPLIED_CHANGES_TABLE).upsert(
                pending_changes.selectExpr(
                    *GRANT_KEY_COLUMNS, "change_id AS applied_id"
                ),
                GRANT_KEY_COLUMNS,
            )

    def revision(self) -> int:
        """Return the latest committed revision number, or 0 if there is none."""
        started_revisions = map(int, self._journal.folder.numbered())
        return next(
            (
                number
                for number in started_revisions
                if self.table.has_taken(IdempotencyKey(_JOURNAL_TABLE, number))
            ),
            0,
        )

    def journal(self) -> DataFrame:
        """Return the committed changes of all jobs as a policy log, with ``cause`` and the revision as ``change_id``."""
        entries = self._workspace.rows(_JOURNAL_TABLE, _JOURNAL_SCHEMA)
        committed_revisions = entries.select(
            explode(array("follows", lit(self.revision()))).alias("change_id")
        )
        return adaptive_skew_join(
            entries, committed_revisions.distinct(), "change_id", "left_semi"
        ).drop("follows")

    def undo(
        self, revision: int, initial_policies: DataFrame, dry_run: bool = False
    ) -> DataFrame:
        """Revert a revision by writing a new one, and return the :func:`plan_undo` result for ``initial_policies``.

        Grants on withdrawn snapshots are not restored and get the outcome ``withdrawn``.
        """
        undo_plan = plan_undo(initial_policies, self.journal(), revision)
        restored_snapshot_id = when(
            expr(SNAPSHOT_POLICY_FILTER) & (col("outcome") == RESTORED),
            col("resource_id"),
        )
        checked_plan = WithdrawalStore(self._workspace).blank_out(
            undo_plan.withColumn("snapshot_id", restored_snapshot_id)
        )
        outcome = when(
            restored_snapshot_id.eqNullSafe(col("snapshot_id")), col("outcome")
        ).otherwise("withdrawn")
        final_plan = checked_plan.withColumn("outcome", outcome)
        is_reverted = col("outcome").isin(RESTORED, REVOKED)
        final_plan, metrics = materialize_measured(
            final_plan.drop("snapshot_id"), reversals=count_if(is_reverted)
        )
        if metrics["reversals"] and not dry_run:
            changes = final_plan.filter(is_reverted).select(
                *GRANT_KEY_COLUMNS, (col("outcome") == REVOKED).alias(DELETED)
            )
            self._write(changes, f"undid {revision}")
        return final_plan

    def _write(self, changes: DataFrame, cause: str) -> None:
        granted_snapshot_id = when(
            expr(f"{SNAPSHOT_POLICY_FILTER} AND NOT {DELETED}"), col("resource_id")
        )
        allowed_changes = WithdrawalStore(self._workspace).leave_out(
            changes.withColumn("snapshot_id", granted_snapshot_id)
        )
        revision = int(self._journal.folder.next_number())
        entries = allowed_changes.select(
            lit(revision).cast("bigint").alias("change_id"),
            lit(self.revision()).cast("bigint").alias("follows"),
            timestamp_literal(datetime.now(UTC)).alias("changed_at"),
            lit(cause).alias("cause"),
            when(col(DELETED), "remove").otherwise("add").alias("change_kind"),
            *GRANT_KEY_COLUMNS,
        )
        journalled_changes = self._journal.append(entries).selectExpr(
            *GRANT_KEY_COLUMNS, f"change_kind = 'remove' AS {DELETED}"
        )
        self.table.upsert(
            journalled_changes,
            GRANT_KEY_COLUMNS,
            IdempotencyKey(_JOURNAL_TABLE, revision),
        )
