"""Tombstones for retired and deleted snapshots, which prevent stale events, logs and requests from restoring them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from cohortspark.operators.frames import union_all
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.sources.workspace import Workspace

RETIRED, ERASED = "retired", "deleted"
_TABLE = "withdrawn_snapshots"
_SCHEMA = "snapshot_id string, snapshot_name string, asset_name string, withdrawal string, removed_rows bigint"


@dataclass(frozen=True)
class WithdrawalStore:
    """Tracks a workspace's withdrawn snapshots. Lookups incur no join while the store is empty."""

    workspace: Workspace

    def read(self) -> DataFrame:
        """Return each withdrawn snapshot's id, name, asset, ``withdrawal`` type and, if deleted, ``removed_rows``."""
        return self.workspace.rows(_TABLE, _SCHEMA)

    def record(self, snapshots: DataFrame, withdrawal: str) -> None:
        """Mark snapshots as withdrawn. The first entry of each type wins, and a deletion is never overwritten."""
        existing = self.read()
        new_withdrawals = snapshots.join(
            existing.filter(col("withdrawal").isin(withdrawal, ERASED)),
            "snapshot_id",
            "left_anti",
        )
        updates = union_all(
            [
                existing.limit(0),
                new_withdrawals.withColumn("withdrawal", lit(withdrawal)),
            ]
        ).select(*existing.columns)
        self.workspace.table(_TABLE).upsert(updates, ["snapshot_id"])

    def leave_out(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``snapshot_id`` is withdrawn."""
        return adaptive_skew_join(
            df, self.read().select("snapshot_id"), "snapshot_id", "left_anti"
        ).select(*df.columns)

    def blank_out(self, df: DataFrame) -> DataFrame:
        """Set withdrawn ``snapshot_id`` values to null, keeping all rows."""
        flagged = adaptive_skew_join(
            df,
            self.read().selectExpr("snapshot_id", "true AS _withdrawn"),
            "snapshot_id",
            "left",
        )
        active_snapshot_id = when(isnull("_withdrawn"), col("snapshot_id"))
        return flagged.withColumn("snapshot_id", active_snapshot_id).select(*df.columns)
