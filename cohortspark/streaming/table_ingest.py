"""Continuously upsert records into a table as files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from cohortspark.model import Table
from cohortspark.operators.loading import get_bad_records
from cohortspark.session import run_concurrently
from cohortspark.sources.raw_files import InlineFiles
from cohortspark.sources.records import FileFormat
from cohortspark.sources.tables import IdempotencyKey, StoredTable
from cohortspark.sources.workspace import Workspace
from cohortspark.streaming.feed import catch_up


def ingest_files(
    files: DataFrame, workspace: Workspace, table: Table, file_format: FileFormat
) -> StoredTable:
    """Upsert the latest record per primary key from a stream of ``source_path``, ``updated_at`` and ``body``.

    Records are ordered by ``_version`` (arrival time, path and position in the file), regardless of which batch
    they arrive in. ``line_count`` counts all valid records seen for the key. Bad records are quarantined.
    """
    target = workspace.table(table.name)
    quarantine = workspace.quarantine(table.name)
    key_columns = list(table.primary_key)
    value_columns = [
        *(name for name in table.columns if name not in key_columns),
        "source_path",
        "_version",
    ]

    def upsert_records(records: DataFrame, idempotency_key: IdempotencyKey) -> None:
        rows = records.filter("_error IS NULL").select(
            *table.columns,
            col("_source_path").alias("source_path"),
            struct("_arrival", "_source_path", "_position").alias("_version"),
            lit(1).alias("line_count"),
        )
        if target.exists():
            rows = rows.unionByName(
                target.read().join(
                    rows.select(*key_columns).distinct(), key_columns, "left_semi"
                )
            )
        latest_records = rows.groupBy(*key_columns).agg(
            max_by(struct(*value_columns), "_version").alias("_row"),
            F.sum("line_count").alias("line_count"),
        )
        target.upsert(
            latest_records.select(*key_columns, "_row.*", "line_count"),
            key_columns,
            idempotency_key,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        idempotency_key = IdempotencyKey(f"ingest {table.name}", batch_id)
        batch_files = InlineFiles(
            batch.selectExpr("source_path", "body", "updated_at AS _arrival")
        )
        records = file_format.parse(batch_files, table).persist()
        try:
            run_concurrently(
                workspace.spark,
                lambda: upsert_records(records, idempotency_key),
                lambda: quarantine.append(get_bad_records(records), idempotency_key),
            )
        finally:
            records.unpersist()

    catch_up(files, workspace, f"ingest_{table.name}", process_batch)
    return target
