"""Load records into typed tables, with a bad-record threshold, a quarantine table and a load report."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)

from cohortspark.functions.arrays import quoted
from cohortspark.functions.times import load_tag_at
from cohortspark.model import Table
from cohortspark.operators.frames import (
    get_latest_rows,
    filter_unique_key_rows,
    union_all,
    union_labelled,
)
from cohortspark.operators.skew import (
    adaptive_skew_join,
    salted_join,
    with_group_totals,
)
from cohortspark.session import run_concurrently
from cohortspark.sources.raw_files import RawFiles, StoredFiles
from cohortspark.sources.records import NULL_KEY, DUPLICATE_KEY, FileFormat
from cohortspark.sources.scratch import materialize
from cohortspark.sources.tables import IdempotencyKey, StoredTable
from cohortspark.sources.workspace import Workspace


@dataclass(frozen=True)
class LoadResult:
    """The rows written by a load, and the load report with one row per file."""

    rows: DataFrame
    report: DataFrame


def load_table(
    workspace: Workspace,
    table: Table,
    source: str | RawFiles,
    file_format: FileFormat,
    strategy: str = "append",
    load_tag: str | None = None,
    max_bad_records: int | None = 0,
    progress: IdempotencyKey | None = None,
    file_order: Sequence[str] = (),
) -> LoadResult:
    """Load the files at ``source`` into a workspace table using the ``append`` or ``upsert`` strategy.

    A file with more than ``max_bad_records`` bad records is rejected entirely; None disables the limit. In an
    upsert, records with a null or duplicate primary key also count as bad. Bad records are quarantined.
    Loaded rows get ``_source_path`` and ``_load_tag`` columns; the tag defaults to the load time.

    The target table is written last, so a failed load leaves it unchanged and can be retried. Passing
    ``progress`` also makes rerunning a successful load idempotent. ``file_order`` names the file-level columns
    to order files by. If set, each file in an upsert is treated as a separate load: a key may appear in
    several files, and the last file takes precedence.
    """
    if strategy not in ("append", "upsert"):
        raise ValueError(f"strategy must be 'append' or 'upsert', not {strategy!r}")
    if strategy == "upsert" and not table.primary_key:
        raise ValueError(f"table {table.name} has no primary key to upsert by")
    files = (
        source if isinstance(source, RawFiles) else StoredFiles(workspace.spark, source)
    )
    load_tag_col = lit(load_tag or load_tag_at(datetime.now(UTC)))

    records = materialize(file_format.parse(files, table))
    if strategy == "upsert":
        records = materialize(
            _with_key_errors(records, table, ["_source_path"] if file_order else [])
        )
    accepted_df = _filter_accepted_records(records, max_bad_records)
    if strategy == "upsert" and file_order:
        accepted_df = get_latest_rows(accepted_df, table.primary_key, file_order)

    def upsert_audit_records(target: StoredTable, audit_df: DataFrame) -> DataFrame:
        return target.upsert(
            audit_df.withColumn("load_tag", load_tag_col),
            ["load_tag", "source_path"],
            progress,
        )

    _, report = run_concurrently(
        workspace.spark,
        partial(
            upsert_audit_records,
            workspace.quarantine(table.name),
            get_bad_records(records),
        ),
        partial(
            upsert_audit_records,
            workspace.report(table.name),
            build_load_report(records, files.paths(), max_bad_records),
        ),
    )
    target_table = workspace.table(table.name)
    write = (
        partial(target_table.upsert, key=table.primary_key)
        if strategy == "upsert"
        else target_table.append
    )
    return LoadResult(
        write(
            accepted_df.select(
                *table.columns, "_source_path", load_tag_col.alias("_load_tag")
            ),
            progress=progress,
        ),
        report,
    )


def _filter_accepted_records(
    records: DataFrame, max_bad_records: int | None
) -> DataFrame:
    """Return the valid records from files that do not exceed the bad-record threshold."""
    valid_df = records.filter("_error IS NULL")
    if max_bad_records is None:
        return valid_df
    bad_counts = records.filter("_error IS NOT NULL").groupBy("_source_path").count()
    rejected_files = bad_counts.filter(col("count") > max_bad_records)
    return salted_join(
        valid_df, rejected_files, ["_source_path"], "_position", "left_anti"
    )


def get_bad_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that have errors, in the quarantine schema."""
    return records.filter("_error IS NOT NULL").selectExpr(
        "_source_path AS source_path",
        "_position AS position",
        "_error AS reason",
        "_text AS text",
    )


def build_load_report(
    records: DataFrame,
    paths: DataFrame,
    max_bad_records: int | None = 0,
    **extra_conditions: Column,
) -> DataFrame:
    """Return ``row_count``, ``bad_row_count`` and ``accepted`` per file, plus a count for each extra condition."""
    conditions = {
        "row_count": isnull("_error"),
        "bad_row_count": isnotnull("_error"),
        **extra_conditions,
    }
    flagged_df = records.select(
        "_source_path",
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    per_file = union_all([flagged_df, paths]).groupBy(
        col("_source_path").alias("source_path")
    )
    is_accepted = (
        lit(True)
        if max_bad_records is None
        else col("bad_row_count") <= max_bad_records
    )
    return per_file.agg(
        *(count_if(name).alias(name) for name in conditions)
    ).withColumn("accepted", is_accepted)


def _with_key_errors(
    records: DataFrame, table: Table, group_columns: Sequence[str]
) -> DataFrame:
    is_valid = isnull("_error").cast("int")
    counted_df = with_group_totals(
        records,
        [*group_columns, *table.primary_key],
        "_position",
        _copies=(F.sum, is_valid),
    )
    key_error = when(isnull("_copies"), NULL_KEY).when(
        col("_copies") > 1, DUPLICATE_KEY
    )
    record_json = when(key_error.isNotNull(), to_json(struct(*table.columns)))
    validated_df = counted_df.withColumns(
        {
            "_error": coalesce("_error", key_error),
            "_text": coalesce("_text", record_json),
        }
    )
    return validated_df.drop("_copies")


def merge_loads(
    table: StoredTable, quarantine: StoredTable, loads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append one or more loads to a keyed table and return its current rows (see :func:`get_latest_versions`).

    The table is append-only, so later loads never rewrite a row, and loads may arrive out of order. Rows with
    a null key, or a duplicate key within their load, are quarantined and do not affect the table. All loads
    in a call are committed atomically, and rows that are already stored are skipped.
    """
    version_key = [*key, "load_tag"]
    accepted_df = filter_valid_versions(loads, key)
    reason = coalesce(
        *(when(isnull(name), NULL_KEY) for name in key), lit(DUPLICATE_KEY)
    )
    rejected_df = adaptive_skew_join(
        loads, accepted_df.select(*version_key), version_key, "left_anti"
    ).withColumn("reason", reason)
    for target, new_df in ((quarantine, rejected_df), (table, accepted_df)):
        if target.exists():
            existing_keys = (
                target.read().select(struct(*version_key).alias("_stored")).distinct()
            )
            new_df = adaptive_skew_join(
                new_df.withColumn("_stored", struct(*version_key)),
                existing_keys,
                "_stored",
                "left_anti",
            )
        target.append(new_df.drop("_stored").sortWithinPartitions("load_tag"))
    return get_latest_versions(table.read(), key)


def filter_valid_versions(loads: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key contains no nulls and is unique within their load."""
    return filter_unique_key_rows(loads, *key, "load_tag").select(*loads.columns)


def get_latest_versions(
    loads: DataFrame, key: Sequence[str], as_of: str | None = None
) -> DataFrame:
    """Return the latest row per key by ``load_tag``, up to ``as_of``, with its version count in ``versions``."""
    if as_of is not None:
        loads = loads.filter(col("load_tag") <= as_of)
    latest_row = max_by(struct(*map(quoted, loads.columns)), "load_tag").alias("_row")
    return (
        loads.groupBy(*key)
        .agg(latest_row, count("*").alias("versions"))
        .select("_row.*", "versions")
    )


def summarize_loads(
    loads: DataFrame, rejected_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the inserted, replacing, rejected and still-current rows for each ``load_tag``."""
    tag_bounds = loads.groupBy(*key).agg(
        F.min("load_tag").alias("first"), F.max("load_tag").alias("last")
    )
    tags_by_status = {
        "accepted": loads.select("load_tag"),
        "rejected": rejected_df.select("load_tag"),
    }
    labelled_df = union_all(
        [
            union_labelled(tags_by_status, "_mark"),
            tag_bounds.unpivot([], ["first", "last"], "_mark", "load_tag"),
        ]
    )
    accepted_count, rejected_count, inserted_count, current_count = (
        count_if(col("_mark") == label) for label in (*tags_by_status, "first", "last")
    )
    return labelled_df.groupBy("load_tag").agg(
        inserted_count.alias("inserted_rows"),
        (accepted_count - inserted_count).alias("replacing_rows"),
        rejected_count.alias("rejected_rows"),
        current_count.alias("current_rows"),
    )
