"""Extract, store and read snapshots (selected root rows and their related rows), and query the snapshot catalog.

Snapshots are extracted in batches. Each output table contains the rows of every snapshot in the batch,
identified by ``snapshot_id``.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    lit,
    lower,
    pmod,
    sha2,
    substring_index,
    transform,
    unhex,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from cohortspark.model import Asset, Relationship
from cohortspark.operators.frames import explode_if_array, union_all
from cohortspark.operators.ordering import explode_range, running_total, top_rows
from cohortspark.operators.skew import (
    fan_out_join,
    adaptive_skew_join,
    profiled_fan_out_join,
    salted_join,
)
from cohortspark.operators.withdrawals import WithdrawalStore
from cohortspark.session import get_shuffle_partitions
from cohortspark.sources.folders import Folder
from cohortspark.sources.scratch import materialize, materialize_with_count
from cohortspark.sources.tables import DELETED, StoredTable
from cohortspark.sources.workspace import Workspace

MAX_FOLDERS = 1024
TASKS_PER_FOLDER = 4
# Broadcast up to this many ids (tens of MB). Above that, fall back to a shuffle join.
MAX_BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class SnapshotExtract:
    """The asset's extracted tables by name, and the requested root values that match no row."""

    tables: Mapping[str, DataFrame]
    unmatched_roots: DataFrame


def get_requested_roots(
    catalog: DataFrame, roots: DataFrame, *columns: str
) -> DataFrame:
    """Return the listed ``snapshot_id`` and ``root_value`` pairs for snapshots in ``catalog``, with its ``columns``."""
    snapshots_df = catalog.select("snapshot_id", *columns)
    return salted_join(
        roots.select("snapshot_id", "root_value"),
        snapshots_df,
        ["snapshot_id"],
        "root_value",
    )


def select_roots(
    table: DataFrame, root_column: str, roots: DataFrame, are_distinct: bool = False
) -> DataFrame:
    """For each snapshot, select the rows whose root column matches one of its root values, given as strings."""
    keys_df = _with_root_join_key(table, root_column, roots).drop("root_value")
    # Distinct strings can cast to the same number.
    are_distinct = are_distinct and keys_df.schema["_key"].dataType == StringType()
    return _related(keys_df if are_distinct else keys_df.distinct(), table, root_column)


def follow(
    parent: DataFrame,
    child: DataFrame,
    relationship: Relationship,
    store_keys: bool = False,
) -> DataFrame:
    """Return the child rows related to each snapshot's ``parent`` rows, once per snapshot.

    ``store_keys`` materializes the join keys, so the joins upstream of ``parent`` are not recomputed on each use.
    """
    keys_df = (
        parent.select(
            "snapshot_id",
            explode_if_array(parent, relationship.from_column).alias("_key"),
        )
        .dropna()
        .distinct()
    )
    return _related(
        materialize(keys_df) if store_keys else keys_df, child, relationship.to_column
    )


def extract_snapshots(
    tables: Mapping[str, DataFrame],
    asset: Asset,
    roots: DataFrame,
    write_table: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows,
) -> SnapshotExtract:
    """Extract the snapshots defined by the ``snapshot_id`` and ``root_value`` pairs in ``roots``.

    ``write_table`` is called on each table as soon as it is extracted. If it returns the persisted table,
    child tables are extracted from that, which avoids recomputing upstream joins.
    """
    extracted, stored = {}, {}

    def add_table(name: str, rows: DataFrame) -> None:
        extracted[name] = rows
        stored[name] = write_table(
            name,
            rows.select(
                "snapshot_id", *(asset.columns.get(name) or tables[name].columns)
            ),
        )

    root_df = tables[asset.root_table]
    hops = asset.hops()
    roots = materialize(roots.distinct())
    add_table(
        asset.root_table,
        select_roots(root_df, asset.root_column, roots, are_distinct=True),
    )
    for hop in hops:
        if hop.from_column in stored[hop.from_table].columns:
            add_table(
                hop.to_table, follow(stored[hop.from_table], tables[hop.to_table], hop)
            )
        else:
            has_children = any(next_hop.from_table == hop.to_table for next_hop in hops)
            add_table(
                hop.to_table,
                follow(
                    extracted[hop.from_table],
                    tables[hop.to_table],
                    hop,
                    store_keys=has_children,
                ),
            )

    root_keys_df = root_df.select(col(asset.root_column).alias("_key"))
    unmatched_df = _with_root_join_key(root_df, asset.root_column, roots).join(
        root_keys_df, "_key", "left_anti"
    )
    return SnapshotExtract(
        stored, unmatched_df.select("snapshot_id", "root_value").distinct()
    )


def _with_root_join_key(
    table: DataFrame, root_column: str, roots: DataFrame
) -> DataFrame:
    return roots.withColumn(
        "_key", col("root_value").try_cast(table.select(root_column).schema[0].dataType)
    )


def _related(keys_df: DataFrame, table: DataFrame, column: str) -> DataFrame:
    if not isinstance(table.select(column).schema[0].dataType, ArrayType):
        return profiled_fan_out_join(
            keys_df, table.withColumn("_key", col(column)), "_key", "snapshot_id"
        ).drop("_key")
    # Rows have no primary key, so join on a hash of the array. Multiple matches on one array are deduplicated.
    serialized = array_join(
        transform(column, lambda element: F.hex(element.cast("string"))), ",", "null"
    )
    hashed_df = table.filter(array_size(column) > 0).withColumn(
        "_list", unhex(sha2(serialized, 256))
    )
    elements_df = hashed_df.select("_list", explode(column).alias("_key")).distinct()
    matched_df = (
        fan_out_join(keys_df, elements_df, "_key", "snapshot_id")
        .select("snapshot_id", "_list")
        .distinct()
    )
    return profiled_fan_out_join(
        materialize(matched_df), hashed_df, "_list", "snapshot_id"
    ).drop("_list")


def create_snapshots(
    workspace: Workspace,
    tables: Mapping[str, DataFrame],
    asset: Asset,
    roots: DataFrame,
) -> SnapshotExtract:
    """Extract snapshots, write them for :func:`read_snapshot`, and return the persisted result.

    Existing snapshots are preserved unless they are extracted again.
    """

    def write_table(name: str, rows: DataFrame) -> DataFrame:
        return _write_table(_get_stored_table(workspace, asset.name, name), rows, roots)

    extract = extract_snapshots(tables, asset, roots, write_table)
    return SnapshotExtract(
        extract.tables,
        workspace.report(f"{asset.name}_unmatched_roots").replace(
            extract.unmatched_roots
        ),
    )


def read_snapshot(
    workspace: Workspace, asset: Asset, table: str, snapshot_id: str
) -> DataFrame:
    """Read one table of a snapshot written by :func:`create_snapshots`. Raise if the snapshot was withdrawn."""
    return _read_snapshot_by_id(workspace, asset.name, table, snapshot_id)


def read_snapshots(
    workspace: Workspace, asset: Asset, table: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read one table, including ``snapshot_id``, for all of an asset's stored snapshots or only those in ``ids``.

    Withdrawn snapshots are excluded.
    """
    stored = _get_stored_table(workspace, asset.name, table)
    return WithdrawalStore(workspace).leave_out(
        stored.read().drop("_folder")
        if ids is None
        else _read_snapshots_by_ids(stored, ids)
    )


def open_snapshot(
    workspace: Workspace, catalog: DataFrame, snapshot_name: str, table: str
) -> DataFrame:
    """Read one table of a snapshot by name. Raise if the name or table is unknown or the snapshot was withdrawn."""
    entry = get_snapshots_by_name(catalog, [snapshot_name]).first()
    return _read_snapshot_by_id(
        workspace, entry["asset_name"], table, entry["snapshot_id"]
    )


def count_stored_rows(workspace: Workspace, ids: DataFrame | None = None) -> DataFrame:
    """Return the ``row_count`` of each non-empty ``snapshot_id`` and ``table_name`` pair, regardless of the catalog."""
    labelled_dfs = [
        workspace.spark.range(0).selectExpr(
            "string(NULL) AS snapshot_id", "string(NULL) AS table_name"
        )
    ]
    for name, stored in _list_stored_tables(workspace):
        rows = (
            stored.read()
            if ids is None
            else _read_folders(stored, _get_snapshot_folders(stored, ids))
        )
        labelled_dfs.append(rows.select("snapshot_id", lit(name).alias("table_name")))
    counts_df = (
        union_all(labelled_dfs)
        .groupBy("snapshot_id", "table_name")
        .agg(count("*").alias("row_count"))
    )
    # Use an inner join: Spark would push a semi join below the aggregation and shuffle every row.
    return (
        counts_df
        if ids is None
        else counts_df.join(ids.select("snapshot_id").distinct(), "snapshot_id")
    )


def read_stored_values(
    workspace: Workspace, columns: Sequence[str], name: str
) -> DataFrame:
    """Union the string values of ``columns`` into column ``name`` across all stored snapshots, even retired ones."""
    value_dfs = [
        workspace.spark.range(0).selectExpr(
            "string(NULL) AS snapshot_id", f"string(NULL) AS {name}"
        )
    ]
    for _, stored in _list_stored_tables(workspace):
        existing_columns = (
            column for column in columns if column in stored.schema().names
        )
        value_dfs += (
            stored.read().select("snapshot_id", col(column).alias(name))
            for column in existing_columns
        )
    return union_all(value_dfs)


def erase_snapshots(workspace: Workspace, ids: DataFrame) -> list[str]:
    """Delete the snapshots in ``ids`` from all stored tables and return the files that still contain their rows.

    Only snapshots that share a file with them are rewritten, after which the table no longer references that file.
    The file is deleted if this run wrote it; otherwise its path is returned for the storage owner to delete.
    """
    superseded_files = (
        file
        for _, stored in _list_stored_tables(workspace)
        for file in _rewrite_without_snapshots(stored, ids)
    )
    return [file.path for file in superseded_files if not file.remove_if_own()]


def _rewrite_without_snapshots(stored: StoredTable, ids: DataFrame) -> Iterator[Folder]:
    """Rewrite the affected data without the snapshots in ``ids`` and yield the superseded files.

    Scans the Parquet files directly, since earlier extracts and incomplete writes can also contain their rows.
    """
    reader = stored.spark.read.schema(f"snapshot_id string, {DELETED} boolean")
    relative_path = substring_index("_metadata.file_path", "/", -3)
    folders = _get_snapshot_folders(stored, ids)
    partition_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    raw_df = reader.parquet(stored.folder.path, recursiveFileLookup=True)
    raw_df = raw_df.filter(
        partition_dir.isin([f"_folder={number}" for number in folders])
    ).withColumn("_file", relative_path)
    file_snapshots_df = materialize(raw_df.distinct())
    to_erase_df = file_snapshots_df.filter(f"NOT {DELETED}").join(
        ids, "snapshot_id", "left_semi"
    )
    affected_files_df, file_count = materialize_with_count(
        to_erase_df.select("_file").distinct()
    )
    if file_count:
        colocated_df = file_snapshots_df.join(affected_files_df, "_file", "left_semi")
        retained_ids_df = colocated_df.join(ids, "snapshot_id", "left_anti").select(
            "snapshot_id"
        )
        excluded_ids_df, excluded_count = materialize_with_count(
            file_snapshots_df.select("snapshot_id").subtract(retained_ids_df)
        )
        if excluded_count <= MAX_BROADCAST_IDS:
            rows = _read_folders(stored, folders).join(
                broadcast(excluded_ids_df), "snapshot_id", "left_anti"
            )
            _write_table(stored, rows, colocated_df, is_laid_out=True)
        else:
            _write_table(
                stored, _read_snapshots_by_ids(stored, retained_ids_df), colocated_df
            )
        yield from (
            stored.folder / row["_file"] for row in affected_files_df.toLocalIterator()
        )


def _read_snapshot_by_id(
    workspace: Workspace, asset_name: str, table: str, snapshot_id: str
) -> DataFrame:
    if (
        withdrawal_row := WithdrawalStore(workspace)
        .read()
        .filter(col("snapshot_id") == snapshot_id)
        .first()
    ):
        raise LookupError(
            f"the snapshot {snapshot_id} was {withdrawal_row['withdrawal']}"
        )
    stored = _get_stored_table(workspace, asset_name, table)
    partition_filter = col("_folder") == _folder(
        lit(snapshot_id), _folder_count(stored)
    )
    return stored.read(partition_filter & (col("snapshot_id") == snapshot_id)).drop(
        "_folder", "snapshot_id"
    )


def _read_snapshots_by_ids(stored: StoredTable, ids: DataFrame) -> DataFrame:
    pruned_df = _read_folders(stored, _get_snapshot_folders(stored, ids))
    return adaptive_skew_join(
        pruned_df, ids.select("snapshot_id"), "snapshot_id", "left_semi"
    )


def _read_folders(stored: StoredTable, folders: list[int]) -> DataFrame:
    return stored.read(col("_folder").isin(folders)).drop("_folder")


def _get_snapshot_folders(stored: StoredTable, ids: DataFrame) -> list[int]:
    """Collect the partition numbers for ``ids``. Returns at most ``MAX_FOLDERS`` values for any number of ids."""
    return [
        row[0]
        for row in ids.select(_folder(col("snapshot_id"), _folder_count(stored)))
        .distinct()
        .collect()
    ]


def _list_stored_tables(workspace: Workspace) -> list[tuple[str, StoredTable]]:
    assets_dir = Folder(workspace.spark, workspace.path("tables/snapshot_tables"))
    asset_tables = [
        (asset, name)
        for asset in assets_dir.names()
        for name in (assets_dir / asset).names()
    ]
    return [
        (name, stored)
        for asset, name in asset_tables
        if (stored := _get_stored_table(workspace, asset, name)).exists()
    ]


def _get_stored_table(workspace: Workspace, asset_name: str, table: str) -> StoredTable:
    return workspace.table(
        f"snapshot_tables/{asset_name}/{table}", partition_by=["_folder"]
    )


def _write_table(
    stored: StoredTable, rows: DataFrame, roots: DataFrame, is_laid_out: bool = False
) -> DataFrame:
    """Upsert snapshots into a fixed number of hash partitions, sorting each file to enable data skipping on read.

    One partition per snapshot would create millions of small files. ``is_laid_out`` skips the shuffle for
    rows that already have this layout.
    """
    num_partitions = _folder_count(stored)
    partition_column = _folder(col("snapshot_id"), num_partitions).alias(
        "_folder", metadata={"of": num_partitions}
    )
    data_df = rows.withColumn(DELETED, lit(False)).select("*", partition_column)
    upsert_dfs = [data_df if is_laid_out else data_df.hint("rebalance", "_folder")]
    if stored.exists():
        # Write tombstones so a re-extracted snapshot's old rows are deleted even if it is now empty.
        tombstones_df = (
            roots.select("snapshot_id")
            .distinct()
            .select("*", lit(True).alias(DELETED), partition_column)
        )
        upsert_dfs.append(tombstones_df.hint("rebalance", "_folder"))
    clustered_df = union_all(upsert_dfs).sortWithinPartitions("_folder", "snapshot_id")
    return (
        stored.upsert(clustered_df, ["snapshot_id"])
        .filter(f"NOT {DELETED}")
        .drop("_folder", DELETED)
    )


def _folder_count(stored: StoredTable) -> int:
    if stored.exists():
        return stored.schema()["_folder"].metadata["of"]
    return min(
        get_shuffle_partitions(stored.spark) // TASKS_PER_FOLDER + 1, MAX_FOLDERS
    )


def _folder(snapshot_id: Column, folders: int) -> Column:
    return pmod(xxhash64(snapshot_id), lit(folders)).cast("int")


def number_root_ids(table: DataFrame, root_column: str, roots: DataFrame) -> DataFrame:
    """Return each snapshot's root ids as strings, one per matching row, numbered in the column's native sort order."""
    key_counts_df = table.groupBy(col(root_column).alias("_key")).agg(
        count("*").alias("_copies")
    )
    requested_df = (
        _with_root_join_key(table, root_column, roots)
        .select("snapshot_id", "_key")
        .distinct()
    )
    totals_df = running_total(
        adaptive_skew_join(requested_df, key_counts_df, "_key"),
        ["snapshot_id"],
        ["_key"],
        "_copies",
    )
    ranges_df = totals_df.selectExpr(
        "snapshot_id",
        "CAST(_key AS STRING) AS root_id",
        "running_total - _copies + 1 AS _first",
        "running_total AS _last",
    )
    return explode_range(ranges_df, "_first", "_last", "row_no").select(
        "snapshot_id", "row_no", "root_id"
    )


def search_snapshots(
    catalog: DataFrame,
    text: str | None = None,
    name: str | None = None,
    snapshot_id: str | None = None,
) -> DataFrame:
    """Filter the catalog by all given criteria: case-insensitive ``text`` in name or description, exact name, exact id."""
    if text is not None:
        catalog = catalog.filter(
            lower("snapshot_name").contains(text.lower())
            | lower("description").contains(text.lower())
        )
    if name is not None:
        catalog = catalog.filter(col("snapshot_name") == name)
    if snapshot_id is not None:
        catalog = catalog.filter(col("snapshot_id") == snapshot_id)
    return catalog


def paginate_catalog(
    matches: DataFrame,
    sort: str = "created_at",
    descending: bool = True,
    offset: int = 0,
    limit: int = 10,
) -> DataFrame:
    """Return one sorted page of catalog rows, with ``row_no`` and ``total`` computed across all matches."""
    order_by = [
        desc_nulls_last(sort) if descending else asc_nulls_last(sort),
        "snapshot_id",
    ]
    page_df = top_rows(matches, order_by, limit, offset=offset)
    return page_df.withColumns(
        {
            "row_no": col("row_no").cast("bigint"),
            "total": matches.agg(count("*")).scalar(),
        }
    )


def get_snapshots_by_name(catalog: DataFrame, names: Sequence[str]) -> DataFrame:
    """The catalog rows with these names. A name that is not in the catalog is an error."""
    matched_df = catalog.filter(col("snapshot_name").isin(list(names)))
    found_names = {
        row[0] for row in matched_df.select("snapshot_name").distinct().collect()
    }
    if unknown_names := set(names) - found_names:
        raise LookupError(f"unknown snapshots: {sorted(unknown_names)}")
    return matched_df
