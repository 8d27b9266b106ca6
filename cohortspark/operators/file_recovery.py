"""Restore removed files to a catalog that has since changed, keeping its paths a valid tree."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    explode,
    lit,
    min_by,
    sequence,
    transform,
)

from cohortspark.functions.paths import ancestor, path_depth
from cohortspark.operators.file_loads import BulkLoader
from cohortspark.operators.frames import get_latest_rows, union_labelled
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.sources.scratch import materialize, materialize_measured
from cohortspark.sources.tables import DELETED

RESTORED, PRESENT = "restored", "present"


def restore_files(
    loader: BulkLoader, ids: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Restore the removed files in ``ids`` that :func:`plan_restores` allows, and return the restore plan.

    Files keep their ids, so existing references become valid again. The catalog is written before the
    removed-files table, so a retry after an interruption sees the files as ``present`` and only deletes
    their removal records.
    """
    requested = materialize(
        loader.removed_files().join(
            ids.select("file_id").distinct(), "file_id", "left_semi"
        )
    )
    plan = plan_restores(requested, loader.catalog.read())
    plan, metrics = materialize_measured(plan, outcomes=collect_set("outcome"))
    outcomes = set() if dry_run else set(metrics["outcomes"] or ())
    if RESTORED in outcomes:
        loader.catalog.upsert(
            plan.filter(col("outcome") == RESTORED).drop("outcome"), ["file_id"]
        )
    if outcomes & {RESTORED, PRESENT}:
        recovered = plan.filter(col("outcome").isin(RESTORED, PRESENT))
        loader.removed.upsert(
            recovered.select("file_id", lit(True).alias(DELETED)), ["file_id"]
        )
    return plan


def plan_restores(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add an ``outcome`` column with the result of restoring each removed catalog row.

    The first matching outcome applies:

    - ``present``: the file id is already in the catalog.
    - ``path_taken``: another file has the same path.
    - ``is_directory``: the path is now a directory.
    - ``under_file``: an ancestor directory is now a file.
    - ``superseded``: a newer row in ``files`` has the same path.
    - ``restored``: there is no conflict.

    If one restorable file's path is an ancestor of another's, only the ancestor is restored.
    """
    directories = _explode_ancestor_directories(catalog).select("file_path").distinct()
    catalog_conflicts = _find_first_conflicts(
        present=files.join(catalog, "file_id", "left_semi"),
        path_taken=files.join(catalog, "file_path", "left_semi"),
        is_directory=adaptive_skew_join(files, directories, "file_path", "left_semi"),
        under_file=_find_files_under_paths(files, catalog),
    )
    checked = materialize(files.join(catalog_conflicts, "file_id", "left"))

    candidates = checked.filter("outcome IS NULL").drop("outcome")
    latest = get_latest_rows(
        candidates.select("file_path", "created_at", "file_id"),
        ["file_path"],
        ["created_at", "file_id"],
    )
    batch_conflicts = _find_first_conflicts(
        under_file=_find_files_under_paths(candidates, latest),
        superseded=candidates.join(latest, "file_id", "left_anti"),
    )
    resolved = candidates.join(batch_conflicts, "file_id", "left").fillna(
        {"outcome": RESTORED}
    )
    return resolved.unionByName(checked.dropna(subset=["outcome"]))


def _find_first_conflicts(**conflicts: DataFrame) -> DataFrame:
    """Return each ``file_id`` with the name of the first DataFrame that contains it as ``outcome``."""
    labelled = union_labelled(
        {name: df.select("file_id") for name, df in conflicts.items()}, "outcome"
    )
    priority = array_position(lit(list(conflicts)), col("outcome"))
    return labelled.groupBy("file_id").agg(min_by("outcome", priority).alias("outcome"))


def _find_files_under_paths(files: DataFrame, paths: DataFrame) -> DataFrame:
    return adaptive_skew_join(
        _explode_ancestor_directories(files),
        paths.select("file_path"),
        "file_path",
        "left_semi",
    )


def _explode_ancestor_directories(files: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` and ancestor directory (as ``file_path``), excluding the root."""
    path = col("file_path")
    ancestors = transform(
        sequence(lit(1), path_depth(path) - 1), lambda depth: ancestor(path, depth)
    )
    return files.filter(path_depth(path) > 1).select(
        "file_id", explode(ancestors).alias("file_path")
    )
