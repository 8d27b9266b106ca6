"""File catalog operations. Directories are derived from file paths rather than stored."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    sequence,
    struct,
    unhex,
    when,
)

from cohortspark.functions.checksums import get_checksum
from cohortspark.functions.paths import strip_prefix, ancestor, parent, path_depth
from cohortspark.operators.digests import MAX_CONCAT_CHECKSUMS, compute_group_checksums
from cohortspark.operators.frames import union_all, union_labelled
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.sources.scratch import materialize, materialize_measured

# Each directory level feeds both the result and its parent level, so materialize after this many to limit plan size.
LEVELS_PER_PLAN = 4


class PathLookup(NamedTuple):
    """A request for a file or directory and its descendants up to ``depth`` levels down; -1 means unlimited."""

    path: str
    depth: int = 0


def list_files_under(
    catalog: DataFrame, directory: str, directly: bool = False
) -> DataFrame:
    """List a directory's files, recursively unless ``directly`` is set, with the relative path as ``file_name``."""
    prefix = directory.rstrip("/") + "/"
    matched = catalog.filter(col("file_path").startswith(prefix))
    files = matched.withColumn("file_name", strip_prefix("file_path", prefix))
    return files.filter(~col("file_name").contains("/")) if directly else files


def lookup_paths(
    catalog: DataFrame, requests: Mapping[str, PathLookup], by: Sequence[str] = ()
) -> DataFrame:
    """Return the files and directories matching each named request, with their relative depth as ``levels_down``.

    Each group of the ``by`` columns is treated as a separate directory tree.
    """
    path = col("file_path")
    matches_any, depth_ranges = lit(False), []
    for name, (requested_path, depth) in requests.items():
        requested_path = requested_path.rstrip("/")
        min_depth = requested_path.count("/")
        max_depth = lit(None if depth < 0 else min_depth + depth).cast("int")
        depth_range = struct(
            lit(name).alias("request_name"),
            lit(min_depth).alias("_top"),
            max_depth.alias("_bottom"),
        )
        matches_request = (path == requested_path) | path.startswith(
            requested_path + "/"
        )
        depth_ranges.append(when(matches_request, depth_range))
        matches_any |= matches_request
    matched = catalog.filter(matches_any).withColumn("_depth", path_depth(path))
    matched = matched.select("*", inline(array_compact(array(*depth_ranges))))

    files = matched.filter("_bottom IS NULL OR _depth <= _bottom")
    levels = matched.filter("_depth > _top").selectExpr(
        "*", "explode(sequence(_top, least(_bottom, _depth - 1))) _level"
    )
    directories = levels.select(
        *by,
        "request_name",
        ancestor(path, col("_level")).alias("object_path"),
        lit("directory").alias("file_type"),
        expr("_level - _top").alias("levels_down"),
    )
    files = files.select(
        *by, "request_name", *_file_object_columns(expr("_depth - _top"))
    )
    return union_all([files, directories.distinct()])


def lookup_ids(catalog: DataFrame, ids: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Look up files by the distinct ``file_id`` values in ``ids``, in the output format of :func:`lookup_paths`."""
    return catalog.join(
        ids.select("file_id").distinct(), "file_id", "left_semi"
    ).select(*by, *_file_object_columns(lit(0)))


def _file_object_columns(levels_down: Column) -> list[Column | str]:
    file_type = lit("file").alias("file_type")
    return [
        col("file_path").alias("object_path"),
        file_type,
        levels_down.alias("levels_down"),
        "file_id",
        "size_bytes",
    ]


def directory_sizes(catalog: DataFrame) -> DataFrame:
    """Return each directory's depth, recursive file count and size in bytes, and number of direct children.

    Files are pre-aggregated by parent directory, so only those totals are rolled up to the ancestors.
    """
    direct_totals = catalog.groupBy(parent(col("file_path")).alias("_holder")).agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    file_dir = col("_holder")
    depth = col("dir_depth")
    ancestors = direct_totals.withColumn(
        "dir_depth", explode(sequence(lit(0), path_depth(file_dir)))
    )
    sums = [
        F.sum("file_count").alias("file_count"),
        F.sum("total_bytes").alias("total_bytes"),
    ]
    # One row per subdirectory, and one with a null subdirectory for the directory's own files.
    subdirectory = when(
        depth < path_depth(file_dir), ancestor(file_dir, depth + 1)
    ).alias("_subdirectory")
    subtotals = ancestors.groupBy(
        ancestor(file_dir, depth).alias("dir_path"), "dir_depth", subdirectory
    ).agg(*sums)
    child_count = when(isnull("_subdirectory"), col("file_count")).otherwise(1)
    return subtotals.groupBy("dir_path", "dir_depth").agg(
        *sums, F.sum(child_count).alias("child_count")
    )


def compute_directory_checksums(
    catalog: DataFrame, max_concat: int = MAX_CONCAT_CHECKSUMS, min_depth: int = 0
) -> DataFrame:
    """Compute each directory's MD5 from its direct children's checksums, working bottom-up to ``min_depth``.

    Names are not hashed. Files without an MD5 are excluded, as are directories containing only such files.
    """
    hashed = catalog.withColumn("checksum", get_checksum("checksums", "md5")).dropna(
        subset=["checksum"]
    )
    files = hashed.select(parent(col("file_path")).alias("dir_path"), "checksum")
    files = materialize(
        files.withColumn("_depth", path_depth(col("dir_path"))), ["_depth"]
    )
    levels = directory_sizes(hashed).filter(col("dir_depth") >= min_depth)
    levels = levels.groupBy("dir_depth").max("child_count").collect()

    materialized, pending, prev_level = [], [], None
    for depth, max_children in sorted(levels, reverse=True) or [(0, 0)]:
        children = files.filter(col("_depth") == depth).drop("_depth")
        if prev_level is not None:
            children = children.union(
                prev_level.select(parent(col("dir_path")), "dir_md5")
            )
        prev_level = compute_group_checksums(
            children, "dir_path", max_children, max_concat
        )
        pending.append(prev_level)
        if max_children > max_concat or len(pending) == LEVELS_PER_PLAN:
            materialized.append(materialize(union_all(pending)))
            pending = []
            prev_level = materialized[-1].filter(path_depth(col("dir_path")) == depth)
    return union_all([*materialized, *pending])


def describe_catalog(catalog: DataFrame) -> DataFrame:
    """List files and directories by ``object_path``, with ``size_bytes``, ``md5`` and each file's ID and load tag."""
    file_type = lit("file").alias("file_type")
    md5 = get_checksum("checksums", "md5").alias("md5")
    files = catalog.select(
        col("file_path").alias("object_path"),
        file_type,
        "file_id",
        "load_tag",
        "size_bytes",
        md5,
    )
    directories = (
        directory_sizes(catalog)
        .join(compute_directory_checksums(catalog), "dir_path", "left")
        .selectExpr(
            "dir_path AS object_path",
            "'directory' AS file_type",
            "total_bytes AS size_bytes",
            "dir_md5 AS md5",
        )
    )
    return union_all([files, directories])


def describe_trees(files: DataFrame, key: str) -> DataFrame:
    """List files and directories by ``object_path``, with ``size_bytes`` and ``md5``, one tree per string ``key``."""
    # Combine the trees into one by prefixing each path with a directory derived from its key.
    prefixed = files.withColumn("file_path", concat(lit("/k"), F.hex(key), "file_path"))
    sizes = directory_sizes(prefixed).filter("dir_depth > 0")
    directories = sizes.join(
        compute_directory_checksums(prefixed, min_depth=1), "dir_path", "left"
    )
    hex_key, rel_path = (
        regexp_extract("dir_path", r"(?s)/k([^/]*)/?(.*)", group) for group in (1, 2)
    )
    directories = directories.select(
        unhex(hex_key).cast("string"),
        concat(lit("/"), rel_path),
        "total_bytes",
        "dir_md5",
    )
    objects = files.select(
        key, "file_path", "size_bytes", get_checksum("checksums", "md5")
    ).union(directories)
    return objects.toDF(key, "object_path", "size_bytes", "md5")


def summarize_groups(
    files: DataFrame, key: str, max_concat: int = MAX_CONCAT_CHECKSUMS
) -> DataFrame:
    """Compute ``file_count``, ``total_bytes`` and ``dir_md5`` per ``key``, treating each group as a directory."""
    files = materialize(
        files.select(
            key, "size_bytes", get_checksum("checksums", "md5").alias("checksum")
        )
    )
    sizes = files.groupBy(key).agg(
        count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes")
    )
    sizes, metrics = materialize_measured(sizes, largest=F.max("file_count"))
    checksums = compute_group_checksums(files, key, metrics["largest"] or 0, max_concat)
    return sizes.join(checksums.drop("child_count"), key, "left")


def remove_files(catalog: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the catalog without the files in ``ids``, and the unmatched IDs. Referenced files are removed too."""
    requested_ids = ids.select("file_id").dropna().distinct()
    return catalog.join(requested_ids, "file_id", "left_anti"), requested_ids.join(
        catalog, "file_id", "left_anti"
    )


def count_file_references(files: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column for each named table, counting its distinct rows that reference each ``file_id``.

    All tables are counted in one aggregation, and counting a skewed ``file_id`` is spread across tasks.
    """
    refs = {
        name: df.dropna(subset=["file_id"]).distinct().select("file_id")
        for name, df in tables.items()
    }
    count_cols = (count_if(col("_holder") == name).alias(name) for name in tables)
    ref_counts = union_labelled(refs, "_holder").groupBy("file_id").agg(*count_cols)
    return files.join(ref_counts, "file_id", "left").fillna(0, list(tables))


def find_dangling_refs(df: DataFrame, ref_column: str, catalog: DataFrame) -> DataFrame:
    """The rows whose ``ref_column`` holds the id of a file that is not in the catalog."""
    ids = catalog.select(col("file_id").alias(ref_column))
    return (
        df.dropna(subset=[ref_column])
        .join(ids, ref_column, "left_anti")
        .select(*df.columns)
    )


def resolve_paths(df: DataFrame, path_column: str, catalog: DataFrame) -> DataFrame:
    """Add the ``file_id`` and ``description`` of the file at each row's path; both are null if there is no match."""
    files = catalog.select(
        col("file_path").alias(path_column), "file_id", "description"
    )
    return df.join(files, path_column, "left")


def patch_file_refs(
    df: DataFrame, key_column: str, ref_column: str, files: DataFrame, file_key: Column
) -> DataFrame:
    """Set ``ref_column`` to the ID of the file whose ``file_key`` equals ``key_column``; flag matches as ``patched``.

    Unmatched rows keep their value. If several files share a key, the one whose path sorts last is used.
    """
    ids = files.groupBy(file_key.alias(key_column)).agg(
        max_by("file_id", "file_path").alias("_file_id")
    )
    patched = adaptive_skew_join(df, ids, key_column, "left").withColumn(
        ref_column, coalesce("_file_id", ref_column)
    )
    return patched.select(*df.columns, isnotnull("_file_id").alias("patched"))
