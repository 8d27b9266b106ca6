"""Jobs that browse, summarize and clean up the file catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from cohortspark.operators import file_catalog
from cohortspark.operators.access import get_readable_snapshot_ids
from cohortspark.operators.file_catalog import PathLookup
from cohortspark.operators.file_recovery import restore_files
from cohortspark.operators.frames import union_all
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshots import select_roots, read_stored_values
from cohortspark.plans.files.linking import LAB_FILES, load_new_alignments
from cohortspark.plans.files.loading import NIGHTLY_TAG
from cohortspark.plans.ingest.tables import LAB_KEY, LAB_LOADS
from cohortspark.plans.repository import ANALYST, SAMPLE_BAM, Repository
from cohortspark.sources.scratch import materialize

LOOKUPS = {
    "root": PathLookup("/", 1),
    "alone": PathLookup("/bam_files", 0),
    "project": PathLookup("/cases/ONC-LUNG", 2),
    "full": PathLookup("/cases", -1),
    "absent": PathLookup("/cases/ONC", -1),
}
SNAPSHOT_LOOKUPS = {
    "root": PathLookup("/", 1),
    "full": PathLookup("/bam_files", -1),
    "outside": PathLookup("/cases", -1),
}
FILE_REF_COLUMNS = ("bam_file_ref", "file_ref")


def lookup_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    requests: Mapping[str, PathLookup] = LOOKUPS,
    load_tag: str = NIGHTLY_TAG,
) -> DataFrame:
    """Look up files and directories by path, each to the requested depth, and the files of one load by id."""
    repository = Repository(spark, data_dir, output_dir)
    catalog = repository["file_catalog"]
    id_matches = file_catalog.lookup_ids(
        catalog, repository.load_results().filter(col("load_tag") == load_tag)
    )
    return file_catalog.lookup_paths(catalog, requests).unionByName(
        id_matches.withColumn("request_name", lit("by_id"))
    )


def lookup_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    member: str = ANALYST,
    snapshot_id: str | None = None,
    path: str | None = None,
    file_id: str | None = None,
    depth: int = 0,
) -> DataFrame:
    """Look up a path or file id within alignment snapshots, each of which exposes only its own files.

    Directory sizes and checksums are computed from those files only. Without ``snapshot_id``, all snapshots that
    the member can read are searched. Requesting any other snapshot raises ``PermissionError``. Without a ``path``
    or ``file_id``, the lookups default to the root directory, its data directories, and the ids of all loaded files.
    """
    repository = Repository(spark, data_dir, output_dir)
    readable_ids = get_readable_snapshot_ids(repository["policies"], member).distinct()
    snapshots = repository.snapshots_of(SAMPLE_BAM).join(
        readable_ids, "snapshot_id", "left_semi"
    )
    if snapshot_id is not None:
        if readable_ids.filter(col("snapshot_id") == snapshot_id).isEmpty():
            raise PermissionError(f"{member} may not read the snapshot {snapshot_id}")
        snapshots = snapshots.filter(col("snapshot_id") == snapshot_id)
    columns = ["snapshot_id", "file_id", "file_path", "size_bytes", "checksums"]
    snapshot_files = materialize(
        _get_snapshot_alignments(repository, snapshots).select(*columns)
    )

    results = []
    is_overview = path is None and file_id is None
    if is_overview or path is not None:
        requests = (
            SNAPSHOT_LOOKUPS if is_overview else {"by_path": PathLookup(path, depth)}
        )
        results.append(
            file_catalog.lookup_paths(snapshot_files, requests, ["snapshot_id"])
        )
    if is_overview or file_id is not None:
        file_ids = (
            repository.load_results()
            if is_overview
            else snapshot_files.filter(col("file_id") == file_id)
        )
        results.append(
            file_catalog.lookup_ids(
                snapshot_files, file_ids, ["snapshot_id"]
            ).withColumn("request_name", lit("by_id"))
        )
    object_metadata = file_catalog.describe_trees(snapshot_files, "snapshot_id")
    return (
        union_all(results)
        .drop("size_bytes")
        .join(object_metadata, ["snapshot_id", "object_path"])
        .select(
            "snapshot_id",
            "request_name",
            "object_path",
            "file_type",
            "levels_down",
            "file_id",
            "size_bytes",
            "md5",
        )
    )


def _get_snapshot_alignments(
    repository: Repository, snapshots: DataFrame, directly: bool = False
) -> DataFrame:
    """Return the alignment files for each snapshot, matched to its samples by file name."""
    samples = repository["sample_info"].select("sample_id").distinct()
    files = adaptive_skew_join(
        repository.bam_files(directly), samples, "sample_id", "left_semi"
    )
    return select_roots(files, "sample_id", repository.roots_of(snapshots))


def directory_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the file count and total bytes under every directory in the catalog."""
    return file_catalog.directory_sizes(
        Repository(spark, data_dir, output_dir)["file_catalog"]
    )


def directory_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each directory's content checksum, which changes whenever any file under it changes."""
    return file_catalog.compute_directory_checksums(
        Repository(spark, data_dir, output_dir)["file_catalog"]
    )


def snapshot_directory_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the alignment directory's size and checksum per alignment snapshot, using only that snapshot's files."""
    repository = Repository(spark, data_dir, output_dir)
    snapshots = repository.snapshots_of(SAMPLE_BAM)
    sizes = file_catalog.summarize_groups(
        _get_snapshot_alignments(repository, snapshots, directly=True), "snapshot_id"
    )
    return snapshots.select("snapshot_id").join(sizes, "snapshot_id", "left").fillna(0)


def remove_loaded_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str = NIGHTLY_TAG,
) -> DataFrame:
    """Remove one load's files from the stored catalog, even if tables reference them, and report unknown ids."""
    repository = Repository(spark, data_dir, output_dir)
    unknown_ids = repository.loader().remove(
        repository.load_results().filter(col("load_tag") == load_tag)
    )
    repository.workspace.report("file_ids_not_found").replace(unknown_ids)
    return repository["file_catalog"].select(
        "file_id", "file_path", "size_bytes", "load_tag"
    )


def remove_unused_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str = NIGHTLY_TAG,
    dry_run: bool = False,
) -> DataFrame:
    """Remove one load's files from the stored catalog unless a snapshot or laboratory record references them.

    Returns each of the load's catalogued files as ``removed`` or ``kept``, with its snapshot and record reference
    counts. A snapshot references the files in its stored tables, until it is deleted, and those that a fresh extract
    would include. A record references the files of all its versions. A ``dry_run`` modifies no tables.
    """
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    records = repository["lab_records"]
    loaded_ids = (
        repository.load_results()
        .filter(col("load_tag") == load_tag)
        .select("file_id")
        .distinct()
    )
    files = (
        repository["file_catalog"]
        .join(loaded_ids, "file_id", "left_semi")
        .select("file_id", "file_path", "size_bytes")
    )

    current_refs = _get_snapshot_alignments(
        repository, repository.snapshots_of(SAMPLE_BAM)
    ).select("snapshot_id", "file_id")
    stored_records = (
        table.read()
        for table in map(workspace.table, (LAB_LOADS, LAB_FILES))
        if table.exists()
    )
    ref_counts = file_catalog.count_file_references(
        files,
        snapshot_count=union_all(
            [current_refs, read_stored_values(workspace, FILE_REF_COLUMNS, "file_id")]
        ),
        record_count=union_all([records, *stored_records]).select(
            *LAB_KEY, col("file_ref").alias("file_id")
        ),
    )
    outcome = when(expr("snapshot_count + record_count = 0"), "removed").otherwise(
        "kept"
    )
    file_outcomes = workspace.report("unused_files").replace(
        ref_counts.withColumn("outcome", outcome)
    )
    if not dry_run:
        repository.loader().remove(file_outcomes.filter("outcome = 'removed'"))
    return file_outcomes


def restore_removed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dry_run: bool = False,
    *,
    load_tag: str,
) -> DataFrame:
    """Restore one load's removed files with their original ids, unless files from later loads occupy their paths.

    Returns each file with its outcome. Existing files are never overwritten, and a ``dry_run`` restores nothing.
    """
    repository = Repository(spark, data_dir, output_dir)
    load_results = repository.load_results().filter(col("load_tag") == load_tag)
    return restore_files(repository.loader(), load_results, dry_run).select(
        "file_id", "file_path", "size_bytes", "outcome"
    )


def load_and_link_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str = "bam-intake",
    tag_to_remove: str | None = NIGHTLY_TAG,
) -> DataFrame:
    """Load and link the bucket's new alignment files, optionally remove an earlier load, and list the catalog.

    Returns every file and directory with its size and checksum. Files from this load also include their sample id.
    """
    repository = Repository(spark, data_dir, output_dir)
    links = load_new_alignments(repository, load_tag)
    if tag_to_remove is not None:
        remove_loaded_files(spark, data_dir, repository.workspace.root, tag_to_remove)
    objects = file_catalog.describe_catalog(repository["file_catalog"])
    samples = links.selectExpr(
        "bam_file_path AS object_path", "bam_file_ref AS file_id", "sample_id"
    )
    return objects.join(samples, ["object_path", "file_id"], "left").select(
        *objects.columns, "sample_id"
    )


def find_dangling_file_refs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the laboratory records that refer to a file which is no longer in the catalog, since removal allows that."""
    repository = Repository(spark, data_dir, output_dir)
    records = repository["lab_records"].select(
        "record_kind", "record_id", "load_tag", "file_ref"
    )
    return file_catalog.find_dangling_refs(
        records, "file_ref", repository["file_catalog"]
    )
