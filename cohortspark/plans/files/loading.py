"""Jobs that load data files from the intake bucket into the catalog and audit those loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit

from cohortspark.functions.paths import (
    strip_prefix,
    encode_object_name,
    decode_object_name,
    parent_dir,
)
from cohortspark.operators import file_loads
from cohortspark.plans.files.linking import BAM_DESCRIPTION_SUFFIX, OCTET_STREAM
from cohortspark.plans.repository import (
    BAM_DIRECTORY,
    BAM_SOURCE,
    INTAKE_BUCKET,
    LOAD_RESULTS,
    Repository,
)
from cohortspark.session import run_concurrently
from cohortspark.sources.listing import (
    matches_file_name,
    list_files,
    with_digests,
    write_files,
)
from cohortspark.sources.workspace import Workspace

NIGHTLY_TAG = "nightly-sync"


def list_source_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str = "tables",
    names: Sequence[str] = ("*.json", "*.tsv"),
) -> DataFrame:
    """Mirror a bucket folder's text files to a directory, then list those matching ``names`` with size and SHA-256."""
    mirror_dir = Workspace(spark, output_dir).new_folder("intake")
    prefix = f"{folder.strip('/')}/".lstrip("/")
    mirror_objects(
        Repository(spark, data_dir, output_dir)["source_objects"],
        INTAKE_BUCKET + prefix,
        mirror_dir,
    )
    object_name = concat(lit(prefix), decode_object_name("relative_path"))
    files = with_digests(
        list_files(spark, mirror_dir).filter(matches_file_name(object_name, names)),
        mirror_dir,
    )
    files = files.withColumn("relative_path", object_name)
    return files.select(
        "relative_path",
        parent_dir("relative_path").alias("folder"),
        "content_bytes",
        "sha256",
    )


def mirror_objects(objects: DataFrame, prefix: str, target_dir: str) -> None:
    """Write the bodies of objects under ``prefix`` to a new ``target_dir``, naming files with :func:`encode_object_name`."""
    matching_objects = objects.filter(
        isnotnull("body") & col("source_path").startswith(prefix)
    )
    write_files(
        matching_objects.withColumn(
            "relative_path", encode_object_name(strip_prefix("source_path", prefix))
        ),
        target_dir,
    )


def bam_load_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_size: int = 25,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Export a batched load manifest of the source alignment files, and report file names without a dot.

    If ``first`` is set, take that many lines from the start and return the final ``last`` (default: one batch).
    """
    workspace = Workspace(spark, output_dir)
    repository = Repository(spark, data_dir, output_dir)
    source_files = file_loads.list_objects_under_prefix(
        repository["source_objects"], BAM_SOURCE, BAM_DIRECTORY
    )
    has_dot = col("file_name").contains(".")

    def export_manifest() -> DataFrame:
        lines = file_loads.build_sample_manifest(
            source_files.filter(has_dot),
            BAM_DESCRIPTION_SUFFIX,
            OCTET_STREAM,
            batch_size,
        )
        return workspace.export("bam_load_manifest", lines)

    invalid_files = source_files.filter(~has_dot).select("source_path", "file_name")
    manifest, _ = run_concurrently(
        spark,
        export_manifest,
        lambda: workspace.report("names_without_dot").replace(invalid_files),
    )
    if first is None:
        return manifest
    return file_loads.slice_manifest(
        manifest, first, batch_size if last is None else last
    )


def bulk_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_failed: int = 0,
) -> DataFrame:
    """Run pending load requests: register each valid file, and stop a job once its failure budget is exhausted."""
    repository = Repository(spark, data_dir, output_dir)
    pending_requests = repository["file_loads"].filter("load_state = 'not_tried'")
    return _run_loads(repository, pending_requests, "file_load_jobs", max_failed)


def retry_failed_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry every file that failed and has not succeeded under its load tag, with no limit on failures."""
    repository = Repository(spark, data_dir, output_dir)
    failed_requests = file_loads.find_lines_to_retry(
        repository.load_results("load_state = 'failed'")
    )
    return _run_loads(repository, failed_requests, "file_load_retries", max_failed=None)


def _run_loads(
    repository: Repository,
    requests: DataFrame,
    report_name: str,
    max_failed: int | None,
) -> DataFrame:
    results = repository.loader().run(
        requests, repository["source_objects"], max_failed
    )
    repository.workspace.report(report_name).replace(
        file_loads.summarize_jobs(results, max_failed)
    )
    return results.drop("source_path", "description", "mime_type", "line_no")


def file_load_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_failed: int = 0,
) -> DataFrame:
    """Count each bulk load job's files by state and check the job against the failure budget."""
    return file_loads.summarize_jobs(
        Repository(spark, data_dir, output_dir).load_results(), max_failed
    )


def purge_load_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tags: Sequence[str] = (NIGHTLY_TAG,),
) -> DataFrame:
    """Purge the load results for ``load_tags`` and for the first job of every rerun tag. Files are not removed."""
    repository = Repository(spark, data_dir, output_dir)
    # Find superseded jobs in the original input table, so that rerunning the purge does not remove subsequent jobs.
    purge_criteria = load_tags, file_loads.find_superseded_jobs(
        repository.given("file_loads")
    )
    if (results_table := repository.workspace.table(LOAD_RESULTS)).exists():
        results_table.replace(
            file_loads.purge_results(results_table.read(), *purge_criteria)
        )
    remaining = file_loads.purge_results(repository["file_loads"], *purge_criteria)
    repository.workspace.table("file_loads").replace(remaining)
    return repository.load_results().select(
        "line_id", "load_tag", "job_id", "target_path", "load_state", "file_id"
    )


def verify_file_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Verify each loaded file's size and checksum against its source, and count other files with identical content."""
    repository = Repository(spark, data_dir, output_dir)
    return file_loads.verify_copies(
        repository.load_results(),
        repository["file_catalog"],
        repository["source_objects"],
    )


def file_load_throughput(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the duration, throughput and peak concurrency of file loads per load tag."""
    repository = Repository(spark, data_dir, output_dir)
    return file_loads.compute_throughput(
        file_loads.get_load_durations(
            repository["file_loads"], repository["file_catalog"]
        )
    )
