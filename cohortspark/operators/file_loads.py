"""Bulk file loads: building manifests, running loads and auditing results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_to_binary,
    unix_micros,
    when,
    zeroifnull,
)

from cohortspark.functions.checksums import (
    decode_base64,
    get_checksum,
    deterministic_uuid,
    md5_hex,
)
from cohortspark.functions.paths import strip_prefix, name_stem
from cohortspark.functions.times import timestamp_literal
from cohortspark.model import STRING, Table
from cohortspark.operators.file_catalog import remove_files
from cohortspark.operators.frames import get_latest_rows, union_all
from cohortspark.operators.ordering import number_rows, running_total, top_rows
from cohortspark.operators.skew import (
    adaptive_skew_join,
    salted_join,
    with_group_totals,
)
from cohortspark.sources.json_formats import JsonLines
from cohortspark.sources.raw_files import RawFiles, StoredFiles
from cohortspark.sources.scratch import materialize, materialize_with_count
from cohortspark.sources.tables import DELETED, StoredTable

JOB = ["load_tag", "job_id"]
MICROS_PER_SECOND = 1_000_000
BYTES_PER_MB = 1_000_000

# Maps each request column to its JSON field in a control file.
_CONTROL_FIELDS = {
    "source_path": "sourcePath",
    "target_path": "targetPath",
    "mime_type": "mimeType",
    "description": "description",
}
# Optional file metadata that is copied from a request to the catalog.
_METADATA_COLUMNS = ("description", "mime_type")
# Job ID for lines generated from a listing rather than an explicit request.
_INTAKE_JOB = "intake"

# Spark applies a per-group limit before the shuffle only for a top-k of up to this size.
_LARGEST_TOP_K = 1_000


def list_objects_under_prefix(
    listing: DataFrame, source_prefix: str, target_prefix: str
) -> DataFrame:
    """Filter a listing to objects under a prefix, adding ``target_path`` and the relative path as ``file_name``."""
    matched = listing.filter(
        col("source_path").startswith(source_prefix)
        & (col("source_path") != source_prefix)
    )
    rel_path = strip_prefix("source_path", source_prefix)
    return matched.withColumns(
        {"file_name": rel_path, "target_path": concat(lit(target_prefix), rel_path)}
    )


def build_sample_manifest(
    listing: DataFrame, description_suffix: str, mime_type: str, batch_size: int = 25
) -> DataFrame:
    """Build a load manifest for files named by sample ID, numbering and batching lines in source path order."""
    sample_id = name_stem(col("file_name"))
    return number_rows(
        listing.select("source_path", "target_path", "file_name"), [], ["source_path"]
    ).select(
        "source_path",
        "target_path",
        sample_id.alias("sample_id"),
        concat(sample_id, lit(description_suffix)).alias("description"),
        lit(mime_type).alias("mime_type"),
        col("row_no").alias("line_no"),
        expr(f"(row_no - 1) DIV {batch_size:d} + 1").alias("batch_no"),
    )


def slice_manifest(manifest: DataFrame, first: int, last: int) -> DataFrame:
    """Take the leading ``first`` lines of a manifest and return the trailing ``last`` of those."""
    head = manifest.filter(col("line_no") <= first)
    return head.filter(col("line_no") > head.agg(F.max("line_no") - last).scalar())


def read_control_files(files: RawFiles, load_tag: str | DataFrame) -> DataFrame:
    """Parse control files into pending lines, numbered by path and position, each with its per-file ``line_no``.

    Each control file is one job, with requests in JSON Lines format. If ``load_tag`` is a string, all jobs use
    it and are named after their file. Otherwise it maps each ``control_file`` to a ``load_tag`` and ``job_id``.
    Malformed lines have null paths.
    """
    parsed = JsonLines(field_names=_CONTROL_FIELDS, lenient=True).parse(
        files, Table("control", dict.fromkeys(_CONTROL_FIELDS, STRING))
    )
    # Materialize first: row numbering samples its input, which would read and parse every file a second time.
    parsed = materialize(parsed.drop("_error", "_text"))
    lines = materialize(number_rows(parsed, [], ["_source_path", "_position"]))
    lines = with_group_totals(
        lines, ["_source_path"], "row_no", _first=(F.min, "row_no")
    ).selectExpr(
        "_source_path AS control_file",
        "row_no AS line_id",
        "row_no - _first + 1 AS line_no",
        *_CONTROL_FIELDS,
    )
    if isinstance(load_tag, str):
        return lines.withColumnRenamed("control_file", "job_id").withColumn(
            "load_tag", lit(load_tag)
        )
    return adaptive_skew_join(lines, load_tag, "control_file").drop("control_file")


def resolve_load_outcomes(
    pending: DataFrame,
    listing: DataFrame,
    catalog: DataFrame,
    max_failed: int | None = 0,
    job: Sequence[str] = ("job_id",),
) -> DataFrame:
    """Determine the outcome of each pending line, as if each ``job`` processed its lines in ``line_id`` order.

    A line fails if a path is missing, its source is not in the listing, or its target does not start with
    ``/``, is already in the catalog or appears on an earlier pending line. A job stops at the failure that
    exceeds ``max_failed``, leaving its later lines ``not_tried``; None disables the limit.

    File IDs are derived deterministically from the line, so reruns are idempotent: a line whose own file
    is already in the catalog succeeds again, with ``_is_new`` set to false.
    """
    defaults = {
        "line_no": "line_id",
        **dict.fromkeys(_METADATA_COLUMNS, "string(NULL)"),
    }
    optional_cols = (
        name if name in pending.columns else f"{value} AS {name}"
        for name, value in defaults.items()
    )
    lines = pending.selectExpr(
        "line_id", *JOB, "source_path", "target_path", *optional_cols
    )
    file_id = deterministic_uuid(
        "job_id", col("line_no").alias("line_id"), "target_path"
    )
    existing_file = struct(
        "file_id",
        "load_tag",
        "size_bytes",
        get_checksum("checksums", "md5").alias("md5"),
    )
    first_per_target = lines.groupBy("target_path").agg(
        F.min("line_id").alias("line_id")
    )
    validated = (
        lines.join(
            listing.select("source_path", "size_bytes", "md5_base64"),
            "source_path",
            "left",
        )
        .join(
            catalog.select(
                col("file_path").alias("target_path"), existing_file.alias("_file")
            ),
            "target_path",
            "left",
        )
        .join(
            first_per_target.selectExpr("line_id", "true AS _is_first"),
            "line_id",
            "left",
        )
    )
    is_loaded = col("_file.file_id").eqNullSafe(file_id) & col(
        "_file.load_tag"
    ).eqNullSafe(col("load_tag"))
    error = (
        when(isnull("source_path") | isnull("target_path"), "bad_line")
        .when(is_loaded, None)
        .when(~col("target_path").startswith("/"), "bad_target")
        .when(isnotnull("_file") | isnull("_is_first"), "target_exists")
        .when(isnull("size_bytes"), "missing_source")
    )
    validated = validated.withColumn("_error", error)
    if max_failed is None:
        validated = validated.withColumn("_stop", lit(None))
    else:
        validated = materialize(validated)
        validated = salted_join(
            validated,
            _find_nth_failure(validated, max_failed + 1, job),
            job,
            "line_id",
            "left",
        )

    state = (
        when((col("line_id") > col("_stop")) & ~is_loaded, "not_tried")
        .when(isnull("_error"), "succeeded")
        .otherwise("failed")
    )
    source_file = struct(
        file_id.alias("file_id"),
        "load_tag",
        "size_bytes",
        md5_hex("md5_base64").alias("md5"),
    )
    succeeded = col("load_state") == "succeeded"
    loaded_file = when(succeeded, coalesce("_file", source_file))
    outcomes = validated.withColumn("load_state", state).withColumn(
        "_loaded", loaded_file
    )
    return outcomes.select(
        *lines.columns,
        "load_state",
        when(col("load_state") == "failed", col("_error")).alias("error_code"),
        *(f"_loaded.{name}" for name in ("size_bytes", "md5", "file_id")),
        (succeeded & isnull("_file")).alias("_is_new"),
    )


def _find_nth_failure(validated: DataFrame, n: int, job: Sequence[str]) -> DataFrame:
    failures = validated.filter("_error IS NOT NULL").select(*job, "line_id")
    if n <= _LARGEST_TOP_K:
        numbered = top_rows(failures, ["line_id"], n, job)
    else:
        numbered = number_rows(failures, job, ["line_id"])
    return numbered.filter(col("row_no") == n).selectExpr(*job, "line_id AS _stop")


@dataclass(frozen=True)
class BulkLoader:
    """Adds and removes files in a persisted catalog, tracking each line's latest result and the removed files."""

    catalog: StoredTable
    results: StoredTable
    removed: StoredTable | None = None

    def removed_files(self) -> DataFrame:
        """Return the catalog rows deleted by :meth:`remove`."""
        return (
            self.removed.read()
            if self.removed and self.removed.exists()
            else self.catalog.read().limit(0)
        )

    def remove(self, ids: DataFrame) -> DataFrame:
        """Delete the files in ``ids`` from the current catalog, and return the IDs that it never contained.

        Only changed rows are written. A tombstone is recorded first, so rerunning a load cannot restore the file.
        """
        catalog = self.catalog.read()
        matched, count = materialize_with_count(
            catalog.join(ids.select("file_id").distinct(), "file_id", "left_semi")
        )
        if count and self.removed:
            self.removed.upsert(matched, ["file_id"])
        if count:
            self.catalog.upsert(
                matched.select("file_id", lit(True).alias(DELETED)), ["file_id"]
            )
        return remove_files(catalog.unionByName(self.removed_files()), ids)[1]

    def run(
        self,
        pending: DataFrame,
        listing: DataFrame,
        max_failed: int | None = 0,
        job: Sequence[str] = ("job_id",),
        now: datetime | None = None,
    ) -> DataFrame:
        """Resolve all pending lines, register the successfully loaded files, and return the results.

        Results are written first, then new files are appended to the catalog in one write. A rerun, even after an
        interruption, evaluates every line against the current catalog, so no file is registered twice.
        """
        outcomes = resolve_load_outcomes(
            pending, listing, self.catalog.read(), max_failed, job
        )
        results = self.results.upsert(outcomes, [*JOB, "line_no"])

        md5 = when(
            isnotnull("md5"),
            struct(lit("md5").alias("checksum_type"), col("md5").alias("checksum")),
        )
        new_files = results.filter("_is_new").select(
            "file_id",
            col("target_path").alias("file_path"),
            "size_bytes",
            array_compact(array(md5)).alias("checksums"),
            timestamp_literal(now or datetime.now(UTC)).alias("created_at"),
            *_METADATA_COLUMNS,
            "load_tag",
        )
        self.catalog.append(
            new_files.join(self.removed_files(), "file_id", "left_anti")
        )
        return results.drop("_is_new")

    def load_new(self, listing: DataFrame, load_tag: str) -> DataFrame:
        """Load objects whose ``target_path`` was never in the catalog; return all the tag's successful intake lines.

        Line numbering continues from the number of files already loaded under the tag, so rerunning after an
        interruption assigns the same line numbers and IDs.
        """
        known_files = self.catalog.read().unionByName(self.removed_files())
        line_offset = (
            known_files.filter(col("load_tag") == load_tag)
            .agg(count_distinct("file_id"))
            .first()[0]
        )
        new_objects = listing.join(
            known_files.selectExpr("file_path AS target_path"),
            "target_path",
            "left_anti",
        )
        id_cols = {
            "line_id": col("row_no") + line_offset,
            "load_tag": lit(load_tag),
            "job_id": lit(_INTAKE_JOB),
        }
        self.run(
            materialize(
                number_rows(new_objects, [], ["source_path"]).withColumns(id_cols)
            ),
            listing,
            max_failed=None,
        )
        tag_results = self.results.read(
            (col("load_tag") == load_tag) & (col("job_id") == _INTAKE_JOB)
        )
        return tag_results.filter("load_state = 'succeeded'").drop("_is_new")

    def run_control_files(
        self,
        source: str | RawFiles,
        listing: DataFrame,
        load_tag: str | DataFrame,
        max_failed: int | None = 0,
    ) -> DataFrame:
        """Run the control files in ``source``, parsed by :func:`read_control_files`, and summarize each job.

        Each summary has line counts by state, the bytes loaded, and the first failure's line number and error code.
        """
        files = (
            source
            if isinstance(source, RawFiles)
            else StoredFiles(listing.sparkSession, source)
        )
        results = self.run(
            read_control_files(files, load_tag), listing, max_failed, JOB
        )
        failed_line = when(col("load_state") == "failed", col("line_no"))
        return results.groupBy(*JOB).agg(
            *_counts_by_state(),
            zeroifnull(F.sum("size_bytes")).alias("loaded_bytes"),
            F.min(failed_line).alias("failed_line_no"),
            min_by("error_code", failed_line).alias("error_code"),
        )


def merge_load_results(lines: DataFrame, results: DataFrame) -> DataFrame:
    """Return the load lines with the ``results`` of a :class:`BulkLoader` upserted into them."""
    join_keys = [*JOB, "line_id"]
    outcomes = results.withColumnRenamed("error_code", "error_text")
    outcomes = outcomes.join(
        lines.select(*join_keys, "submitted_at"), join_keys, "left"
    )
    return union_all([lines.join(results, join_keys, "left_anti"), outcomes]).select(
        *lines.columns
    )


def find_lines_to_retry(results: DataFrame) -> DataFrame:
    """Return the latest failed line for each load tag and target path with no successful or running attempt."""
    attempts = results.filter(col("load_state").isin("failed", "succeeded", "running"))
    flagged = attempts.withColumn("_is_settled", col("load_state") != "failed")
    latest = get_latest_rows(
        flagged, ["load_tag", "target_path"], ["_is_settled", "line_id"]
    )
    return latest.filter("NOT _is_settled").select(*results.columns)


def summarize_jobs(results: DataFrame, max_failed: int | None = 0) -> DataFrame:
    """Return each job's file counts by state, whether it stayed within ``max_failed``, and its load tag's totals."""
    jobs = results.groupBy(*JOB).agg(*_counts_by_state())
    jobs = jobs.withColumn(
        "within_budget",
        lit(True) if max_failed is None else col("failed_files") <= max_failed,
    )
    return with_group_totals(
        jobs,
        ["load_tag"],
        "job_id",
        tag_total_files=(F.sum, "total_files"),
        tag_failed_files=(F.sum, "failed_files"),
    )


def _counts_by_state() -> list[Column]:
    states = ("succeeded", "failed", "not_tried")
    by_state = (
        count_if(col("load_state") == state).alias(f"{state}_files") for state in states
    )
    return [F.count("*").alias("total_files"), *by_state]


def find_superseded_jobs(results: DataFrame) -> DataFrame:
    """Return the first job of each load tag that has been run more than once."""
    per_tag = results.groupBy("load_tag").agg(
        min_by("job_id", "line_id").alias("_first"),
        (F.min("job_id") != F.max("job_id")).alias("_was_rerun"),
    )
    return per_tag.filter("_was_rerun").selectExpr("load_tag", "_first AS job_id")


def purge_results(
    results: DataFrame, load_tags: Sequence[str] = (), jobs: DataFrame | None = None
) -> DataFrame:
    """Filter out results for the given ``load_tags`` and for ``jobs``, keyed by ``load_tag`` and ``job_id``."""
    remaining = results.filter(~col("load_tag").isin(list(load_tags)))
    if jobs is not None:
        remaining = salted_join(remaining, jobs, JOB, "line_id", "left_anti")
    return remaining.select(*results.columns)


def verify_copies(
    results: DataFrame, catalog: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compare each loaded file to its source; return a ``verdict`` and how many other files share its content."""
    copies = catalog.select(
        "file_id",
        col("size_bytes").alias("_size"),
        get_checksum("checksums", "md5").alias("_md5"),
    )
    copies = with_group_totals(
        copies, ["_size", "_md5"], "file_id", _alike=(F.sum, lit(1))
    )
    lines = results.filter("load_state = 'succeeded'").select(
        "line_id", "file_id", "source_path"
    )
    with_source = lines.join(
        listing.select("source_path", "size_bytes", "md5_base64"), "source_path", "left"
    )
    checksums_match = try_to_binary("_md5", lit("hex")) == decode_base64("md5_base64")
    verdict = (
        when(isnull("_size"), "copy_missing")
        .when(isnull("size_bytes"), "source_missing")
        .when(col("_size") != col("size_bytes"), "size_differs")
        .when(isnull("_md5") | isnull("md5_base64"), "unverified")
        .when(checksums_match, "ok")
        .otherwise("checksum_differs")
    )
    return with_source.join(copies, "file_id", "left").select(
        "line_id",
        "file_id",
        verdict.alias("verdict"),
        (col("_alike") - 1).alias("same_content_files"),
    )


def get_load_durations(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return successful lines with a positive duration and a cataloged file, adding ``size_bytes`` and ``seconds``."""
    completed = results.filter(
        "load_state = 'succeeded' AND completed_at > submitted_at"
    )
    seconds = (
        unix_micros("completed_at") - unix_micros("submitted_at")
    ) / MICROS_PER_SECOND
    return completed.join(
        catalog.select("file_id", "size_bytes"), "file_id"
    ).withColumn("seconds", seconds)


def compute_throughput(loads: DataFrame) -> DataFrame:
    """Compute duration, throughput and peak concurrency per load tag from :func:`get_load_durations` output.

    Peak concurrency is the maximum running total of starts minus ends. Back-to-back lines do not count as overlapping.
    """
    loads = materialize(
        loads.select(
            "load_tag", "size_bytes", "seconds", "submitted_at", "completed_at"
        )
    )
    events = loads.selectExpr(
        "load_tag", "stack(2, submitted_at, 1, completed_at, -1) AS (_moment, _change)"
    )
    net_changes = events.groupBy("load_tag", "_moment").agg(
        F.sum("_change").alias("_change")
    )
    peak_concurrency = (
        running_total(net_changes, ["load_tag"], ["_moment"], "_change")
        .groupBy("load_tag")
        .agg(F.max("running_total").alias("peak_parallel"))
    )
    metrics = loads.groupBy("load_tag").agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
        (F.sum("size_bytes") / BYTES_PER_MB / F.sum("seconds")).alias("mb_per_second"),
    )
    return metrics.join(peak_concurrency, "load_tag")
