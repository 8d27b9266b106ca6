"""End-to-end dataset ingestion, from an empty directory to tables with resolved file references."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, when

from cohortspark.functions.paths import name_stem
from cohortspark.operators.file_loads import list_objects_under_prefix
from cohortspark.operators.frames import union_all, union_labelled
from cohortspark.operators.ordering import number_rows
from cohortspark.plans.files.linking import (
    BAM_DESCRIPTION_SUFFIX,
    LAB_FILES,
    OCTET_STREAM,
    with_lab_file_refs,
)
from cohortspark.plans.ingest.declarations import ALL_TABLES, BAM_FILE
from cohortspark.plans.ingest.tables import load_from_bucket
from cohortspark.plans.repository import (
    BAM_DIRECTORY,
    BAM_SOURCE,
    INTAKE_BUCKET,
    Repository,
    bam_file_table,
)
from cohortspark.session import run_concurrently
from cohortspark.sources.tables import IdempotencyKey
from cohortspark.sources.workspace import Workspace

# Maps each intake bucket prefix to the catalog directory for its data files.
FILE_DIRECTORIES = {
    BAM_SOURCE: BAM_DIRECTORY,
    INTAKE_BUCKET + "lab/": "/",
    INTAKE_BUCKET + "cases/": "/cases/",
}


def _declare_schema(
    repository: Repository, workspace: Workspace, load_tag: str
) -> DataFrame:
    tables = [*(spec.table for spec in ALL_TABLES), BAM_FILE]
    for table in tables:
        workspace.table(table.name).declare(table.schema)
    names = workspace.spark.range(1).select(
        explode(lit([table.name for table in tables])).alias("table_name")
    )
    return names.selectExpr("table_name", "0L AS row_count", "0L AS bad_row_count")


def _load_tables(
    repository: Repository, workspace: Workspace, load_tag: str
) -> DataFrame:
    load = partial(
        load_from_bucket,
        repository,
        load_tag=load_tag,
        progress=IdempotencyKey(load_tag),
    )
    run_concurrently(workspace.spark, *(partial(load, spec) for spec in ALL_TABLES))
    reports = union_labelled(
        {
            spec.table.name: workspace.report(spec.table.name).read()
            for spec in ALL_TABLES
        },
        "table_name",
    )
    # Count the valid records of a rejected file as bad rows, since they were not loaded either.
    return reports.filter(col("load_tag") == load_tag).selectExpr(
        "table_name",
        "if(accepted, row_count, 0) AS row_count",
        "bad_row_count + if(accepted, 0, row_count) AS bad_row_count",
    )


def _load_files(
    repository: Repository,
    workspace: Workspace,
    load_tag: str,
    directories: Mapping[str, str] = FILE_DIRECTORIES,
) -> DataFrame:
    loader = repository.loader()
    catalog = loader.catalog.read().filter(col("load_tag") != load_tag)
    is_table_file = col("target_table").isin([spec.table.name for spec in ALL_TABLES])
    listing = repository["source_objects"].filter(~is_table_file.eqNullSafe(True))

    matched = [list_objects_under_prefix(listing.limit(0), "", "")]
    unmatched = listing
    for prefix in sorted(directories, key=len, reverse=True):
        matched.append(
            list_objects_under_prefix(unmatched, prefix, directories[prefix])
        )
        unmatched = unmatched.filter(
            ~col("source_path").startswith(prefix) | (col("source_path") == prefix)
        )
    unmatched = workspace.report("unplaced_objects").replace(unmatched.drop("body"))

    new_files = union_all(matched).join(
        catalog.selectExpr("file_path AS target_path"), "target_path", "left_anti"
    )
    name = col("file_name")
    is_alignment = col("target_path").startswith(BAM_DIRECTORY)
    requests = number_rows(
        new_files.select("source_path", "target_path", "file_name"), [], ["source_path"]
    ).withColumns(
        {
            "line_id": col("row_no"),
            "load_tag": lit(load_tag),
            "job_id": lit(load_tag),
            "description": when(
                is_alignment, concat(name_stem(name), lit(BAM_DESCRIPTION_SUFFIX))
            ).otherwise(name),
            "mime_type": lit(OCTET_STREAM),
        }
    )
    results = loader.run(requests, listing, max_failed=None)
    load_counts = _get_row_counts("file_catalog", results, "load_state = 'succeeded'")
    return union_all(
        [load_counts, _get_row_counts("unplaced_objects", unmatched, "false")]
    )


def _link_files(
    repository: Repository, workspace: Workspace, load_tag: str
) -> DataFrame:
    catalog = repository["file_catalog"]
    alignments, lab_files = run_concurrently(
        workspace.spark,
        lambda: workspace.table(BAM_FILE.name).replace(bam_file_table(catalog)),
        lambda: workspace.table(LAB_FILES).replace(
            with_lab_file_refs(repository.lab_records("file"), catalog)
        ),
    )
    return union_all(
        [
            _get_row_counts(BAM_FILE.name, alignments, "true"),
            _get_row_counts("lab_files", lab_files, "patched"),
        ]
    )


def _get_row_counts(
    table_name: str, df: DataFrame, success_condition: str
) -> DataFrame:
    success_flag = expr(success_condition).cast("bigint")
    return df.select(
        lit(table_name).alias("table_name"),
        success_flag.alias("row_count"),
        (1 - success_flag).alias("bad_row_count"),
    )


STEPS = {
    "declare_schema": _declare_schema,
    "load_tables": _load_tables,
    "load_files": _load_files,
    "link_files": _link_files,
}


def ingest_whole_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str = "initial-ingest",
    steps: Sequence[str] = tuple(STEPS),
    file_directories: Mapping[str, str] = FILE_DIRECTORIES,
) -> DataFrame:
    """Declare a dataset's tables, load them, load its data files, and link the tables to those files.

    A rerun with the same ``output_dir`` and ``load_tag`` skips completed steps and resumes the
    interrupted one. Returns success and failure counts of rows or files for each completed step and
    table. Failures include bad records, failed file loads, and records with no matching file.

    Any object that does not target a declared table is a data file. ``file_directories`` maps bucket prefixes
    to catalog directories. Objects that match no prefix are counted and reported as ``unplaced_objects``.
    """
    if unknown := set(steps) - set(STEPS):
        raise ValueError(
            f"unknown steps {sorted(unknown)}; the steps are {list(STEPS)}"
        )
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    step_log = workspace.report("ingest_steps")
    configured_steps = STEPS | {
        "load_files": partial(_load_files, directories=file_directories)
    }
    for step_no, (name, step) in enumerate(configured_steps.items(), 1):
        if name not in steps or step_log.has_taken(IdempotencyKey(load_tag, step_no)):
            continue
        if step_no > 1 and not step_log.has_taken(
            IdempotencyKey(load_tag, step_no - 1)
        ):
            raise ValueError(f"the steps before {name} have not finished")
        totals = (
            step(repository, workspace, load_tag)
            .groupBy("table_name")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("bad_row_count").alias("bad_row_count"),
            )
        )
        labels = [
            lit(load_tag).alias("load_tag"),
            lit(step_no).alias("step_no"),
            lit(name).alias("step_name"),
        ]
        step_log.append(totals.select(*labels, "*"), IdempotencyKey(load_tag, step_no))
    return step_log.read().filter(col("load_tag") == load_tag)
