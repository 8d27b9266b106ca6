"""Jobs that load each type of table file from the intake bucket."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from cohortspark.operators import cleaning
from cohortspark.operators.frames import union_all, union_labelled
from cohortspark.operators.loading import (
    get_latest_versions,
    load_table,
    merge_loads,
    summarize_loads,
)
from cohortspark.plans.ingest import declarations
from cohortspark.plans.ingest.declarations import IngestSpec
from cohortspark.plans.repository import Repository
from cohortspark.session import run_concurrently
from cohortspark.sources.delimited import Csv
from cohortspark.sources.raw_files import InlineFiles
from cohortspark.sources.tables import IdempotencyKey
from cohortspark.sources.workspace import Workspace

LAB_KEY = ("record_kind", "record_id")
# History table holding the accepted rows of all laboratory loads.
LAB_LOADS = "lab_record_loads"


def load_from_bucket(
    repository: Repository,
    intake: IngestSpec,
    load_tag: str | None = None,
    strategy: str = "append",
    progress: IdempotencyKey | None = None,
) -> DataFrame:
    """Load a table's files, quarantine and report bad records, and return the loaded rows with their source path."""
    workspace = repository.workspace
    files = InlineFiles(repository.table_files(intake.table.name))
    result = load_table(
        workspace,
        intake.table,
        files,
        intake.file_format,
        strategy,
        load_tag,
        intake.max_bad_records,
        progress,
    )
    return result.rows.withColumnRenamed("_source_path", "source_path").select(
        "source_path", *intake.table.columns
    )


def _load_and_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    intake: IngestSpec,
    load_tag: str | None,
) -> DataFrame:
    repository = Repository(spark, data_dir, output_dir)
    loaded_rows = load_from_bucket(repository, intake, load_tag)
    repository.workspace.export(intake.table.name, loaded_rows.drop("source_path"))
    return loaded_rows


def ingest_sample_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
    strategy: str = "append",
    max_bad_records: int | None = 0,
) -> DataFrame:
    """Load newline-delimited JSON samples. A file that exceeds ``max_bad_records`` is rejected entirely."""
    spec = declarations.SAMPLE_INFO._replace(max_bad_records=max_bad_records)
    return load_from_bucket(
        Repository(spark, data_dir, output_dir), spec, load_tag, strategy
    )


def ingest_pedigree_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
    csv_format: Csv = declarations.PEDIGREE.file_format,
) -> DataFrame:
    """Load quoted, multi-line CSV into the pedigree table by column position, skipping bad records."""
    spec = declarations.PEDIGREE._replace(file_format=csv_format)
    return load_from_bucket(Repository(spark, data_dir, output_dir), spec, load_tag)


def ingest_clinical_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
) -> DataFrame:
    """Load and export clinical TSV files, trimming padding and converting null markers to nulls."""
    return _load_and_export(
        spark, data_dir, output_dir, declarations.CLINICAL, load_tag
    )


def ingest_case_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
) -> DataFrame:
    """Load and export TSV case summaries, normalizing headers such as ``# Genes`` into column names."""
    return _load_and_export(spark, data_dir, output_dir, declarations.CASE, load_tag)


def ingest_file_table_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
) -> DataFrame:
    """Load and export TSV listings of study files."""
    return _load_and_export(
        spark, data_dir, output_dir, declarations.STUDY_FILE, load_tag
    )


def ingest_biospecimen_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
) -> DataFrame:
    """Flatten nested case JSON to one row per specimen, excluding its portions, then load and export the rows."""
    return _load_and_export(
        spark, data_dir, output_dir, declarations.BIOSPECIMEN, load_tag
    )


def ingest_lab_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
) -> DataFrame:
    """Load pretty-printed JSON records into the donor, biosample and library tables."""
    repository = Repository(spark, data_dir, output_dir)
    load_tasks = {
        spec.table.name: partial(load_from_bucket, repository, spec, load_tag)
        for spec in declarations.LAB_TABLES
    }
    table_dfs = dict(zip(load_tasks, run_concurrently(spark, *load_tasks.values())))
    return union_labelled(table_dfs, "target_table").select(
        "source_path", "target_table", *declarations.LAB_COLUMNS
    )


def ingest_undeclared_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "case",
    assume_headers: bool = False,
) -> DataFrame:
    """Load TSV files that have no declared schema, inferring column names and types from their contents.

    Files may have any columns. A file whose first line looks like data is skipped and reported. Set
    ``assume_headers`` if the headers themselves look like data, such as years.
    """
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    raw, headerless = cleaning.read_delimited(
        InlineFiles(repository.table_files(table)), assume_headers=assume_headers
    )
    workspace.report("files_without_header").replace(headerless)
    if not raw.columns:
        return raw
    typed = cleaning.coerce_numbers(
        cleaning.clean_cells(cleaning.normalize_headers(raw))
    )
    return workspace.table(table).replace(typed)


def copy_table_through_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "sample_info",
) -> DataFrame:
    """Copy a table into a new dataset by exporting it to JSON files and reloading them with the same schema.

    The round trip is lossless. A corrupt file raises an error and nothing is copied.
    """
    workspace = Workspace(spark, output_dir)
    return workspace.table(table).replace(
        workspace.export(table, Repository(spark, data_dir, output_dir)[table])
    )


def upsert_sample_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_tag: str | None = None,
    primary_key: Sequence[str] = ("sample_id",),
    max_bad_records: int | None = 0,
) -> DataFrame:
    """Upsert the JSON sample files into the existing sample table by primary key, in arrival order.

    Null keys and duplicate keys within a file count as bad records. A file over ``max_bad_records`` is rejected.
    """
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    base_table, file_format, _ = declarations.SAMPLE_INFO
    table = replace(base_table, primary_key=primary_key)
    (target_table,) = repository.writable(table.name)
    files = InlineFiles(
        repository.table_files(table.name).withColumnRenamed("updated_at", "_arrival")
    )
    arrival_order = ["_arrival", "_source_path"]
    load_table(
        workspace,
        table,
        files,
        file_format,
        "upsert",
        load_tag,
        max_bad_records,
        file_order=arrival_order,
    )
    return (
        target_table.read()
        .withColumnRenamed("_source_path", "source_path")
        .select("source_path", *table.columns)
    )


def load_folders(
    workspace: Workspace,
    sources: Mapping[str, IngestSpec],
    strategy: str = "append",
    load_tag: str | None = None,
) -> DataFrame:
    """Load each file or directory into its table, and return one report row per file, including empty files.

    Each row has the file's valid and bad record counts, and ``loaded_rows``, the number written to the table.
    """

    def load_path(path: str, intake: IngestSpec) -> DataFrame:
        result = load_table(
            workspace,
            intake.table,
            path,
            intake.file_format,
            strategy,
            load_tag,
            intake.max_bad_records,
        )
        loaded = result.rows.groupBy(col("_source_path").alias("source_path")).agg(
            count("*").alias("loaded_rows")
        )
        counts = result.report.join(loaded, "source_path", "left").fillna(
            {"loaded_rows": 0}
        )
        table_name_col = lit(intake.table.name).alias("table_name")
        return counts.select(
            "source_path", table_name_col, "row_count", "bad_row_count", "loaded_rows"
        )

    if len({spec.table.name for spec in sources.values()}) < len(sources):
        raise ValueError("a table can be loaded from only one path at a time")
    return union_all(
        run_concurrently(
            workspace.spark,
            *(partial(load_path, *source) for source in sources.items())
        )
    )


def upsert_lab_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Merge successive laboratory loads and return the latest version of each record.

    Pass a load tag in ``as_of`` to return the table as of that load.
    """
    loads, _ = _merge_lab_loads(Repository(spark, data_dir, output_dir))
    latest = get_latest_versions(loads, LAB_KEY, as_of)
    return latest.select(
        *LAB_KEY,
        "load_tag",
        "modified_at",
        "primary_consent",
        "aliases",
        "file_ref",
        "versions"
    )


def lab_load_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the laboratory loads, and count the inserted, replaced, rejected and still-current rows per load."""
    return summarize_loads(
        *_merge_lab_loads(Repository(spark, data_dir, output_dir)), LAB_KEY
    )


def _merge_lab_loads(repository: Repository) -> tuple[DataFrame, DataFrame]:
    """Write any new rows, then return all accepted rows and all rejected rows."""
    table = repository.workspace.table(LAB_LOADS)
    quarantine = repository.workspace.quarantine("lab_records")
    merge_loads(table, quarantine, repository["lab_records"], LAB_KEY)
    return table.read(), quarantine.read()
