"""Jobs that validate and profile table files before loading."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortspark.functions.cells import HEADER_STRIP_TOKENS, NULL_MARKERS
from cohortspark.operators.cleaning import profile_columns
from cohortspark.operators.loading import build_load_report
from cohortspark.plans.ingest.declarations import SAMPLE_INFO
from cohortspark.plans.repository import Repository
from cohortspark.sources.delimited import DelimitedWithHeader
from cohortspark.sources.raw_files import InlineFiles
from cohortspark.sources.records import UNKNOWN_VALUES

STUDY_TABLES = ("clinical", "case", "file")
STUDY_TSV_FORMAT = DelimitedWithHeader(
    null_markers=NULL_MARKERS, header_noise=HEADER_STRIP_TOKENS, ignore_case=True
)


def table_load_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each sample file's valid and bad records without loading it, both ignoring and rejecting unknown fields."""
    files = InlineFiles(
        Repository(spark, data_dir, output_dir).table_files(SAMPLE_INFO.table.name)
    )
    # Unknown fields are checked last, so a single strict pass gives the counts for both modes.
    records = replace(SAMPLE_INFO.file_format, ignore_unknown=False).parse(
        files, SAMPLE_INFO.table
    )
    strict_report = build_load_report(
        records, files.paths(), forgivable=col("_error") == UNKNOWN_VALUES
    )
    counts_by_mode = strict_report.selectExpr(
        "source_path",
        """stack(2, false, row_count, bad_row_count, true, row_count + forgivable, bad_row_count - forgivable)
           AS (ignore_unknown, row_count, bad_row_count)""",
    )
    return counts_by_mode.withColumn("accepted", col("bad_row_count") == 0)


def infer_column_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer column names and types for each study TSV file."""
    repository = Repository(spark, data_dir, output_dir)
    return profile_columns(
        InlineFiles(repository.table_files(*STUDY_TABLES)), STUDY_TSV_FORMAT
    )
