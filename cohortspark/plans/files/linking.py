"""Jobs that link table rows to the catalogued files they describe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    isnotnull,
    left,
    length,
    lit,
    split,
)

from cohortspark.functions.paths import derive_key, name_stem
from cohortspark.operators.cleaning import conform_to_schema
from cohortspark.operators.file_catalog import (
    list_files_under,
    patch_file_refs,
    resolve_paths,
)
from cohortspark.operators.file_loads import list_objects_under_prefix
from cohortspark.plans.ingest.declarations import BAM_FILE
from cohortspark.plans.repository import BAM_DIRECTORY, BAM_SOURCE, Repository
from cohortspark.session import run_concurrently
from cohortspark.sources.scratch import materialize

# Catalog metadata for alignment files: the MIME type, and the suffix appended to the sample id in the description.
OCTET_STREAM = "application/octet-stream"
BAM_DESCRIPTION_SUFFIX = " BAM file"

# The laboratory abbreviates aggregated alignment file names. This regex and replacement map them to record ids.
LAB_FILE_NAME_PATTERN = r"aggregated_aln_0(.*)\.bam"
LAB_RECORD_ID_REPLACEMENT = "aggregated_alignment_file_alignment_post_processing_$1"
# Table of laboratory file records with their file ids populated.
LAB_FILES = "lab_files"


def with_lab_file_refs(file_records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Set each laboratory file record's ``file_ref`` to the file in ``/`` whose name maps to its record id."""
    record_id = derive_key(
        col("file_name"), LAB_FILE_NAME_PATTERN, LAB_RECORD_ID_REPLACEMENT
    )
    return patch_file_refs(
        file_records,
        "record_id",
        "file_ref",
        list_files_under(catalog, "/", directly=True),
        record_id,
    )


def load_new_alignments(repository: Repository, load_tag: str) -> DataFrame:
    """Catalog the bucket's new alignment files, link each to its sample, and return all links for the load tag.

    The sample id precedes the dot in the file name, so names without a dot are skipped. Links are upserted,
    which preserves those of other files.
    """
    source_files = list_objects_under_prefix(
        repository["source_objects"].drop("body"), BAM_SOURCE, BAM_DIRECTORY
    )
    file_name = col("file_name")
    metadata_columns = {
        "description": concat(name_stem(file_name), lit(BAM_DESCRIPTION_SUFFIX)),
        "mime_type": lit(OCTET_STREAM),
    }
    loaded_files = repository.loader().load_new(
        source_files.filter(file_name.contains(".")).withColumns(metadata_columns),
        load_tag,
    )

    resolved_files = resolve_paths(
        loaded_files.select("target_path").distinct(),
        "target_path",
        repository["file_catalog"],
    )
    links = resolved_files.dropna(subset=["file_id"]).select(
        left("description", length("description") - len(BAM_DESCRIPTION_SUFFIX)).alias(
            "sample_id"
        ),
        col("target_path").alias("bam_file_path"),
        col("file_id").alias("bam_file_ref"),
    )
    return repository.workspace.table(BAM_FILE.name).upsert(links, ["bam_file_path"])


def link_bam_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each listed alignment file in the catalog, and load the table that links samples to file ids."""
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    source_files = list_objects_under_prefix(
        repository["source_objects"], BAM_SOURCE, BAM_DIRECTORY
    )
    links = resolve_paths(
        source_files, "target_path", repository["file_catalog"]
    ).select(
        "source_path",
        col("target_path").alias("bam_file_path"),
        isnotnull("file_id").alias("is_found"),
        col("file_id").alias("bam_file_ref"),
        array_join(split("description", BAM_DESCRIPTION_SUFFIX, 2), "").alias(
            "sample_id"
        ),
    )
    links = materialize(links)
    matched = conform_to_schema(links.filter("is_found"), BAM_FILE)
    unmatched = links.filter("NOT is_found").select("source_path", "bam_file_path")
    run_concurrently(
        spark,
        lambda: workspace.table(BAM_FILE.name).replace(
            workspace.export(BAM_FILE.name, matched)
        ),
        lambda: workspace.report("paths_not_in_catalog").replace(unmatched),
    )
    return links


def patch_lab_file_refs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Populate the file ids of laboratory file records, then export the records and load them as a table."""
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    exported = workspace.export(
        LAB_FILES,
        with_lab_file_refs(repository.lab_records("file"), repository["file_catalog"]),
    )
    loaded = workspace.table(LAB_FILES).replace(exported)
    return loaded.select(
        "record_id", "load_tag", "file_format", "size_bytes", "file_ref", "patched"
    )
