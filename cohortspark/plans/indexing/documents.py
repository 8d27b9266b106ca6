"""Build documents with custom builders, from multiple tables, or directly from raw downloads."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    sort_array,
    struct,
    transform,
    unix_millis,
)

from cohortspark.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cohortspark.functions.json_values import (
    as_elements,
    as_fields,
    field,
    parse_array,
    typed_value,
)
from cohortspark.functions.times import parse_utc_timestamp, format_timestamp
from cohortspark.model import STRING, Table, array_of
from cohortspark.operators.documents import (
    Builder,
    RelatedTable,
    assemble_documents,
    build_per_snapshot,
    json_builder,
)
from cohortspark.operators.frames import find_duplicate_keys, filter_unique_key_rows
from cohortspark.operators.index import Index
from cohortspark.operators.mapping import keyword
from cohortspark.plans.ingest.declarations import CLINICAL
from cohortspark.plans.repository import BUILD_TIME, Repository
from cohortspark.session import run_concurrently
from cohortspark.sources.raw_files import InlineFiles, explode_and_repartition
from cohortspark.sources.scratch import materialize

PROVENANCE_FIELDS = (
    "date_created",
    "root_row_id",
    "snapshot_id",
    "snapshot_name",
    "snapshot_data_project",
)
UNKNOWN_PARENT = "0"
CASE_MAPPING = {
    "case_id": keyword(),
    "project_id": keyword(),
    "vital_status": keyword(),
    "treatments": keyword(array_of(STRING)),
    "specimen_types": keyword(array_of(STRING)),
}


def make_provenance_serializer(
    now: datetime,
) -> Callable[[str, str, str, str | None], str]:
    """Return a function that serializes document provenance to JSON, or to an empty string without a data project."""
    field_names = PROVENANCE_FIELDS
    date_created = format_timestamp(now)

    def serialize(
        root_id: str, snapshot_id: str, snapshot_name: str, data_project: str | None
    ) -> str:
        if data_project is None:
            return ""
        return json.dumps(
            dict(
                zip(
                    field_names,
                    (date_created, root_id, snapshot_id, snapshot_name, data_project),
                )
            )
        )

    return serialize


PROVENANCE_BUILDER = json_builder(
    make_provenance_serializer(BUILD_TIME), dict.fromkeys(PROVENANCE_FIELDS, STRING)
)


def index_with_custom_builder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    builder: Builder | None = PROVENANCE_BUILDER,
) -> DataFrame:
    """Run a custom builder for every root of every sample snapshot, and quarantine empty or invalid output.

    If ``builder`` is None, each document contains only its creation time and the system fields.
    """
    repository = Repository(spark, data_dir, output_dir)
    workspace = repository.workspace
    sample_ids = repository["sample_info"].selectExpr("sample_id AS root_value")
    build_results = materialize(
        build_per_snapshot(
            repository.sample_snapshots(),
            repository["snapshot_roots"],
            sample_ids,
            builder,
            BUILD_TIME,
        )
    )
    documents = build_results.filter("outcome = 'built'").select(
        "root_id", "snapshot_ids", "body.*"
    )
    failures = build_results.filter("outcome <> 'built'").drop("snapshot_ids", "body")
    run_concurrently(
        spark,
        lambda: workspace.table("provenance_documents").replace(documents),
        lambda: workspace.quarantine("builder_output").replace(failures),
    )

    fields = ["root_row_id", "snapshot_name", "snapshot_data_project", "date_created"]
    field_exprs = {
        name: (col("body")[name] if name in documents.columns else lit(None)).cast(
            "string"
        )
        for name in fields
    }
    created_millis = unix_millis(
        parse_utc_timestamp(concat(field_exprs["date_created"], lit(" UTC")))
    )
    return build_results.withColumns(
        {**field_exprs, "created_millis": created_millis}
    ).select(
        "snapshot_id", "root_id", "outcome", *fields, "created_millis", "snapshot_ids"
    )


def assemble_sample_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one denormalized document per sample with its parents, relatives and files. Report duplicate IDs."""
    repository = Repository(spark, data_dir, output_dir)
    samples = repository["sample_info"]
    pedigree = repository["pedigree"]
    repository.workspace.report("repeated_sample_ids").replace(
        find_duplicate_keys(samples, "sample_id")
    )

    parent_aggs = {
        name: F.min(nullif(name, lit(UNKNOWN_PARENT)))
        for name in ("paternal_id", "maternal_id")
    }
    file_aggs = {
        "data_files": sort_array(
            collect_list(struct("file_path", "file_id", "size_bytes"))
        ),
        "file_count": count("*"),
        "total_bytes": F.sum("size_bytes"),
    }
    documents = assemble_documents(
        filter_unique_key_rows(
            samples.selectExpr("sample_id AS root_id", "family_id", "population"),
            "root_id",
        ),
        RelatedTable(pedigree, "individual_id", "root_id", parent_aggs),
        RelatedTable(repository.bam_files(), "sample_id", "root_id", file_aggs),
        RelatedTable(
            pedigree,
            "family_id",
            "family_id",
            {"family": collect_sorted_set("individual_id")},
        ),
    )
    return documents.fillna(0).select(
        "root_id",
        "family_id",
        "population",
        *parent_aggs,
        array_remove(coalesce_to_empty_array("family"), col("root_id")).alias(
            "relatives"
        ),
        coalesce_to_empty_array("data_files").alias("data_files"),
        "file_count",
        "total_bytes",
    )


def cancer_case_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join raw clinical and specimen downloads into one document per cancer case, and write them to an index."""
    repository = Repository(spark, data_dir, output_dir)
    string_table = Table(
        "clinical",
        dict.fromkeys(
            ["case_id", "project_id", "vital_status", "treatment_type"], STRING
        ),
    )
    clinical_records = CLINICAL.file_format.parse(
        InlineFiles(repository.table_files("clinical")), string_table
    )
    cases = clinical_records.groupBy("case_id").agg(
        F.min("project_id").alias("project_id"),
        F.min("vital_status").alias("vital_status"),
        collect_sorted_set("treatment_type").alias("treatments"),
    )
    aggs = {
        "specimen_count": count_distinct("sample_id"),
        "specimen_types": collect_sorted_set("sample_type"),
    }
    specimens = _extract_specimens(InlineFiles(repository.table_files("biospecimen")))
    documents = assemble_documents(
        cases.dropna(subset=["case_id"]),
        RelatedTable(specimens, "case_id", "case_id", aggs),
    )
    documents = documents.fillna(0).withColumns(
        {
            "specimen_types": coalesce_to_empty_array("specimen_types"),
            "root_id": col("case_id"),
        }
    )
    indexed = Index.of(repository.workspace, "cases").write(documents, CASE_MAPPING)
    return indexed.select("case_id", "project_id", "vital_status", "treatments", *aggs)


def _extract_specimens(files: InlineFiles) -> DataFrame:
    """Extract each sample's case ID, sample ID and type from the downloads, without validating its other fields."""
    cases = explode_and_repartition(files.bodies(), parse_array(col("_body"))).select(
        as_fields(col("_text")).alias("_case")
    )
    samples = cases.select(
        typed_value(field("_case", "case_id"), STRING).alias("case_id"),
        explode(transform(as_elements(field("_case", "samples")), as_fields)).alias(
            "_sample"
        ),
    )
    sample_cols = (
        typed_value(field("_sample", name), STRING).alias(name)
        for name in ("sample_id", "sample_type")
    )
    return samples.select("case_id", *sample_cols)
