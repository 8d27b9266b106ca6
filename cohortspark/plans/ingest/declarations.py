"""Ingest specs for the tables loaded from the intake bucket: schema, file format and bad-record limit."""

from typing import NamedTuple

from cohortspark.functions.cells import HEADER_STRIP_TOKENS, NULL_MARKERS
from cohortspark.model import (
    BOOLEAN,
    FILE_REF,
    FLOAT,
    INTEGER,
    STRING,
    TIMESTAMP,
    Table,
    array_of,
)
from cohortspark.sources.delimited import Csv, DelimitedWithHeader
from cohortspark.sources.json_formats import JsonArray, JsonLines, JsonSequence
from cohortspark.sources.records import FileFormat


class IngestSpec(NamedTuple):
    table: Table
    file_format: FileFormat
    max_bad_records: int | None = None


_STRING_ARRAY = array_of(STRING)

SAMPLE_INFO = IngestSpec(
    Table(
        "sample_info",
        {
            "sample_id": STRING,
            "family_id": STRING,
            "population": STRING,
            "population_description": STRING,
            "gender": STRING,
            "phase1_lc_centers": STRING,
            "total_lc_sequence": FLOAT,
            "ebv_coverage": FLOAT,
            "lc_passed_qc": BOOLEAN,
        },
        primary_key=["sample_id"],
    ),
    JsonLines(
        ignore_case=True, quoted_numbers=True, field_names={"sample_id": "Sample"}
    ),
    max_bad_records=0,
)

PEDIGREE = IngestSpec(
    Table(
        "pedigree",
        {
            "family_id": STRING,
            "individual_id": STRING,
            "paternal_id": STRING,
            "maternal_id": STRING,
            "gender": INTEGER,
            "phenotype": INTEGER,
            "population": STRING,
            "relationship": STRING,
            "siblings": STRING,
            "second_order": STRING,
            "third_order": STRING,
            "other_comments": STRING,
        },
    ),
    Csv(skip_rows=1),
)

CLINICAL = IngestSpec(
    Table(
        "clinical",
        {
            "case_id": STRING,
            "case_submitter_id": STRING,
            "project_id": STRING,
            "age_at_index": INTEGER,
            "days_to_birth": INTEGER,
            "days_to_death": INTEGER,
            "gender": STRING,
            "vital_status": STRING,
            "year_of_birth": INTEGER,
            "ajcc_pathologic_stage": STRING,
            "days_to_last_follow_up": INTEGER,
            "morphology": STRING,
            "primary_diagnosis": STRING,
            "tumor_depth": FLOAT,
            "figo_stage": STRING,
            "treatment_type": STRING,
        },
    ),
    DelimitedWithHeader(null_markers=NULL_MARKERS),
)

CASE = IngestSpec(
    Table(
        "case",
        {
            **dict.fromkeys(["caseid", "project", "primarysite", "gender"], STRING),
            **dict.fromkeys(
                ["files", "seq", "exp", "snv", "cnv", "meth", "clinical", "bio"],
                INTEGER,
            ),
            **dict.fromkeys(["mutations", "genes", "slides"], INTEGER),
        },
    ),
    DelimitedWithHeader(header_noise=HEADER_STRIP_TOKENS, ignore_case=True),
)

STUDY_FILE = IngestSpec(
    Table(
        "file",
        {
            "access": STRING,
            "filename": STRING,
            "cases": INTEGER,
            "project": STRING,
            "datacategory": STRING,
            "dataformat": STRING,
            "filesize": STRING,
            "annotations": INTEGER,
        },
    ),
    DelimitedWithHeader(header_noise=[" "], ignore_case=True),
)

BIOSPECIMEN = IngestSpec(
    Table(
        "biospecimen",
        {
            "sample_id": STRING,
            "sample_submitter_id": STRING,
            "sample_type": STRING,
            "sample_type_id": STRING,
            "tissue_type": STRING,
            "is_ffpe": BOOLEAN,
            "initial_weight": FLOAT,
            "days_to_collection": INTEGER,
        },
    ),
    JsonArray(nested="samples"),
)

# The laboratory system exports all record types with one schema and omits the fields that do not apply.
LAB_COLUMNS = {
    "id": STRING,
    "aliases": _STRING_ARRAY,
    "created_at": TIMESTAMP,
    "sex": STRING,
    "age_lower_bound": FLOAT,
    "donated": _STRING_ARRAY,
    "sample_type": STRING,
    "donated_by": _STRING_ARRAY,
    "derived_from": STRING,
    "generated_by": STRING,
    "used_by": _STRING_ARRAY,
}
LAB_TABLES = [
    IngestSpec(Table(name, LAB_COLUMNS), JsonSequence())
    for name in ("donors", "biosamples", "libraries")
]

ALL_TABLES = [
    SAMPLE_INFO,
    PEDIGREE,
    CLINICAL,
    CASE,
    STUDY_FILE,
    BIOSPECIMEN,
    *LAB_TABLES,
]

BAM_FILE = Table(
    "bam_file", {"sample_id": STRING, "bam_file_path": STRING, "bam_file_ref": FILE_REF}
)
