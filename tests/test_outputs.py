"""Tests for job side outputs: tables, reports, quarantined records and exports."""

import json
from pathlib import Path

import pytest

from cohortspark.plans.repository import ANALYST, BAM_SOURCE
from tests.support import (
    assert_same_rows,
    at,
    column,
    collect_dicts,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import JOBS


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    snapshot_defaults = {"asset_name": "sample_bam", "created_at": at(2023, 1, 1)}
    request_defaults = {
        "load_tag": "nightly-sync",
        "job_id": "job",
        "source_path": BAM_SOURCE + "a.bam",
    }
    return write_tables(
        tmp_path_factory.mktemp("data"),
        sample_info=[
            {"sample_id": sample_id}
            for sample_id in ("a", "twice", "twice", None, None)
        ],
        snapshots=[
            {
                "snapshot_id": "S",
                "snapshot_name": "placed",
                "data_project": "project",
                **snapshot_defaults,
            },
            {"snapshot_id": "T", "snapshot_name": "unplaced", **snapshot_defaults},
        ],
        snapshot_roots=[("S", "a"), ("T", "a"), ("T", "twice"), ("T", "absent")],
        sample_docs=[
            {
                "root_id": "a",
                "snapshot_ids": ["S"],
                "super_population": "NRV",
                "ebv_coverage": 11.0,
            },
            {"root_id": "b"},
        ],
        policies=[("datasnapshot", "S", "reader", ANALYST)],
        # The first two bodies are synthetic invalid payloads.
        index_events=[
            {"event_seq": n, "event_kind": "put", "root_id": root_id, "body": body}
            for n, (root_id, body) in enumerate(
                [("a", "[]"), ("a", '{"notes": 1}'), (None, "{}"), ("a", "{}")]
            )
        ],
        source_objects=[
            {"source_path": BAM_SOURCE + name, "size_bytes": 1}
            for name in ("a.bam", "new.bam")
        ],
        file_catalog=[
            {
                "file_id": "known",
                "file_path": "/bam_files/a.bam",
                "size_bytes": 1,
                "checksums": [],
            }
        ],
        file_loads=[
            {
                "line_id": 1,
                "load_state": "succeeded",
                "file_id": "known",
                **request_defaults,
            },
            {
                "line_id": 2,
                "load_state": "succeeded",
                "file_id": "lost",
                **request_defaults,
            },
            {
                "line_id": 3,
                "load_state": "not_tried",
                "target_path": "/x",
                **request_defaults,
            },
            {
                "line_id": 4,
                "load_state": "not_tried",
                "target_path": "y",
                **request_defaults,
            },
            {
                "line_id": 5,
                "load_state": "not_tried",
                "target_path": "/z",
                **request_defaults,
            },
        ],
    )


@pytest.mark.parametrize(
    "job, kind, name, expected",
    [
        (
            "index_snapshots_replace",
            "quarantine",
            "rejected_roots",
            [("absent", "no row"), ("twice", "several rows")],
        ),
        ("assemble_sample_documents", "report", "repeated_sample_ids", [("twice", 2)]),
        (
            "link_bam_files",
            "report",
            "paths_not_in_catalog",
            [(BAM_SOURCE + "new.bam", "/bam_files/new.bam")],
        ),
        ("remove_loaded_files", "report", "file_ids_not_found", [("lost",)]),
        ("cohort_file_export", "table", "cohort_roots", [("a",)]),
        (
            "bulk_file_load",
            "report",
            "file_load_jobs",
            [("nightly-sync", "job", 3, 1, 1, 1, False, 3, 1)],
        ),
        (
            "put_documents",
            "quarantine",
            "invalid_puts",
            [
                (0, "a", "not one JSON object", "[]"),
                (1, "a", "notes is not string", '{"notes": 1}'),
                (2, None, "no root id", None),
            ],
        ),
    ],
)
def test_job_writes_expected_side_output(
    spark, data_dir, workspace, job, kind, name, expected
):
    JOBS[job](spark, data_dir, workspace.root)
    assert collect_tuples(getattr(workspace, kind)(name).read()) == expected


def test_custom_builder_job_writes_documents_and_quarantines_failures(
    spark, data_dir, workspace
):
    JOBS["index_with_custom_builder"](spark, data_dir, workspace.root)
    documents_df = workspace.table("provenance_documents").read()
    assert collect_tuples(
        documents_df, "root_id", "snapshot_ids", "snapshot_data_project"
    ) == [("a", ["S"], "project")]
    failures_df = workspace.quarantine("builder_output").read()
    assert ("T", "a", "empty_output") in collect_tuples(
        failures_df, "snapshot_id", "root_id", "outcome"
    )
    assert set(column(failures_df, "snapshot_id")) == {"T"}


@pytest.mark.parametrize(
    "job",
    [
        "ingest_clinical_tsv",
        "ingest_case_tsv",
        "ingest_file_table_tsv",
        "ingest_biospecimen_json",
    ],
)
def test_ingest_exports_loaded_rows(spark, data_root, workspace, job):
    loaded_rows = collect_dicts(
        JOBS[job](spark, str(data_root / "sf0.001"), workspace.root).drop("source_path")
    )
    part_files = Path(workspace.path("exports")).rglob("part-*.json")
    assert loaded_rows
    assert_same_rows(
        [
            json.loads(line)
            for file in part_files
            for line in file.read_bytes().splitlines()
        ],
        loaded_rows,
    )
