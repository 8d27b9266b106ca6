"""Tests that index repair changes only out-of-sync documents and cleanup removes only unreferenced files."""

from functools import partial

import pytest

from cohortspark.operators.clauses import match
from cohortspark.operators.search import SearchRequest
from cohortspark.operators.snapshots import create_snapshots
from cohortspark.plans.files.catalog import remove_unused_files
from cohortspark.plans.indexing.maintenance import SampleIndexJob
from cohortspark.plans.indexing.snapshots import reconcile_index, repair_index
from cohortspark.plans.repository import SAMPLE_BAM, SCHEMAS, Repository
from tests.support import (
    SimulatedCrash,
    at,
    column,
    list_local_files,
    create_df,
    crash_before_commit,
    collect_tuples,
    write_tables,
    count_rows_per_write,
)


def catalog(**assets: str) -> list[tuple]:
    return [
        (name, name, None, at(2023, 1, 9 - n), None, asset)
        for n, (name, asset) in enumerate(assets.items())
    ]


def test_repair_writes_only_out_of_sync_documents_and_is_idempotent(
    spark, tmp_path, workspace
):
    memberships = {
        "sound": ["A", None],
        "stale": ["A"],
        "short": ["A"],
        "leaked": ["A", "B", "A"],
        "stray": ["A"],
    }
    memberships |= {"foreign": ["A", "DONORS"], "loose": None}
    roots_by_snapshot = {
        "A": ["sound", "stale", "short", "absent", "twice", None],
        "B": ["short", "leaked", "absent", "absent"],
    }
    data_dir = write_tables(
        tmp_path / "data",
        snapshots=catalog(
            A="sample_bam", B="sample_pedigree", DONORS="donor_libraries"
        ),
        snapshot_roots=[
            (snapshot, root)
            for snapshot, roots in roots_by_snapshot.items()
            for root in roots
        ],
        sample_docs=[
            {"root_id": name, "snapshot_ids": ids, "notes": "blood"}
            for name, ids in memberships.items()
        ],
        sample_info=[
            {
                "sample_id": name,
                "population_description": (
                    "Coastal" if name in ("stale", "foreign") else None
                ),
            }
            for name in [*memberships, "absent", "twice", "twice"]
        ],
        policies=[("datasnapshot", "A", "reader", "ann")],
    )
    job = SampleIndexJob(spark, data_dir, workspace.root)
    index = job.written_index()
    repair = partial(repair_index, spark, data_dir, workspace.root)
    files_before = list_local_files(index.path)
    assert column(repair(snapshot_names=["B"], dry_run=True), "root_id") == [
        "absent",
        "short",
    ]
    assert list_local_files(index.path) == files_before

    with crash_before_commit("samples"), pytest.raises(SimulatedCrash):
        repair()
    assert collect_tuples(repair()) == [
        ("absent", "build", ["B", "A"], [], [], ["B", "A"]),
        ("foreign", "update", [], ["A"], [], ["DONORS"]),
        ("leaked", "update", [], ["A"], [], ["B"]),
        ("short", "update", ["B"], [], [], ["A", "B"]),
        ("stale", "update", [], [], ["population_description"], ["A"]),
        ("stray", "delete", [], ["A"], [], []),
    ]
    assert count_rows_per_write(index.path)[-1] == 6

    def search_ids(field: str, text: str) -> list[str]:
        return column(
            job.repository.search("ann", SearchRequest(match(field, text))).matches,
            "root_id",
        )

    assert search_ids("notes", "blood") == ["short", "sound", "stale"]
    assert search_ids("population_description", "coastal") == ["stale"]
    assert column(reconcile_index(spark, data_dir, workspace.root), "in_sync") == [
        True,
        True,
    ]
    files_before = list_local_files(index.path)
    assert repair().isEmpty() and list_local_files(index.path) == files_before


def test_cleanup_retains_files_referenced_by_any_snapshot_or_record_version(
    spark, tmp_path, workspace
):
    names = ["free", "listed", "recorded", "stored", "other_load"]
    data_dir = write_tables(
        tmp_path / "data",
        snapshots=catalog(A="sample_bam", B="sample_pedigree"),
        snapshot_roots=[("A", "listed"), ("A", "listed"), ("B", "free")],
        sample_info=[{"sample_id": name} for name in names * 2],
        file_catalog=[
            {"file_id": name, "file_path": f"/bam_files/{name}.bam", "size_bytes": 1}
            for name in names
        ],
        file_loads=[
            {"load_tag": "nightly-sync", "file_id": name}
            for name in [*names[:4], "free", "gone", None]
        ],
        lab_records=[
            {"record_kind": "file", "record_id": "r", "load_tag": tag, "file_ref": ref}
            for tag, ref in [("1", "recorded"), ("2", "recorded"), ("3", None)]
        ],
    )
    repository = Repository(spark, data_dir, workspace.root)
    roots = create_df(
        spark, SCHEMAS["snapshot_roots"], [("A", "listed"), ("RETIRED", "stored")]
    )
    create_snapshots(workspace, repository.dataset(SAMPLE_BAM), SAMPLE_BAM, roots)

    expected_retained = [
        ("listed", 1, 0, "kept"),
        ("recorded", 0, 1, "kept"),
        ("stored", 1, 0, "kept"),
    ]
    for dry_run, remaining_ids in ((True, names), (False, names[1:])):
        outcomes = remove_unused_files(spark, data_dir, workspace.root, dry_run=dry_run)
        assert collect_tuples(outcomes.drop("file_path", "size_bytes")) == [
            ("free", 0, 0, "removed"),
            *expected_retained,
        ]
        assert column(repository["file_catalog"], "file_id") == sorted(remaining_ids)
