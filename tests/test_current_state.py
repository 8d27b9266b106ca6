"""Tests that jobs sharing an output directory see and preserve each other's changes."""

import inspect
import shutil
from functools import partial

import pytest

from cohortspark.jobs import discover_entry_points
from cohortspark.operators.file_catalog import PathLookup
from cohortspark.operators.search import search_written
from cohortspark.plans.repository import ANALYST, BAM_SOURCE, GUEST, Repository
from tests.support import (
    SimulatedCrash,
    at,
    column,
    list_local_files,
    crash_before_commit,
    collect_tuples,
    write_tables,
)

JOBS = discover_entry_points()
DAY = at(2023, 1, 1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    sample_defaults = {"super_population": "NRV", "population": "VEL"}
    snapshots_by_sample = {"a": ["OPEN"], "b": ["OPEN", "PANEL"], "c": ["PANEL"]}
    load_defaults = {"source_path": BAM_SOURCE + "a.bam", "job_id": "job"}
    events = [("add", "a", "OPEN"), ("add", "c", "PANEL"), ("put", "d", "OPEN")]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        sample_info=[{"sample_id": name, **sample_defaults} for name in "abcde"],
        sample_docs=[
            {"root_id": name, "snapshot_ids": ids, "notes": "blood", **sample_defaults}
            for name, ids in snapshots_by_sample.items()
        ],
        snapshots=[
            (*id_and_name, None, DAY, None, "sample_bam")
            for id_and_name in [("OPEN", "open_release"), ("PANEL", "panel")]
        ],
        snapshot_roots=[
            *(("OPEN", name) for name in "abd"),
            *(("PANEL", name) for name in "bce"),
        ],
        policies=[("datasnapshot", "OPEN", "reader", ANALYST)] * 2,
        policy_changes=[
            (n, DAY, "add", "datasnapshot", name, "reader", ANALYST)
            for n, name in enumerate(["OPEN", "PANEL"])
        ],
        index_events=[(n, DAY, *event, "{}") for n, event in enumerate(events)],
        source_objects=[
            {"source_path": BAM_SOURCE + name, "size_bytes": 10}
            for name in ("a.bam", "old.bam", "x BAM file y.bam", "DONE")
        ],
        file_catalog=[
            {
                "file_id": name,
                "file_path": f"/bam_files/{name}.bam",
                "size_bytes": 1,
                "checksums": [],
                "load_tag": "t",
            }
            for name in ("old", "kept")
        ],
        file_loads=[
            {
                "line_id": 1,
                "load_tag": "nightly-sync",
                "load_state": "succeeded",
                "file_id": "old",
                **load_defaults,
            },
            {
                "line_id": 2,
                "load_tag": "nightly-sync",
                "load_state": "not_tried",
                "target_path": "/nightly",
                **load_defaults,
            },
            {
                "line_id": 3,
                "load_tag": "other",
                "load_state": "not_tried",
                "target_path": "/bam_files/a.bam",
                **load_defaults,
            },
        ],
    )


@pytest.fixture
def run(spark, data_dir, workspace):
    return lambda job, **kwargs: JOBS[job](spark, data_dir, workspace.root, **kwargs)


@pytest.fixture
def repository(spark, data_dir, workspace):
    return Repository(spark, data_dir, workspace.root)


def hits(result_df) -> str:
    return "".join(column(result_df.filter("section_name = 'hit'"), "item"))


def test_every_entry_point_accepts_output_dir():
    assert {list(inspect.signature(job).parameters)[2] for job in JOBS.values()} == {
        "output_dir"
    }


def test_audit_reads_committed_index_by_path_without_writing(
    spark, data_dir, run, repository, workspace
):
    run_audit = partial(
        JOBS["audit_index"], spark, data_dir, index_path=repository.index.path
    )
    with pytest.raises(FileNotFoundError):
        run_audit()
    run("create_sample_index")
    with crash_before_commit("samples"), pytest.raises(SimulatedCrash):
        run("retire_snapshots")
    files_before = list_local_files(workspace.root)
    assert collect_tuples(run_audit()) == [
        ("OPEN", 2, "b", 0, 2, 0),
        ("PANEL", 2, "c", 1, 0, 0),
    ]
    assert list_local_files(workspace.root) == files_before
    run("retire_snapshots")
    assert collect_tuples(run_audit())[0] == ("OPEN", 0, "", 0, 0, 0)


def test_searches_enforce_current_policies_for_their_index(
    spark, data_dir, run, repository, tmp_path
):
    def run_on_index(job: str, path: str = repository.index.path):
        return JOBS[job](spark, data_dir, member=ANALYST, index_path=path)

    run("create_sample_index")
    index_files = list_local_files(repository.index.path)
    run("share_snapshots", snapshot_names=["panel"], members=[ANALYST])
    assert hits(run_on_index("search_index")) == "abc"
    shutil.copytree(repository.workspace.root, tmp_path / "copy")

    run("revoke_access", snapshot_names=["open_release"], members=[ANALYST])
    assert hits(run("search_index")) == hits(run_on_index("search_index")) == "bc"
    assert column(run_on_index("rank_bm25"), "root_id") == ["b", "c"]
    assert column(run_on_index("facet_terms").filter("term = 'VEL'"), "doc_count") == [
        2
    ]
    fetched_df = run("fetch_documents", root_ids=["a", "b", "b", "z"])
    assert collect_tuples(fetched_df, "root_id", "notes") == [
        ("a", None),
        ("b", "blood"),
        ("z", None),
    ]
    assert column(run("visible_document_counts"), "doc_count") == [2]
    assert (
        search_written(
            repository.index.path, repository.given("policies"), ANALYST
        ).hits.first()["root_id"]
        == "b"
    )
    assert list_local_files(repository.index.path) == index_files
    assert (
        hits(run_on_index("search_index", str(tmp_path / "copy/indexes/samples")))
        == "abc"
    )
    with pytest.raises(LookupError):
        run("share_snapshots", snapshot_names=["unknown"], members=[ANALYST])


def test_published_snapshot_stays_searchable_after_policy_log_replay(run):
    run("publish_cohort_snapshot")
    assert hits(run("search_index", member=GUEST)) == "ab"
    run("apply_policy_changes")
    assert (hits(run("search_index", member=GUEST)), hits(run("search_index"))) == (
        "ab",
        "abc",
    )
    run("revoke_access", snapshot_names=["panel"], members=[ANALYST])
    run("apply_policy_changes")
    assert hits(run("search_index")) == "ab"


def test_loaded_file_is_immediately_visible_and_survives_removal_of_another_load(
    run, repository
):
    run("bulk_file_load")
    lookup_df = run("lookup_files", requests={"new": PathLookup("/bam_files/a.bam")})
    assert column(lookup_df, "object_path") == [
        "/bam_files/a.bam",
        "/bam_files/old.bam",
        "/nightly",
    ]
    assert ("/", 22) in collect_tuples(
        run("directory_sizes"), "dir_path", "total_bytes"
    )
    assert ("/bam_files/a.bam", True) in collect_tuples(
        run("link_bam_files"), "bam_file_path", "is_found"
    )
    assert column(run("file_load_summary"), "succeeded_files") == [1, 2]

    remaining_paths = ["/bam_files/a.bam", "/bam_files/kept.bam"]
    assert column(run("remove_loaded_files"), "file_path") == remaining_paths
    run("bulk_file_load")
    assert column(repository["file_catalog"], "file_path") == remaining_paths
    assert collect_tuples(run("purge_load_results"), "line_id", "load_state") == [
        (3, "succeeded")
    ]


def test_new_bam_files_are_loaded_and_linked_exactly_once_despite_crashes(
    run, workspace
):
    for table in [
        "file_catalog/000002",
        "bam_file",
        "removed_files",
        "file_ids_not_found",
    ]:
        with crash_before_commit(table), pytest.raises(SimulatedCrash):
            run("load_and_link_files")
    files_df = run("load_and_link_files").filter("file_type = 'file'")
    assert collect_tuples(files_df, "object_path", "load_tag", "sample_id") == [
        ("/bam_files/a.bam", "bam-intake", "a"),
        ("/bam_files/kept.bam", "t", None),
        ("/bam_files/x BAM file y.bam", "bam-intake", "x BAM file y"),
    ]
    expected_links = collect_tuples(
        files_df.dropna(subset=["sample_id"]), "sample_id", "object_path", "file_id"
    )
    assert collect_tuples(workspace.table("bam_file").read()) == expected_links
