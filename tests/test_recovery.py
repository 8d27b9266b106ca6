"""Tests that undoing a policy revision or restoring removed files preserves later changes."""

from functools import partial

import pytest

from cohortspark.operators.file_recovery import plan_restores
from cohortspark.operators.withdrawals import RETIRED, WithdrawalStore
from cohortspark.plans.access.policies import (
    list_policy_revisions,
    reader_access_history,
    undo_policy_revision,
)
from cohortspark.plans.files.catalog import remove_loaded_files, restore_removed_files
from cohortspark.plans.repository import SCHEMAS, Repository
from tests.support import (
    SimulatedCrash,
    at,
    column,
    list_local_files,
    create_df,
    create_policies_df,
    crash_before_commit,
    collect_tuples,
    write_tables,
)


def test_undo_reverts_only_changes_from_target_revision(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path / "data", policies=[("datasnapshot", "A", "reader", "ann")] * 2
    )
    policies = Repository(spark, data_dir, workspace.root).policies()

    def undo(revision: int, **options) -> dict[str, str]:
        outcomes = undo_policy_revision(
            spark, data_dir, workspace.root, revision=revision, **options
        )
        return dict(collect_tuples(outcomes, "resource_id", "outcome"))

    policies.share(create_policies_df(spark, ann="ABCD"))
    policies.revoke(create_policies_df(spark, ann="CDE"))
    WithdrawalStore(workspace).record(
        create_df(spark, "snapshot_id string", [("D",)]), RETIRED
    )
    assert undo(1) == {
        "A": "unchanged",
        "B": "revoked",
        "C": "superseded",
        "D": "superseded",
    }

    files_before = list_local_files(workspace.root)
    assert (
        undo(1)["B"] == "superseded"
        and undo(0) == {}
        and undo(2, dry_run=True)["C"] == "restored"
    )
    assert list_local_files(workspace.root) == files_before
    assert undo(2) == {"C": "restored", "D": "withdrawn", "E": "unchanged"}
    assert column(policies.table.read(), "resource_id") == ["A", "C"]


def test_journal_records_direct_changes_and_excludes_uncommitted_ones(
    spark, tmp_path, workspace
):
    data_dir = write_tables(
        tmp_path / "data", policies=[("datasnapshot", "A", "reader", "ann")]
    )
    policies = Repository(spark, data_dir, workspace.root).policies()
    policies.share(create_policies_df(spark, ann="AB"))
    with crash_before_commit("policies"), pytest.raises(SimulatedCrash):
        policies.share(create_policies_df(spark, bo="A"))
    assert policies.revision() == 1 and column(policies.journal(), "change_id") == [
        1,
        1,
    ]
    policies.close(create_df(spark, "snapshot_id string", [("A",)]))

    revisions = list_policy_revisions(spark, data_dir, workspace.root, after_revision=0)
    assert collect_tuples(revisions.drop("changed_at")) == [
        (1, "shared", 1, 0, 1),
        (3, "withdrawn", 0, 1, 0),
    ]
    access_history = reader_access_history(
        spark, data_dir, workspace.root, as_written=True
    )
    assert collect_tuples(
        access_history,
        "member_email",
        "snapshot_id",
        "granted_by",
        "revoked_by",
        "reads_now",
    ) == [
        ("ann", "A", None, 3, False),
        ("ann", "B", 1, None, True),
    ]


def test_plan_restores_detects_path_conflicts(spark):
    def create_files_df(**paths: str):
        rows = (
            {"file_id": file_id, "file_path": path, "created_at": at(2023, 1, day)}
            for day, (file_id, path) in enumerate(paths.items(), 1)
        )
        return create_df(spark, SCHEMAS["file_catalog"], rows)

    catalog = create_files_df(here="/here", other="/taken", deep="/now/a/folder")
    conflicting_paths = {
        "here": "/here",
        "taken": "/taken",
        "folder": "/now/a",
        "buried": "/taken/x/y",
    }
    available_paths = {
        "old": "/twice",
        "new": "/twice",
        "upper": "/u",
        "lower": "/u/v",
        "beside": "/now/a/b",
        "prefix": "/no",
    }
    assert dict(
        collect_tuples(
            plan_restores(
                create_files_df(**conflicting_paths, **available_paths), catalog
            ),
            "file_id",
            "outcome",
        )
    ) == {
        "here": "present",
        "taken": "path_taken",
        "folder": "is_directory",
        "old": "superseded",
        **dict.fromkeys(["buried", "lower"], "under_file"),
        **dict.fromkeys(["new", "upper", "beside", "prefix"], "restored"),
    }


def test_interrupted_restore_completes_on_retry(spark, tmp_path, workspace):
    data_dir = write_tables(
        tmp_path / "data",
        file_catalog=[
            {"file_id": name, "file_path": f"/d/{name}", "description": name}
            for name in "ab"
        ],
        file_loads=[
            {"load_tag": "t", "file_id": name} for name in ("a", "a", "unknown", None)
        ],
    )
    repository = Repository(spark, data_dir, workspace.root)
    restore = partial(
        restore_removed_files, spark, data_dir, workspace.root, load_tag="t"
    )
    remove_loaded_files(spark, data_dir, workspace.root, "t")
    files_before = list_local_files(workspace.root)
    assert collect_tuples(restore(dry_run=True), "file_id", "outcome") == [
        ("a", "restored")
    ]
    assert list_local_files(workspace.root) == files_before

    with crash_before_commit("removed_files"), pytest.raises(SimulatedCrash):
        restore()
    assert column(restore(), "outcome") == ["present"]
    assert collect_tuples(repository["file_catalog"]) == collect_tuples(
        repository.given("file_catalog")
    )
    assert repository.loader().removed_files().isEmpty()
