"""Test that replication cohorts omit an excluded study's samples and their relatives without leaking hidden snapshots."""

from functools import partial

import pytest

from cohortspark.plans.repository import Repository
from cohortspark.plans.snapshots.lifecycle import publish_replication_cohort
from tests.support import column, list_local_files, collect_tuples, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    asset_by_snapshot = {
        "A": "sample_pedigree",
        "B": "sample_pedigree",
        "HIDDEN": "sample_pedigree",
        "STUDY": "sample_bam",
    }
    roots_by_snapshot = {
        "A": ["free", "free", "used", "sibling", "two_families", "unknown", None],
        "B": ["free", "single"],
        "HIDDEN": ["secret", "free"],
        "STUDY": ["used", "proband"],
    }
    sample_families = [
        ("free", "F"),
        ("used", None),
        ("single", None),
        ("sibling", "G"),
        ("proband", "G"),
        ("secret", "H"),
    ]
    sample_families += [("two_families", "F"), ("two_families", "G")]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        snapshots=[
            {"snapshot_id": name, "snapshot_name": name, "asset_name": asset}
            for name, asset in asset_by_snapshot.items()
        ],
        snapshot_roots=[
            (name, root) for name, roots in roots_by_snapshot.items() for root in roots
        ],
        sample_info=[
            {"sample_id": sample_id, "family_id": family_id}
            for sample_id, family_id in sample_families
        ],
        policies=[
            ("datasnapshot", name, "reader", "ann") for name in ("A", "A", "B", "STUDY")
        ],
    )


@pytest.fixture
def publish(spark, data_dir, workspace):
    return partial(
        publish_replication_cohort,
        spark,
        data_dir,
        workspace.root,
        "ann",
        snapshot_name="second_study",
    )


def test_only_unrelated_samples_are_published(spark, data_dir, workspace, publish):
    assert collect_tuples(publish(avoided_names=["STUDY"], readers=["bo"])) == [
        ("free", 2, "chosen", True),
        ("sibling", 1, "related", False),
        ("single", 1, "chosen", True),
        ("two_families", 1, "related", False),
        ("used", 1, "excluded", False),
    ]
    assert column(
        Repository(spark, data_dir, workspace.root).visible_samples("bo"), "root_id"
    ) == ["free", "single"]


def test_hidden_snapshot_is_not_pooled_or_leaked(workspace, publish):
    unverified_df = publish(pooled_names=["B"], avoided_names=["HIDDEN"])
    assert collect_tuples(unverified_df) == [
        ("free", 1, "unverified", False),
        ("single", 1, "unverified", False),
    ]
    dry_run_df = publish(
        pooled_names=["B", "HIDDEN", "STUDY"], avoided_names=[], dry_run=True
    )
    assert collect_tuples(dry_run_df) == [
        ("free", 1, "chosen", False),
        ("single", 1, "chosen", False),
    ]
    assert not list_local_files(workspace.root)
