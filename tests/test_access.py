"""Tests for access control filtering and visibility audits across all members."""

import random
from collections import Counter

import pytest

from cohortspark.operators import access, audience
from cohortspark.operators.skew import fan_out_join
from tests.support import (
    column,
    executed_plan,
    create_df,
    create_policies_df,
    collect_tuples,
)

# Synthetic IDs that would break out of an improperly escaped SQL literal.
EDGE_CASE_IDS = ["it's", "back\\", "') OR true OR ('", "${env:HOME}", "样本", ""]
DOCUMENTS = [
    ("both", ["A", "B", "A"]),
    ("in_a", [None, "A"]),
    ("in_c", ["C", None]),
    ("empty", []),
    ("null", None),
    *((f"odd{n}", [snapshot]) for n, snapshot in enumerate(EDGE_CASE_IDS)),
]


@pytest.mark.parametrize("max_inline", [0, 100])
def test_documents_are_visible_only_to_snapshot_readers(spark, max_inline):
    documents_df = create_df(
        spark, "root_id string, snapshot_ids array<string>", DOCUMENTS
    )
    non_reader_grants = [
        ("datasnapshot", "A", role, "keeper")
        for role in ("custodian", "steward", "discoverer")
    ]
    policies_df = create_policies_df(
        spark,
        ann=["A", "B", "A"],
        odd=EDGE_CASE_IDS,
        others=[*non_reader_grants, ("dataset", "A", "reader", "keeper")],
    )
    visible_by_member = {
        member: column(
            access.filter_visible_documents(
                documents_df, policies_df, member, max_inline
            ),
            "root_id",
        )
        for member in ("ann", "Ann", "keeper", "odd")
    }
    assert visible_by_member == {
        "ann": ["both", "in_a"],
        "Ann": [],
        "keeper": [],
        "odd": [f"odd{n}" for n in range(len(EDGE_CASE_IDS))],
    }


def test_filter_avoids_shuffle_for_small_grant_sets(spark):
    documents_df = spark.range(100).selectExpr(
        "string(id) AS root_id", "array(string(id % 7)) AS snapshot_ids"
    )
    assert "Exchange" not in executed_plan(
        access.filter_visible_documents(
            documents_df, create_policies_df(spark, ann=["1", "2"]), "ann"
        )
    )


@pytest.mark.parametrize("wide_from", [0, 5, 30, 10**9])
def test_visible_counts_are_exact_for_any_fan_out_threshold(spark, wide_from):
    rng = random.Random(7)

    def sample_snapshot_ids():
        return [str(int(rng.paretovariate(0.6))) for _ in range(rng.randrange(5))]

    documents = [
        (
            str(n),
            rng.choice([None, "x", "y"]),
            rng.choice([None, [None, *sample_snapshot_ids()], sample_snapshot_ids()]),
        )
        for n in range(600)
    ]
    grants = [
        (f"m{n}", snapshot) for n in range(80) for snapshot in sample_snapshot_ids()
    ]
    expected_visible = {
        (member, kind, root_id)
        for member, snapshot in grants
        for root_id, kind, snapshot_ids in documents
        if snapshot in (snapshot_ids or [])
    }
    counts_df = audience.count_visible(
        create_df(
            spark, "root_id string, kind string, snapshot_ids array<string>", documents
        ),
        create_df(spark, "member_email string, snapshot_id string", grants),
        ["kind"],
        wide_from,
    )
    assert {
        (member, kind): count for member, kind, count in collect_tuples(counts_df)
    } == Counter(row[:2] for row in expected_visible)


def test_many_high_fan_out_snapshots_do_not_cause_join_explosion(spark, monkeypatch):
    snapshot_ids = [str(n) for n in range(200)]
    join_results = []
    documents = [
        ("all", snapshot_ids),
        *(
            (f"{snapshot}/{n}", [snapshot])
            for snapshot in snapshot_ids
            for n in range(101)
        ),
    ]
    grants = [("everything", snapshot) for snapshot in snapshot_ids] + [
        (f"{snapshot}/{n}", snapshot) for snapshot in snapshot_ids for n in range(101)
    ]
    monkeypatch.setattr(
        audience,
        "fan_out_join",
        lambda *args: join_results.append(fan_out_join(*args)) or join_results[-1],
    )
    counts_df = audience.count_visible(
        create_df(spark, "root_id string, snapshot_ids array<string>", documents),
        create_df(spark, "member_email string, snapshot_id string", grants),
    )
    assert dict(collect_tuples(counts_df)) == {member: 102 for member, _ in grants} | {
        "everything": len(documents)
    }
    assert (
        0
        < sum(joined_df.count() for joined_df in join_results)
        <= 4 * len(snapshot_ids)
    )


def test_applies_policy_changes_in_change_id_order(spark):
    change_log = [
        (3, "remove", "A"),
        (1, "add", "A"),
        (-2, "remove", "B"),
        (5, "add", "D"),
        (4, "remove", "D"),
        (9, "pause", "C"),
    ]
    changes_df = create_df(
        spark,
        "change_id bigint, change_kind string, resource_id string, "
        "resource_type string, policy_name string, member_email string",
        [(*change, "datasnapshot", "reader", "ann") for change in change_log * 2],
    )
    updated_df = access.apply_changes(
        create_policies_df(spark, ann=["A", "B", "C", "C"]), changes_df
    )
    assert column(updated_df, "resource_id") == ["C", "D"]
