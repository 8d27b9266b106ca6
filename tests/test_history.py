"""Test point-in-time queries over snapshots and access grants."""

import random
from datetime import timedelta

from cohortspark.functions.times import load_tag_at, load_tag_column
from cohortspark.operators.access import GRANT_KEY_COLUMNS
from cohortspark.operators.access_history import (
    build_grant_periods,
    filter_active_periods,
)
from cohortspark.operators.ordering import with_lead
from cohortspark.plans.access.policies import reader_access_history, revoke_access
from cohortspark.plans.ingest.tables import upsert_lab_records
from cohortspark.plans.repository import SCHEMAS
from cohortspark.plans.snapshots.history import lab_snapshot_drift
from tests.support import (
    at,
    column,
    create_df,
    create_policies_df,
    collect_tuples,
    write_tables,
)

FIRST, SECOND = (load_tag_at(at(year, 1, 1)) for year in (2022, 2023))


def test_load_tag_column_matches_scalar_implementation(spark):
    timestamps = [
        at(1969, 12, 31, 23, 59, 59, 999_999),
        at(2023, 1, 1),
        at(2024, 2, 29, 13, 5, 7, 89_900),
    ]
    tags_df = create_df(spark, "moment timestamp", zip(timestamps)).select(
        load_tag_column("moment").alias("tag")
    )
    assert column(tags_df, "tag") == list(map(load_tag_at, timestamps))


def test_with_lead_handles_partition_boundaries_and_null_keys(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*(("hot", n) for n in range(500)), (None, 1), (None, 2), ("lone", 1)]
    expected = [
        (*row, row[1] + 1 if (row[0], row[1] + 1) in rows else None) for row in rows
    ]
    result_df = with_lead(
        create_df(spark, "name string, n long", rows), ["name"], ["n"], then="n"
    )
    assert sorted(collect_tuples(result_df), key=repr) == sorted(expected, key=repr)


def test_snapshot_drift_uses_records_and_relationships_as_of_snapshot_creation(
    spark, tmp_path, workspace
):
    def make_record(load_tag: str, record_kind: str, record_id: str, **fields) -> dict:
        return {
            "load_tag": load_tag,
            "record_kind": record_kind,
            "record_id": record_id,
            **fields,
        }

    first_load = [
        make_record(FIRST, "donor", "d", primary_consent="broad"),
        make_record(FIRST, "biosample", "moved", donated_by=["d"], used_by=["assay"]),
        make_record(FIRST, "biosample", "same", donated_by=["d", "d", None]),
        make_record(FIRST, "activity", "assay", output_ids=["made"]),
    ]
    second_load = [
        make_record(SECOND, "donor", "d", primary_consent=None),
        make_record(
            SECOND, "biosample", "moved", donated_by=["other"], used_by=["assay"]
        ),
        make_record(
            SECOND,
            "biosample",
            "same",
            donated_by=["d", "d", None],
            modified_at=at(2023, 1, 1),
        ),
        make_record(SECOND, "biosample", "new", donated_by=["d"]),
        make_record(SECOND, "library", "made"),
        *[make_record(SECOND, "biosample", "twice", donated_by=["d"])] * 2,
    ]
    creation_times = {
        "early": at(2021, 1, 1),
        "old": at(2022, 6, 1),
        "exact": at(2023, 1, 1),
        "empty": at(2024, 1, 1),
    }
    # The first load was merged earlier and is no longer in the source data.
    upsert_lab_records(
        spark, write_tables(tmp_path / "before", lab_records=first_load), workspace.root
    )
    data_dir = write_tables(
        tmp_path / "now",
        lab_records=second_load,
        snapshots=[
            (name, name, None, created_at, None, "donor_libraries")
            for name, created_at in creation_times.items()
        ],
        snapshot_roots=[
            (name, root)
            for name in ("early", "old", "exact")
            for root in ("d", "d", None)
        ],
    )
    drift_df = lab_snapshot_drift(spark, data_dir, workspace.root)
    assert collect_tuples(
        drift_df.filter("snapshot_id = 'old'").drop("snapshot_id", "record_kind")
    ) == [
        ("assay", "dropped", FIRST, None, []),
        ("d", "revised", FIRST, SECOND, ["primary_consent"]),
        ("moved", "dropped", FIRST, None, []),
        ("new", "added", None, SECOND, []),
        ("same", "unchanged", FIRST, SECOND, []),
    ]
    assert collect_tuples(workspace.report("snapshot_drift").read()) == [
        ("early", 3, 0, 0, 0),
        ("empty", 0, 0, 0, 0),
        ("exact", 0, 0, 0, 3),
        ("old", 1, 2, 1, 1),
    ]


def test_grant_periods_match_change_log_replay(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    grants = [("datasnapshot", snapshot, "reader", "ann") for snapshot in "AAAAAABCDE"]
    actions = ["add", "remove", "pause"]
    change_log = [
        (n, at(2023, 1, 1), rng.choice(actions), *rng.choice(grants))
        for n in range(-5, 400)
    ]
    changes_df = create_df(
        spark,
        SCHEMAS["policy_changes"],
        rng.sample(change_log * 2, 2 * len(change_log)),
    )
    periods_df = build_grant_periods(
        create_policies_df(spark, ann="AABZ"), changes_df
    ).cache()

    active_grants = {("datasnapshot", snapshot, "reader", "ann") for snapshot in "ABZ"}
    for change_id, _, action, *grant in change_log:
        if action != "pause":
            (active_grants.add if action == "add" else active_grants.discard)(
                tuple(grant)
            )
        if change_id in (-5, 0, 57, 58, 200, 399):
            assert collect_tuples(
                filter_active_periods(periods_df, change_id), *GRANT_KEY_COLUMNS
            ) == sorted(active_grants)
    periods_df.unpersist()


def test_reader_access_history_lists_grant_periods_for_requested_samples(
    spark, tmp_path, workspace
):
    days = [at(2023, 1, 1) + timedelta(days=n) for n in range(5)]
    change_log = [
        ("add", "bo"),
        ("add", "bo"),
        ("remove", "bo"),
        ("remove", "bo"),
        ("add", "bo"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        snapshots=[{"snapshot_id": "A", "snapshot_name": "a"}],
        sample_docs=[
            {"root_id": "x", "snapshot_ids": ["A"]},
            {"root_id": "y", "snapshot_ids": ["A", "B"]},
        ],
        policies=[("datasnapshot", snapshot, "reader", "ann") for snapshot in "AB"],
        policy_changes=[
            (n, days[n], action, "datasnapshot", "A", "reader", member)
            for n, (action, member) in enumerate(change_log)
        ],
    )
    revoke_access(
        spark, data_dir, workspace.root, snapshot_names=["a"], members=["ann"]
    )
    assert collect_tuples(
        reader_access_history(
            spark, data_dir, workspace.root, root_ids=["x", "unknown"]
        )
    ) == [
        ("ann", "A", None, None, None, None, 0, False, 1),
        ("bo", "A", 0, days[0], 2, days[2], 1, False, 1),
        ("bo", "A", 4, days[4], None, None, 0, False, 1),
    ]
