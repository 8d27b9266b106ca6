"""Tests for snapshot creation and snapshot catalog search."""

import pytest

from cohortspark.model import Asset, Relationship
from cohortspark.operators import snapshots
from cohortspark.operators.index import Index
from cohortspark.plans.repository import ANALYST, GUEST, SAMPLE_PEDIGREE
from cohortspark.plans.snapshots.families import summarize_families
from cohortspark.plans.snapshots.lifecycle import (
    publish_cohort_snapshot,
    retire_snapshots,
)
from tests.support import (
    at,
    bytes_shuffled,
    column,
    executed_plan,
    create_df,
    max_task_row_fraction,
    rows_shuffled,
    collect_tuples,
    write_tables,
)

ROOT_SCHEMA = "snapshot_id string, root_value string"
RELATIONSHIP_CHAIN = [
    Relationship("tissue", "donors", "donor", "id"),
    Relationship("tissue", "assays", "assay", "id"),
]


@pytest.mark.parametrize(
    "extra, message",
    [
        (Relationship("donor", "id", "assay", "donor"), "two paths"),
        (Relationship("tissue", "parent", "tissue", "id"), "two paths"),
        (Relationship("freezer", "id", "shelf", "freezer"), "no path"),
    ],
)
def test_asset_relationships_must_form_a_tree(extra, message):
    with pytest.raises(ValueError, match=message):
        Asset("lab", "donor", "id", [*RELATIONSHIP_CHAIN, extra])


def test_snapshots_join_array_keys_in_both_directions_and_are_readable_by_id(
    spark, workspace
):
    tissues = [
        ("t1", [1, 2, 1], ["a", None]),
        ("t1", [1, 2, 1], ["a", None]),
        (None, [None, 2], ["b"]),
        ("t3", [], ["c"]),
        ("t4", None, None),
    ]
    tables = {
        "donor": create_df(
            spark, "id int, sex string", [(1, "f"), (2, "m"), (2, "m"), (None, "f")]
        ),
        "tissue": create_df(
            spark, "id string, donors array<int>, assays array<string>", tissues
        ),
        "assay": create_df(spark, "id string", [("a",), ("b",), ("c",), (None,)]),
    }
    asset = Asset(
        "lab",
        "donor",
        "id",
        RELATIONSHIP_CHAIN[::-1],
        columns={"tissue": ["id"], "assay": []},
    )
    roots = create_df(
        spark,
        ROOT_SCHEMA,
        [
            ("S", "1"),
            ("S", "2"),
            ("S", "2"),
            ("T", "1"),
            ("T", "x"),
            ("U", "9"),
            ("U", None),
        ],
    )
    result = snapshots.create_snapshots(workspace, tables, asset, roots)

    assert collect_tuples(result.tables["donor"]) == [
        ("S", 1, "f"),
        ("S", 2, "m"),
        ("S", 2, "m"),
        ("T", 1, "f"),
    ]
    assert collect_tuples(result.tables["tissue"]) == [
        ("S", None),
        ("S", "t1"),
        ("S", "t1"),
        ("T", "t1"),
        ("T", "t1"),
    ]
    assert collect_tuples(result.tables["assay"]) == [
        ("S", "a"),
        ("S", "b"),
        ("T", "a"),
    ]
    assert collect_tuples(result.unmatched_roots) == [
        ("T", "x"),
        ("U", None),
        ("U", "9"),
    ]
    snapshot_df = snapshots.read_snapshot(workspace, asset, "assay", "T")
    assert collect_tuples(snapshot_df) == [("a",)]
    assert "PartitionFilters: [isnotnull(_folder" in executed_plan(snapshot_df)


def test_creates_snapshot_from_large_in_memory_tables(spark, workspace):
    ids = range(20_000)
    tables = {
        "donor": create_df(spark, "id int", [(n,) for n in ids]),
        "tissue": create_df(
            spark,
            "id int, donors array<int>, assays array<int>",
            [(n, [n], [n]) for n in ids],
        ),
        "assay": create_df(spark, "id int", [(n,) for n in ids]),
    }
    asset = Asset("lab", "donor", "id", RELATIONSHIP_CHAIN, columns={"tissue": ["id"]})
    result = snapshots.create_snapshots(
        workspace,
        tables,
        asset,
        create_df(spark, ROOT_SCHEMA, [("S", str(n)) for n in ids[::2]]),
    )
    assert (
        column(result.tables["tissue"], "id")
        == column(result.tables["assay"], "id")
        == list(ids[::2])
    )


def test_create_snapshots_overwrites_matching_ids_and_preserves_others(
    spark, workspace, configure
):
    tables = {"donor": create_df(spark, "id string", [("a",), ("b",)])}
    asset = Asset("donors", "donor", "id")
    snapshots.create_snapshots(
        workspace,
        tables,
        asset,
        create_df(spark, ROOT_SCHEMA, [("S", "a"), ("T", "a"), ("U", "a")]),
    )
    configure({"spark.sql.shuffle.partitions": "20"})
    second_result = snapshots.create_snapshots(
        workspace,
        tables,
        asset,
        create_df(spark, ROOT_SCHEMA, [("T", "b"), ("U", "x"), ("V", "b")]),
    )
    assert collect_tuples(second_result.tables["donor"]) == [("T", "b"), ("V", "b")]
    donors_by_snapshot = {
        snapshot_id: column(
            snapshots.read_snapshot(workspace, asset, "donor", snapshot_id), "id"
        )
        for snapshot_id in "STUV"
    }
    assert donors_by_snapshot == {"S": ["a"], "T": ["b"], "U": [], "V": ["b"]}


@pytest.mark.parametrize("ids_are_few", [True, False])
def test_erase_preserves_other_snapshots_and_avoids_shuffle_when_ids_are_broadcast(
    spark, workspace, configure, monkeypatch, ids_are_few
):
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    if not ids_are_few:
        monkeypatch.setattr(snapshots, "MAX_BROADCAST_IDS", 0)
    tables = {
        "donor": create_df(
            spark, "site string, id int", [("a", n) for n in range(3000)]
        )
    }
    asset = Asset("sites", "donor", "site")
    snapshots.create_snapshots(
        workspace,
        tables,
        asset,
        create_df(spark, ROOT_SCHEMA, [(snapshot_id, "a") for snapshot_id in "STU"]),
    )
    shuffle_rows_before = rows_shuffled(spark)
    for snapshot_id in "ST":
        ids = create_df(spark, "snapshot_id string", [(snapshot_id,), (snapshot_id,)])
        assert collect_tuples(snapshots.count_stored_rows(workspace, ids)) == [
            (snapshot_id, "donor", 3000)
        ]
        assert snapshots.erase_snapshots(workspace, ids) == []
    assert collect_tuples(snapshots.count_stored_rows(workspace)) == [
        ("U", "donor", 3000)
    ]
    assert (rows_shuffled(spark) - shuffle_rows_before < 3000) == ids_are_few
    assert column(
        snapshots.read_snapshot(workspace, asset, "donor", "U"), "id"
    ) == list(range(3000))


def test_root_ids_are_numbered_in_native_type_order(spark):
    table = create_df(spark, "id int", [(10,), (9,), (9,), (None,), (100,)])
    roots = create_df(
        spark,
        ROOT_SCHEMA,
        [("S", "10"), ("S", "9"), ("S", "9"), ("T", "100"), ("T", None)],
    )
    assert collect_tuples(snapshots.number_root_ids(table, "id", roots)) == [
        ("S", 1, "9"),
        ("S", 2, "9"),
        ("S", 3, "10"),
        ("T", 1, "100"),
    ]


def test_catalog_lookups(spark):
    rows = [
        ("1", "Panel_A", None, at(2023, 1, 1)),
        ("2", "b", "a PANEL", at(2023, 1, 1)),
        ("3", "100%", None, at(2024, 1, 1)),
    ]
    catalog = create_df(
        spark,
        "snapshot_id string, snapshot_name string, description string, created_at timestamp",
        rows,
    )

    def search_ids(**filters):
        return column(snapshots.search_snapshots(catalog, **filters), "snapshot_id")

    assert (
        search_ids(text="pAnel"),
        search_ids(text="%"),
        search_ids(name="panel_a"),
        search_ids(name="b"),
    ) == (["1", "2"], ["3"], [], ["2"])
    assert search_ids(snapshot_id="3") == ["3"]
    assert collect_tuples(
        snapshots.paginate_catalog(catalog, offset=1, limit=1),
        "row_no",
        "snapshot_id",
        "total",
    ) == [(2, "1", 3)]


@pytest.mark.parametrize(
    "datatype, link", [("string", "hot"), ("array<string>", ["hot"])]
)
def test_skewed_join_key_is_distributed_across_tasks(spark, configure, datatype, link):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parents = create_df(
        spark,
        "snapshot_id string, family string",
        [(str(n), "hot") for n in range(400)],
    )
    children = create_df(
        spark, f"id int, family {datatype}", [(n, link) for n in range(500)]
    )
    joined_df = snapshots.follow(
        parents, children, Relationship("parent", "family", "child", "family")
    )
    assert joined_df.count() == 400 * 500 and max_task_row_fraction(joined_df) < 0.35


@pytest.mark.parametrize("families, size", [(100, 30), (1, 30_000)])
def test_family_summary_has_bounded_shuffle_bytes_per_row(
    spark, workspace, configure, families, size
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pedigree = spark.range(families * size).selectExpr(
        f"string(id DIV {size}) AS family_id",
        "concat('p', id) AS individual_id",
        f"if(id % {size} < 2, '0', concat('p', id - 1)) AS paternal_id",
        f"if(id % {size} < 2, '0', concat('p', id - 2)) AS maternal_id",
    )
    samples = pedigree.selectExpr("individual_id AS sample_id", "family_id")
    roots = samples.selectExpr("'S' AS snapshot_id", "sample_id AS root_value")
    snapshots.create_snapshots(
        workspace,
        {"sample_info": samples, "pedigree": pedigree},
        SAMPLE_PEDIGREE,
        roots,
    )
    catalog = create_df(
        spark, "snapshot_id string, snapshot_name string", [("S", "all")]
    )
    shuffle_bytes_before = bytes_shuffled(spark)
    summary = collect_tuples(
        summarize_families(workspace, catalog, samples.filter("sample_id <> 'p0'"))
    )
    assert summary == sorted(
        ("all", str(n), size, int(n == 0), size, size - 2) for n in range(families)
    )
    assert (bytes_shuffled(spark) - shuffle_bytes_before) / (families * size) < 140


def test_publish_query_and_retire_cohort_snapshot(spark, tmp_path, workspace):
    memberships = dict.fromkeys(["child", "twice", "absent"], ["A"])
    memberships |= {"father": ["A", "B"], "mother": ["A", None], "hidden": ["B"]}
    fields = {"super_population": "NRV", "notes": "old"}
    sample_ids = ["child", "father", "mother", "twice", "twice", "hidden"]
    data_dir = write_tables(
        tmp_path / "data",
        sample_docs=[
            {"root_id": name, "snapshot_ids": ids, **fields}
            for name, ids in memberships.items()
        ],
        sample_info=[{"sample_id": name, "family_id": "F"} for name in sample_ids],
        pedigree=[
            {
                "family_id": "F",
                "individual_id": "child",
                "paternal_id": "father",
                "maternal_id": "mother",
            }
        ]
        * 2,
        snapshots=[
            {"snapshot_id": name, "snapshot_name": name.lower()} for name in "AB"
        ],
        snapshot_roots=[("A", "child"), ("gone", "child")],
        policies=[
            ("datasnapshot", "A", "reader", ANALYST),
            ("dataset", "A", "steward", ANALYST),
        ],
    )
    with pytest.raises(ValueError, match="already"):
        publish_cohort_snapshot(spark, data_dir, workspace.root, snapshot_name="a")
    assert collect_tuples(
        publish_cohort_snapshot(spark, data_dir, workspace.root, snapshot_name="trio")
    ) == [
        ("absent", 0, 0, False, False),
        *((name, 1, 2, False, True) for name in ("child", "father", "mother")),
        ("twice", 2, 2, False, False),
    ]
    assert collect_tuples(workspace.quarantine("rejected_roots").read()) == [
        ("twice", "several rows")
    ]
    assert column(
        workspace.report("sample_pedigree_unmatched_roots").read(), "root_value"
    ) == ["absent"]

    catalog = workspace.table("snapshots").read()
    assert (
        column(
            snapshots.open_snapshot(workspace, catalog, "trio", "sample_info"),
            "sample_id",
        )
        == sample_ids[:5]
    )
    with pytest.raises(LookupError):
        snapshots.open_snapshot(workspace, catalog, "unknown", "sample_info")
    remaining_samples = create_df(spark, "sample_id string", [("child",)])
    assert collect_tuples(
        summarize_families(workspace, catalog, remaining_samples)
    ) == [("trio", "F", 4, 3, 1, 1)]

    (new_id,) = column(catalog.filter("snapshot_name = 'trio'"), "snapshot_id")
    outcomes = dict(
        collect_tuples(
            retire_snapshots(spark, data_dir, workspace.root, ["a"]),
            "root_id",
            "outcome",
        )
    )
    assert (outcomes["twice"], outcomes["mother"], outcomes["hidden"]) == (
        "deleted",
        "trimmed",
        "unchanged",
    )
    index = Index(spark, workspace.path("indexes/samples")).read()
    assert dict(
        collect_tuples(index.filter("notes = 'old'"), "root_id", "snapshot_ids")
    ) == {
        "child": [new_id],
        "father": ["B", new_id],
        "hidden": ["B"],
        "mother": [new_id],
    }
    assert column(workspace.table("snapshots").read(), "snapshot_name") == ["b", "trio"]
    assert set(column(workspace.table("snapshot_roots").read(), "snapshot_id")) == {
        new_id
    }
    assert collect_tuples(workspace.table("policies").read()) == [
        ("dataset", "A", "steward", ANALYST),
        ("datasnapshot", new_id, "reader", GUEST),
    ]
