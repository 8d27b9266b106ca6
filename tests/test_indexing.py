"""Tests for document building and index maintenance."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit, upper

from cohortspark.model import FLOAT, INTEGER, STRING
from cohortspark.operators import indexing, lookups
from cohortspark.operators.access import filter_visible_documents
from cohortspark.operators.documents import (
    column_builder,
    json_builder,
    provenance_builder,
)
from cohortspark.operators.index import Index, dump_documents
from cohortspark.operators.mapping import compare_fields, keyword, text
from cohortspark.operators.search import search_written
from cohortspark.plans.indexing.documents import index_with_custom_builder
from cohortspark.plans.indexing.maintenance import (
    SampleIndexJob,
    delete_documents,
    extend_index_fields,
    put_documents,
)
from cohortspark.plans.indexing.snapshots import (
    index_snapshots_keep,
    index_snapshots_replace,
    resume_indexing,
)
from cohortspark.plans.repository import ANALYST
from cohortspark.plans.search.cohorts import search_stored_index
from cohortspark.plans.search.ranking import rank_bm25
from tests.support import (
    at,
    column,
    executed_plan,
    create_df,
    create_policies_df,
    read_rows,
    rows_scanned,
    rows_shuffled,
    collect_tuples,
    write_tables,
    count_rows_per_write,
)

NOW = at(2025, 1, 1)
INDEX_SCHEMA = "root_id string, snapshot_ids array<string>"


@pytest.fixture
def run(spark):
    """Return a function that indexes snapshots F (older) and G (newer), which share the root ID ``both``."""
    catalog_df = create_df(
        spark,
        "snapshot_id string, snapshot_name string, data_project string, created_at timestamp",
        [
            ("G", "newer", None, at(2024, 1, 1)),
            ("F", "older", "project", at(2023, 1, 1)),
        ],
    )
    root_ids = {
        "F": ["both", "both", "f", "twice", "absent", None],
        "G": ["both", "g"],
        "gone": ["f"],
    }
    roots_df = create_df(
        spark,
        "snapshot_id string, root_value string",
        [(name, root) for name in root_ids for root in root_ids[name]],
    )
    source_df = create_df(
        spark,
        "id string, n int",
        [("both", 1), ("f", 2), ("g", 3), ("twice", 4), ("twice", 4), (None, 5)],
    )

    def index_snapshots(existing=(), builder=None, **options):
        index_df = (
            existing
            if hasattr(existing, "schema")
            else create_df(spark, INDEX_SCHEMA, existing)
        )
        return indexing.index_snapshots(
            index_df, catalog_df, roots_df, source_df, "id", builder, **options
        )

    return index_snapshots


@pytest.mark.parametrize(
    "options, shared, seen_through_f",
    [
        ({"update": False}, (["F", "G"], "older"), ["both", "f"]),
        ({"update": True}, (["G"], "newer"), ["f"]),
        (
            {"update": True, "keep_membership": True},
            (["F", "G"], "newer"),
            ["both", "f"],
        ),
    ],
)
def test_indexes_shared_root_in_each_update_mode(
    spark, run, options, shared, seen_through_f
):
    result = run(builder=provenance_builder(NOW), **options)
    documents = collect_tuples(
        result.documents, "root_id", "snapshot_ids", "snapshot_name"
    )
    assert documents == [
        ("both", *shared),
        ("f", ["F"], "older"),
        ("g", ["G"], "newer"),
    ]
    assert (
        column(
            filter_visible_documents(
                result.documents, create_policies_df(spark, ann=["F"]), "ann"
            ),
            "root_id",
        )
        == seen_through_f
    )
    assert collect_tuples(result.rejected) == [
        ("absent", "no row"),
        ("twice", "several rows"),
    ]

    first_run_df = run(
        builder=provenance_builder(NOW), snapshot_names=["older"], **options
    ).documents
    second_run_df = run(
        first_run_df, provenance_builder(NOW), snapshot_names=["newer"], **options
    ).documents
    assert collect_tuples(second_run_df) == collect_tuples(result.documents)


def test_update_disabled_builds_only_new_roots_and_writes_only_changes(run):
    def build_document(root_id, *snapshot_fields):
        return json.dumps({"n": {"g": 7}[root_id]})

    existing_rows = [("both", ["X", None, "G", "X"]), ("f", ["F"]), ("twice", None)]
    result = run(
        existing_rows, json_builder(build_document, {"n": INTEGER}), update=False
    )
    changed_rows = [("both", ["X", None, "G", "X", "F"], None), ("g", ["G"], 7)]
    assert collect_tuples(result.changed) == changed_rows
    assert collect_tuples(result.documents) == [
        changed_rows[0],
        ("f", ["F"], None),
        changed_rows[1],
        ("twice", None, None),
    ]


def test_failed_build_leaves_existing_document_unchanged(run):
    # The blank and truncated outputs are synthetic.
    outputs = {"both": " ", "f": '{"n": ', "g": '{"n": 1}'}
    result = run(
        [("both", ["X"])],
        json_builder(
            lambda root_id, *snapshot_fields: outputs[root_id], {"n": INTEGER}
        ),
    )
    assert collect_tuples(result.documents) == [("both", ["X"], None), ("g", ["G"], 1)]
    assert {("both", "empty_output"), ("f", "invalid_output")} < set(
        collect_tuples(result.rejected)
    )


def test_default_builder_adds_only_creation_timestamp(spark, run, data_root):
    assert run().documents.columns == ["root_id", "snapshot_ids", "date_created"]
    assert set(
        column(run(builder=column_builder([], NOW, "millis")).documents, "date_created")
    ) == {1_735_689_600_000}
    result_df = index_with_custom_builder(
        spark, str(data_root / "sf0.001"), builder=None
    )
    assert set(
        collect_tuples(result_df, "outcome", "snapshot_name", "created_millis")
    ) == {("built", None, 1_735_689_600_000)}


def test_joins_catalog_only_when_builder_requires_it(run):
    assert "_data_project" in executed_plan(
        run(builder=provenance_builder(NOW)).changed
    )
    assert "_snapshot_id#" not in executed_plan(
        run(builder=column_builder(["n"], NOW)).changed
    )


def test_rejects_unknown_snapshots_duplicate_documents_and_reserved_columns(run):
    with pytest.raises(LookupError, match="missing"):
        run(snapshot_names=["older", "missing"])
    with pytest.raises(ValueError, match="several documents"):
        run([("f", []), ("f", [])])
    with pytest.raises(ValueError, match="cannot set"):
        run(builder=column_builder([array(lit("public")).alias("Snapshot_IDs")], NOW))


def test_stored_index_preserves_mapping_across_updates(spark, tmp_path):
    index = Index(spark, tmp_path).create({"depth": keyword(FLOAT), "notes": text()})
    with pytest.raises(FileExistsError):
        index.create({})
    assert list(index.mapping()) == ["depth", "notes", "root_id", "snapshot_ids"]

    index.put(
        create_df(
            spark,
            "root_id int, snapshot_ids string, depth int, notes string",
            [(1, "A", 3, "Hello, World"), (2, None, 4, "x")],
        )
    )
    index.put(
        create_df(spark, "root_id string, colour string", [("2", "red"), ("3", "blue")])
    )
    index.delete(create_df(spark, "root_id string", [("3",), ("3",), ("9",), (None,)]))
    index.add_fields({"email": keyword(), "notes": text()})
    assert collect_tuples(
        index.read(),
        "root_id",
        "snapshot_ids",
        "depth",
        "_tokens_notes",
        "colour",
        "email",
    ) == [
        ("1", ["A"], 3.0, ["hello", "world"], None, None),
        ("2", None, None, None, "red", None),
    ]
    assert {
        ("colour", "unmapped", False, 1),
        ("email", "keyword", False, 0),
        ("root_id", "keyword", True, 2),
    } < set(collect_tuples(index.show()))
    assert column(dump_documents(index.read(), 1), "root_id") == ["1"]
    with pytest.raises(TypeError):
        index.add_fields({"depth": keyword(STRING)})
    with pytest.raises(TypeError):
        index.put(create_df(spark, "root_id string, colour int", []))


def test_fetch_by_id_prunes_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lookups, "ROW_GROUP_BYTES", 32 << 10)
    documents_df = spark.range(100_000).selectExpr(
        "string(id * 7919 % 100000 * 2) AS root_id", "md5(string(id)) AS notes"
    )
    index = Index(spark, tmp_path).create({}, documents_df)
    index.put(
        documents_df.filter("root_id LIKE '%4'").withColumn("notes", upper("notes"))
    )
    index.delete(create_df(spark, "root_id string", [("20000",)]))

    def fetch_with_scan_count(ids) -> tuple[list[str], int]:
        scanned_before = rows_scanned(spark)
        return column(index.fetch(ids), "root_id"), rows_scanned(spark) - scanned_before

    lookup_ids = [str(n) for n in range(0, 200_000, 20_000)] + ["14", "5554"]
    found_ids, scan_count = fetch_with_scan_count(lookup_ids)
    assert found_ids == sorted(set(lookup_ids) - {"20000"}) and 0 < scan_count < 15_000
    # Odd IDs fall within the row groups' min/max ranges, so only the Bloom filters can exclude them.
    found_ids, scan_count = fetch_with_scan_count(
        [str(n) for n in range(1, 200_000, 40_000)]
    )
    assert found_ids == [] and scan_count < 1000
    join_keys = lookups.LookupKeys(
        create_df(spark, "root_id string", [("14",), ("14",), ("1",), (None,)]),
        "root_id",
        max_inline=1,
    )
    assert fetch_with_scan_count(join_keys)[0] == ["14"]


def test_reconcile_shuffles_documents_instead_of_exploded_memberships(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot_ids = [f"s{n:02d}" for n in range(50)]
    root_ids = [f"r{n:03d}" for n in range(200)]
    index_rows = [
        *((root_id, [*snapshot_ids, None, "s00"], 1) for root_id in root_ids[2:]),
        ("r001", snapshot_ids, None),
        (None, snapshot_ids, 1),
    ]
    index_df = create_df(
        spark,
        "root_id string, snapshot_ids array<string>, n int",
        [*index_rows, index_rows[0], ("r000", None, 1)],
    )
    catalog_df = create_df(
        spark,
        "snapshot_id string, created_at timestamp",
        [(snapshot_id, NOW) for snapshot_id in snapshot_ids],
    )
    roots_df = create_df(
        spark,
        "snapshot_id string, root_value string",
        [
            (snapshot_id, root_id)
            for snapshot_id in snapshot_ids
            for root_id in root_ids
        ],
    )
    source_df = create_df(
        spark,
        "id string, n int",
        [(root_id, 1) for root_id in [*root_ids, "r199", None]],
    )
    shuffled_before = rows_shuffled(spark)
    audit_rows = collect_tuples(
        indexing.reconcile(index_df, catalog_df, roots_df, source_df, "id", ["n"])
    )
    assert audit_rows == [
        (snapshot_id, 200, 201, 1, 2, 1, "r199", False) for snapshot_id in snapshot_ids
    ]
    assert rows_shuffled(spark) - shuffled_before < 1.5 * len(snapshot_ids) * len(
        root_ids
    )


def test_infers_new_fields_and_type_conflicts_from_json_bodies(spark, tmp_path):
    index = Index(spark, tmp_path).create(
        {"depth": keyword(FLOAT)}, create_df(spark, INDEX_SCHEMA, [("old", [])])
    )
    bodies = [
        '{"depth": "deep", "Depth": 1, "a.b": [], "_x": {"y": 1}, "gone": null}',
        '{"slot": 1, "a.b": 1, "a.b": []}',
        '{"slot": "A"}',
        "[]",
        None,
    ]
    bodies = create_df(spark, "body string", [(body,) for body in bodies])
    comparison_df = compare_fields(index.read(), index.open_types(), bodies)
    assert collect_tuples(comparison_df) == [
        ("Depth", 1, ["number"], "added"),
        ("_x", 1, ["object"], "added"),
        ("a.b", 2, ["array"], "added"),
        ("depth", 1, ["string"], "conflict"),
        ("gone", 0, [], "skipped"),
        ("slot", 2, ["number", "string"], "conflict"),
    ]
    index.add_seen_fields(comparison_df)
    index.write(index.read())
    added_fields = ["Depth", "_x", "a.b"]
    assert collect_tuples(
        index.read(added_fields), "root_id", "open_Depth", "_x", "`a.b`"
    ) == [("old", None, None, None)]
    updated_comparison_df = compare_fields(index.read(), index.open_types(), bodies)
    assert (
        column(updated_comparison_df.filter("outcome = 'existing'"), "field_name")
        == added_fields
    )


def put(event_seq: int, root_id: str | None, body: dict | list) -> dict:
    return {
        "event_seq": event_seq,
        "event_kind": "put",
        "root_id": root_id,
        "snapshot_id": "S",
        "body": json.dumps(body),
    }


def test_adds_and_populates_large_number_of_fields(spark, tmp_path, workspace):
    body = {f"field{n}": n for n in range(1500)} | {"tags": ["a", "b"]}
    data_dir = write_tables(
        tmp_path / "data",
        sample_docs=[{"root_id": "old"}],
        index_events=[put(1, "new", body)],
    )
    assert column(extend_index_fields(spark, data_dir, workspace.root), "outcome") == [
        "added"
    ] * len(body)
    put_documents(spark, data_dir, workspace.root)
    documents_df = Index(spark, workspace.path("indexes/samples")).read(
        ["field1499", "tags"]
    )
    assert collect_tuples(documents_df, "root_id", "field1499", "tags") == [
        ("new", 1499.0, ["a", "b"]),
        ("old", None, None),
    ]


@pytest.fixture
def small_change(spark, tmp_path, workspace):
    """Write a 50-document index and input tables with a three-root snapshot, two put events and a delete event."""
    documents = [
        {"root_id": str(n), "snapshot_ids": ["S"], "notes": "blood" if n < 3 else None}
        for n in range(50)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        sample_docs=documents,
        sample_info=[{"sample_id": str(n)} for n in range(60)],
        snapshots=[
            {
                "snapshot_id": "T",
                "snapshot_name": "three",
                "asset_name": "sample_bam",
                "created_at": NOW,
            }
        ],
        snapshot_roots=[("T", "10"), ("T", "11"), ("T", "55")],
        index_events=[
            put(1, "new", {"notes": "Blood!"}),
            put(2, "0", {}),
            {"event_seq": 3, "event_kind": "delete", "root_id": "1"},
        ],
        policies=[("datasnapshot", "S", "reader", ANALYST)],
    )
    SampleIndexJob(spark, data_dir, workspace.root).written_index()
    return data_dir


def test_quarantine_write_failure_leaves_index_unchanged(
    spark, small_change, workspace
):
    Path(workspace.path("quarantine")).touch()
    for job in (
        index_snapshots_replace,
        index_snapshots_keep,
        put_documents,
        search_stored_index,
    ):
        with pytest.raises(Exception, match="quarantine"):
            job(spark, small_change, workspace.root)
    assert count_rows_per_write(workspace.path("indexes/samples")) == [50]


def test_writes_only_changed_documents_and_skips_noop_writes(
    spark, small_change, workspace
):
    for job in (
        index_snapshots_replace,
        resume_indexing,
        delete_documents,
        delete_documents,
    ):
        job(spark, small_change, workspace.root)
    assert count_rows_per_write(workspace.path("indexes/samples")) == [50, 3, 1]


def test_search_reflects_index_updates_and_uses_stored_tokens(
    spark, small_change, workspace
):
    index_path = workspace.path("indexes/samples")
    assert column(rank_bm25(spark, small_change, index_path=index_path), "root_id") == [
        "0",
        "1",
        "2",
    ]
    put_documents(spark, small_change, workspace.root)
    delete_documents(spark, small_change, workspace.root)
    hits_df = rank_bm25(spark, small_change, index_path=index_path)
    assert column(hits_df, "root_id") == ["2", "new"]
    assert "lower(" not in executed_plan(hits_df) and "lower(" in executed_plan(
        rank_bm25(spark, small_change)
    )
    assert column(
        search_written(index_path, create_policies_df(spark, ann=["S"]), "ann").total,
        "doc_count",
    ) == [50]
    with pytest.raises(FileNotFoundError):
        search_written(
            workspace.path("indexes/unknown"), create_policies_df(spark), "ann"
        )


@pytest.mark.parametrize("job", [index_snapshots_keep, index_snapshots_replace])
def test_indexing_job_is_idempotent(spark, data_root, tmp_path, job):
    first_run, second_run = (
        collect_tuples(job(spark, str(data_root / "sf0.001"), str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run


def test_resumed_indexing_matches_uninterrupted_run(spark, data_root, workspace):
    data_dir = str(data_root / "sf0.001")
    assert resume_indexing(spark, data_dir, workspace.root).count() > 0
    assert resume_indexing(spark, data_dir, workspace.root).count() == 0
    expected_df = index_snapshots_keep(spark, data_dir)
    assert collect_tuples(
        Index(spark, workspace.path("indexes/samples")).read(), *expected_df.columns
    ) == collect_tuples(expected_df)


def test_delete_reports_removed_document_count(spark, data_root, workspace):
    data_dir = str(data_root / "sf0.001")
    remaining_count = delete_documents(spark, data_dir, workspace.root).count()
    report = workspace.report("deleted_documents")
    assert column(report.read(), "removed") == [
        len(read_rows(data_dir, "sample_docs")) - remaining_count
    ]
    assert delete_documents(spark, data_dir, workspace.root).count() == remaining_count
    assert column(report.read(), "removed") == [0]
