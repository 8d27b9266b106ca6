"""Tests for table loading and cleaning. The malformed records are synthetic."""

import json
import math
from pathlib import Path

import pytest

from cohortspark.model import FLOAT, INTEGER, STRING, TIMESTAMP, Table, array_of
from cohortspark.operators import cleaning
from cohortspark.operators.loading import get_latest_versions, load_table, merge_loads
from cohortspark.plans.ingest.dataset import (
    FILE_DIRECTORIES,
    STEPS,
    ingest_whole_dataset,
)
from cohortspark.plans.ingest.tables import copy_table_through_json, upsert_sample_json
from cohortspark.plans.repository import INTAKE_BUCKET, Repository
from cohortspark.sources.json_formats import JsonLines
from cohortspark.sources.tables import IdempotencyKey, StoredTable
from cohortspark.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    at,
    column,
    create_df,
    inline_files,
    read_rows,
    crash_at_call,
    crash_before_commit,
    collect_tuples,
    write_tables,
    count_rows_per_write,
)

PAIR_TABLE = Table("pair", {"name": STRING, "n": INTEGER}, primary_key=["name"])


def test_file_exceeding_max_bad_records_is_rejected_and_reported(workspace, tmp_path):
    input_dir = tmp_path / "intake"
    input_dir.mkdir()
    (input_dir / "a.json").write_text('{"name": "a", "n": 1}\n{"n": "one"}\n')
    (input_dir / "b.json").write_text('{"name": "b", "n": 2}\n{"name":\n[]\n')
    (input_dir / "c.json").touch()
    load_table(workspace, PAIR_TABLE, str(input_dir), JsonLines(), max_bad_records=1)

    loaded_df = workspace.table("pair").read()
    assert collect_tuples(loaded_df, "name", "n") == [("a", 1)]
    assert column(loaded_df, "_load_tag")[0].startswith("load-at-20")
    report = collect_tuples(
        workspace.report("pair").read(),
        "source_path",
        "row_count",
        "bad_row_count",
        "accepted",
    )
    assert [row[1:] for row in report] == [(1, 1, True), (1, 2, False), (0, 0, True)]
    assert column(workspace.quarantine("pair").read(), "text") == [
        "[]",
        '{"n": "one"}',
        '{"name":',
    ]


def test_load_appends_unless_idempotency_key_is_reused(spark, workspace):
    files = inline_files(spark, '{"name": "a"}')
    for load_tag, idempotency_key in [
        ("first", None),
        ("second", IdempotencyKey("night")),
        ("third", IdempotencyKey("night")),
    ]:
        load_table(
            workspace,
            PAIR_TABLE,
            files,
            JsonLines(),
            load_tag=load_tag,
            progress=idempotency_key,
        )
    assert column(workspace.table("pair").read(), "_load_tag") == ["first", "second"]


def test_upsert_replaces_by_key_and_rejects_null_and_duplicate_keys(spark, workspace):
    load_table(
        workspace,
        PAIR_TABLE,
        inline_files(spark, '{"name": "a", "n": 1}\n{"name": "b", "n": 2}'),
        JsonLines(),
    )
    files = inline_files(
        spark,
        '{"name": "a"}\n{"name": "b", "n": 3}\n{"n": 5}',
        '{"name": "b", "n": 4}\n{"name": "c", "n": 6}',
    )
    load_table(
        workspace, PAIR_TABLE, files, JsonLines(), "upsert", max_bad_records=None
    )
    assert collect_tuples(workspace.table("pair").read(), "name", "n") == [
        ("a", None),
        ("b", 2),
        ("c", 6),
    ]
    assert column(workspace.quarantine("pair").read(), "reason") == [
        "null key",
        "repeated key",
        "repeated key",
    ]


def test_rejects_invalid_load_options_and_column_names(spark, workspace):
    with pytest.raises(ValueError, match="strategy"):
        load_table(workspace, PAIR_TABLE, inline_files(spark), JsonLines(), "overwrite")
    with pytest.raises(ValueError, match="primary key"):
        load_table(
            workspace,
            Table("plain", PAIR_TABLE.columns),
            inline_files(spark),
            JsonLines(),
            "upsert",
        )
    for columns in ({"_hidden": STRING}, {"a b": STRING}, {"a": STRING, "A": STRING}):
        with pytest.raises(ValueError):
            Table("table", columns)


def test_merges_many_out_of_order_loads_and_recovers_from_crash(spark, workspace):
    rows = [("a", f"load-{n:03d}", n) for n in range(200)]
    rows += [
        ("b", "load-000", 0),
        ("b", "load-003", 3),
        ("b", "load-003", 3),
        (None, "load-001", 1),
    ]
    loads_df = create_df(
        spark, "id string, load_tag string, n int", [*rows, ("c", "load-004", None)]
    )
    table = workspace.table("records")
    quarantine = workspace.quarantine("records")
    unchanged_rows = [("b", "load-000", 0, 1), ("c", "load-004", None, 1)]

    merge_loads(
        table,
        quarantine,
        loads_df.filter("load_tag < 'load-012' OR load_tag = 'load-150'"),
        ["id"],
    )
    with crash_before_commit("tables/records"), pytest.raises(SimulatedCrash):
        merge_loads(table, quarantine, loads_df, ["id"])
    assert collect_tuples(get_latest_versions(table.read(), ["id"])) == [
        ("a", "load-150", 150, 13),
        *unchanged_rows,
    ]
    for _ in range(2):
        assert collect_tuples(merge_loads(table, quarantine, loads_df, ["id"])) == [
            ("a", "load-199", 199, 200),
            *unchanged_rows,
        ]
    assert collect_tuples(
        get_latest_versions(table.read(), ["id"], as_of="load-011")
    ) == [("a", "load-011", 11, 12), *unchanged_rows]
    assert collect_tuples(quarantine.read(), "id", "reason") == [
        (None, "null key"),
        ("b", "repeated key"),
        ("b", "repeated key"),
    ]
    # Each row is written once, excluding the write that crashed before commit.
    assert count_rows_per_write(table.folder.path) == [15, 187, 187, 0]


def test_dataset_ingest_resumes_without_duplicate_loads(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path)
    with pytest.raises(ValueError, match="not finished"):
        ingest_whole_dataset(spark, data_dir, output_dir, steps=["link_files"])
    with crash_at_call(StoredTable, "append", 5), pytest.raises(SimulatedCrash):
        ingest_whole_dataset(spark, data_dir, output_dir)
    journal_df = ingest_whole_dataset(spark, data_dir, output_dir)
    assert collect_tuples(
        ingest_whole_dataset(spark, data_dir, output_dir)
    ) == collect_tuples(journal_df)
    assert set(column(journal_df, "step_name")) == set(STEPS)

    workspace = Workspace(spark, output_dir)
    source_objects = read_rows(data_dir, "source_objects")
    row_counts = dict(
        collect_tuples(
            journal_df.filter("step_name = 'load_tables'"), "table_name", "row_count"
        )
    )
    assert row_counts == {
        name: workspace.table(name).read().count() for name in row_counts
    }
    assert row_counts["pedigree"] == len(
        list(brute_force.ingest_pedigree_csv(source_objects))
    )
    assert row_counts["sample_info"] == len(
        list(brute_force.ingest_sample_json(source_objects))
    )

    catalog = collect_tuples(
        workspace.table("file_catalog").read(), "file_path", "file_id"
    )
    assert len(dict(catalog)) == len(catalog) > len(read_rows(data_dir, "file_catalog"))
    bam_names = [
        row["source_path"].partition("/bam/")[2]
        for row in source_objects
        if row["body"] is None
    ]
    links = collect_tuples(
        workspace.table("bam_file").read(), "bam_file_path", "bam_file_ref"
    )
    assert {f"/bam_files/{name}" for name in bam_names if name} <= set(
        dict(links)
    ) and set(links) <= set(catalog)


def test_cleaning_normalizes_headers_values_and_types(spark):
    raw_df = create_df(
        spark,
        "`Case ID` string, `# Genes` string, `Depth.mm` string, Code string, Empty string",
        [(" a\t", " 47 ", "1", "12d", ""), ("null cell", "'--", "2.5", "7", "null")],
    )
    cleaned_df = cleaning.coerce_numbers(
        cleaning.clean_cells(cleaning.normalize_headers(raw_df))
    )
    assert cleaned_df.dtypes == [
        ("CaseID", "string"),
        ("Genes", "bigint"),
        ("Depth.mm", "double"),
        ("Code", "string"),
        ("Empty", "string"),
    ]
    assert collect_tuples(cleaned_df) == [
        ("a\t", 47, 1.0, "12d", None),
        ("null cell", None, 2.5, "7", None),
    ]


def test_conform_to_schema_matches_columns_case_insensitively(spark):
    raw_df = create_df(
        spark,
        "AGE string, Created string, tags array<int>, extra int",
        [("30", "2018-04-09 18:50:31 UTC", [1], 0)],
    )
    table = Table(
        "donor",
        {
            "age": FLOAT,
            "created": TIMESTAMP,
            "tags": array_of(STRING),
            "absent": INTEGER,
        },
    )
    assert collect_tuples(cleaning.conform_to_schema(raw_df, table)) == [
        (30.0, at(2018, 4, 9, 18, 50, 31), ["1"], None)
    ]


def test_flatten_drops_parent_columns_and_excluded_fields(spark):
    samples = [{"id": "a", "portions": [1]}, None, {"id": "b", "portions": []}]
    cases_df = create_df(
        spark,
        "case_id int, samples array<struct<id: string, portions: array<int>>>",
        [(1, samples), (2, []), (3, None)],
    )
    assert collect_tuples(
        cleaning.flatten_records(cases_df, "samples", drop=["portions"])
    ) == [("a",), ("b",)]


def test_read_delimited_infers_columns_and_rejects_headerless_files(spark):
    without_headers = [f"case {n}\t{n}\nmore\t1" for n in range(6000)]
    with_headers = [
        "Case ID\t# Genes\na\t 1\tsurplus\n\nshort",
        "Depth\tgenes\t\n2.5\t7\t",
        "",
    ]
    files = inline_files(spark, *with_headers, *without_headers)
    raw_df, rejected_df = cleaning.read_delimited(files)
    assert rejected_df.count() == len(without_headers) and (
        "3",
        "case 0\t0",
        "holds a value",
    ) in collect_tuples(rejected_df)
    assert raw_df.columns == ["Case ID", "Depth", "# Genes", "genes"]
    normalized_df = cleaning.normalize_headers(raw_df)
    assert normalized_df.columns == ["CaseID", "Depth", "Genes"]
    assert collect_tuples(normalized_df) == [
        (None, "2.5", "7"),
        ("a", None, " 1"),
        ("short", None, None),
    ]


def test_read_delimited_detects_headers_per_file(spark):
    with_headers = ["id\tn\na\t1", "id\tn\nb\t2\nid\tn", "donor\tsex\nd\tfemale"]
    without_headers = ["e\tmale\nf\tmale", "g\t2024-02-29", "h\t'--", " \t\ni\tj"]
    raw_df, rejected_df = cleaning.read_delimited(
        inline_files(spark, *with_headers, *without_headers)
    )
    assert raw_df.columns == ["donor", "id", "n", "sex"] and (
        "d",
        None,
        None,
        "female",
    ) in collect_tuples(raw_df)
    assert dict(collect_tuples(rejected_df, "source_path", "reason")) == {
        "3": "a name recurs in its column",
        "4": "holds a value",
        "5": "holds a value",
        "6": "no names",
    }
    numeric_header_files = inline_files(spark, "site\t2023\t2024\nnorth\t1\t2")
    assert cleaning.read_delimited(numeric_header_files, assume_headers=True)[
        0
    ].columns == ["site", "2023", "2024"]
    with pytest.raises(ValueError, match="different headers"):
        cleaning.read_delimited(
            numeric_header_files, assume_headers=True, max_columns=2
        )


def test_codes_with_leading_zeros_remain_strings(spark):
    raw_df = create_df(
        spark, "code string, n string", [("007", "0"), ("07", "0.5"), ("7", "-0.25")]
    )
    typed_df = cleaning.coerce_numbers(raw_df)
    assert collect_tuples(typed_df) == [("007", 0.0), ("07", 0.5), ("7", -0.25)]


def test_loads_hidden_files_but_skips_spark_marker_files(workspace, tmp_path):
    input_dir = tmp_path / "_in [1]"
    data_files = [
        "a.json",
        "_b.json",
        ".c.json",
        "_d/e+ é%20.json",
        "_f=1/g.json",
        "_metadata.json",
        "_metadata/h.json",
    ]
    for name in [*data_files, "_SUCCESS", ".other.json.crc", "_temporary/0/part"]:
        path = input_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"name": name}))
    result = load_table(workspace, PAIR_TABLE, str(input_dir), JsonLines())
    assert dict(collect_tuples(result.rows, "name", "_source_path")) == {
        name: f"file:{input_dir / name}" for name in data_files
    }
    assert column(result.report, "row_count") == [1] * len(data_files)
    assert column(
        load_table(workspace, PAIR_TABLE, str(input_dir / "_b.json"), JsonLines()).rows,
        "name",
    ) == ["_b.json"]


@pytest.mark.parametrize("blocked", ["quarantine", "reports"])
def test_quarantine_or_report_write_failure_leaves_table_unchanged(
    spark, workspace, blocked
):
    workspace.table("pair").declare(PAIR_TABLE.schema)
    Path(workspace.path(blocked)).touch()
    with pytest.raises(Exception, match=blocked):
        load_table(
            workspace, PAIR_TABLE, inline_files(spark, '{"name": "a"}'), JsonLines()
        )
    assert collect_tuples(workspace.table("pair").read()) == []


def test_upsert_keeps_record_from_latest_accepted_file(spark, tmp_path, workspace):
    bodies = [
        '{"Sample": "a", "Gender": "late"}',
        '{"Sample": "a"}\n{"Sample": "b"}',
        '{"Sample": "b"}\n{"Sample": "b"}\n{}',
    ]
    files = [
        {
            "source_path": f"file{n}",
            "target_table": "sample_info",
            "updated_at": at(2023, 1, day),
            "body": body,
        }
        for n, (day, body) in enumerate(zip([2, 1, 3], bodies))
    ]
    samples = [
        {"sample_id": sample_id, "gender": "old"}
        for sample_id in ("a", "a", None, "c", "c")
    ]
    data_dir = write_tables(
        tmp_path / "data", source_objects=files, sample_info=samples
    )
    result_df = upsert_sample_json(spark, data_dir, workspace.root)
    assert collect_tuples(result_df, "sample_id", "gender", "source_path") == [
        (None, "old", None),
        ("a", "late", "file0"),
        ("b", None, "file1"),
        ("c", "old", None),
        ("c", "old", None),
    ]
    assert column(workspace.quarantine("sample_info").read(), "reason") == [
        "null key",
        "repeated key",
        "repeated key",
    ]
    report = collect_tuples(
        workspace.report("sample_info").read(),
        "source_path",
        "row_count",
        "bad_row_count",
        "accepted",
    )
    assert report == [
        ("file0", 1, 0, True),
        ("file1", 2, 0, True),
        ("file2", 0, 3, False),
    ]


def test_ingest_applies_directory_mapping_and_reports_unmapped_files(
    spark, tmp_path, workspace
):
    paths = ["bam/a.bam", "scans/b.png", "scans/raw/c.txt", "elsewhere/d"]
    source_objects = [
        {"source_path": INTAKE_BUCKET + path, "size_bytes": 1} for path in paths
    ]
    source_objects[2]["body"] = "x"
    directory_mapping = FILE_DIRECTORIES | {
        INTAKE_BUCKET + "scans/": "/scans/",
        INTAKE_BUCKET + "scans/raw/": "/raw/",
    }
    data_dir = write_tables(tmp_path / "data", source_objects=source_objects)
    journal_df = ingest_whole_dataset(
        spark, data_dir, workspace.root, file_directories=directory_mapping
    )
    catalog_df = workspace.table("file_catalog").read()
    assert column(catalog_df, "file_path") == [
        "/bam_files/a.bam",
        "/raw/c.txt",
        "/scans/b.png",
    ]
    assert column(workspace.report("unplaced_objects").read(), "source_path") == [
        INTAKE_BUCKET + "elsewhere/d"
    ]
    assert ("unplaced_objects", 0, 1) in collect_tuples(
        journal_df, "table_name", "row_count", "bad_row_count"
    )


def test_json_round_trip_preserves_timestamps_non_finite_floats_and_null_elements(
    spark, tmp_path, workspace
):
    timestamp = at(2023, 1, 2, 3, 4, 5, 678901)
    tables = {
        "snapshots": [{"snapshot_id": "s", "created_at": timestamp}],
        "lab_records": [{"aliases": ["a", None], "modified_at": timestamp}, {}],
        "sample_info": [{"ebv_coverage": math.nan, "total_lc_sequence": -math.inf}],
    }
    repository = Repository(spark, write_tables(tmp_path / "data", **tables))
    for table_name in tables:
        copied_df = copy_table_through_json(
            spark, tmp_path / "data", workspace.root, table_name
        )
        assert repr(collect_tuples(copied_df)) == repr(
            collect_tuples(repository[table_name])
        )


def test_json_copy_fails_on_malformed_export(spark, tmp_path, workspace, monkeypatch):
    def write_truncated_export(df, path):
        create_df(
            spark, "line string", [('{"sample_id": "a"}',), ('{"sample_id": "b',)]
        ).write.text(path)

    monkeypatch.setattr(
        "cohortspark.sources.workspace.export_ndjson", write_truncated_export
    )
    with pytest.raises(Exception, match="MALFORMED"):
        copy_table_through_json(spark, write_tables(tmp_path / "data"), workspace.root)
    assert not workspace.table("sample_info").exists()
