"""Tests for table writes, exports and shared scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cohortspark.sources import folders, tables
from cohortspark.sources.scratch import materialize, materialize_with_count
from cohortspark.sources.tables import IdempotencyKey
from tests.support import at, create_df, collect_tuples, count_rows_per_write


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    failing_df = spark.range(9).select(
        when(col("id") < 8, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
    assert collect_tuples(table.read()) == [(0,), (1,), (2,)]
    assert (
        collect_tuples(table.replace(table.read().filter("id > 0")))
        == collect_tuples(table.read())
        == [(1,), (2,)]
    )


def test_upserts_appends_and_deletes_apply_in_order_across_compactions(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = workspace.table("pairs")
    schema = "k string, v int, _deleted boolean"
    table.upsert(
        create_df(spark, schema, [("a", 1, False), ("b", 1, None), ("c", 1, True)]),
        ["k"],
        IdempotencyKey("feed", 0),
    )
    table.append(create_df(spark, "k string, v int", [("a", 2), ("d", 2)]))
    previous_df = table.read()
    table.upsert(
        create_df(spark, schema, [("a", 3, False), ("b", None, True)]),
        ["k"],
        IdempotencyKey("feed", 1),
    )
    assert collect_tuples(table.read()) == [("a", 3), ("d", 2)]
    table.upsert(
        create_df(spark, schema, [("b", 4, False)]), ["k"], IdempotencyKey("feed", 2)
    )
    table.upsert(
        create_df(spark, schema, [("b", 5, False)]), ["k"], IdempotencyKey("feed", 1)
    )
    assert collect_tuples(table.read()) == [("a", 3), ("b", 4), ("d", 2)]
    assert collect_tuples(previous_df) == [("a", 1), ("a", 2), ("b", 1), ("d", 2)]
    with pytest.raises(ValueError, match="keyed"):
        table.upsert(table.read(), ["v"])


def test_small_upserts_do_not_rewrite_base_files(spark, workspace):
    table = workspace.table("large")
    table.replace(spark.range(1000).withColumn("version", lit(0)))
    for version in range(1, 41):
        changes = [(version % 25, version, version == 20)]
        table.upsert(
            create_df(spark, "id long, version int, _deleted boolean", changes), ["id"]
        )
    assert max(count_rows_per_write(table.folder.path)[1:]) <= 25
    expected = dict.fromkeys(range(1000), 0) | {
        version % 25: version for version in range(1, 41)
    }
    assert collect_tuples(table.read()) == [
        row for row in expected.items() if row[0] != 20
    ]


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, workspace):
    table = workspace.table("growing")
    table.append(create_df(spark, "a int", [(1,)]))
    table.append(create_df(spark, "b string", [("x",)]))
    assert collect_tuples(table.read()) == [(None, "x"), (1, None)]
    with pytest.raises(TypeError, match="cannot become"):
        table.append(create_df(spark, "a string", []))


def test_export_round_trip_preserves_values(spark, workspace):
    rows = [
        (None, None, None, None),
        ("", [], 1e-300, at(1969, 12, 31, 23, 59, 59, 999999)),
        (
            'two\r\nlines "é" \\ 样本  ',
            ["b", None, "a"],
            0.1 + 0.2,
            at(2024, 4, 6, 14, 30, 0, 1),
        ),
    ]
    exported_df = workspace.export(
        "odd",
        create_df(
            spark, "text string, list array<string>, x double, time timestamp", rows
        ),
    )
    assert collect_tuples(exported_df) == rows
    lines = collect_tuples(spark.read.text(workspace.path("exports/odd/000001")))
    assert ('{"text":null,"list":null,"x":null,"time":null}',) in lines


def test_numbered_subfolders_sort_descending_with_special_characters_in_path(
    spark, tmp_path
):
    root = tmp_path / "7, 8 é%20"
    folder = folders.Folder(spark, str(root))
    assert folder.numbered() == []
    root.mkdir()
    assert folder.numbered() == [] and folder.next_number() == "000001"
    for name in ("000002", "1000000", "999999", "notes, 3", "4.draft"):
        (root / name).mkdir()
    assert (
        folder.numbered() == ["1000000", "999999", "000002"]
        and folder.next_number() == "1000001"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(5))
    checkpoint_dir = folders.Folder(spark, spark.conf.get("spark.checkpoint.dir"))
    assert count == 5 and all(
        checkpoint_dir.qualified().partition(":")[2] in path
        for path in materialized_df.inputFiles()
    )
    assert materialize_with_count(spark.range(5).filter("false"))[1] == 0
    assert materialize(spark.range(0).withColumn("part", lit(1)), ["part"]).count() == 0


def test_removes_only_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    root = folders.Folder(spark, str(tmp_path))
    root.start("own").write_note("note", "text")
    with pytest.raises(FileExistsError):
        root.start("earlier")
    assert [
        folder.remove_if_own() for folder in (root, root / "earlier", root / "own")
    ] == [False, False, True]
    assert root.names() == ["earlier"]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_shared_folder(
            SimpleNamespace(sparkContext=context, conf={}), "scratch"
        )
