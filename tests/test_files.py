"""Test file listing, bulk loading into the catalog, and directory lookups and checksums."""

import base64
import gzip
import hashlib
import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from cohortspark.operators import file_catalog, file_loads
from cohortspark.operators.file_catalog import PathLookup
from cohortspark.plans.files.catalog import lookup_snapshot_files
from cohortspark.plans.files.linking import with_lab_file_refs
from cohortspark.plans.files.loading import (
    bam_load_manifest,
    bulk_file_load,
    list_source_files,
    retry_failed_loads,
)
from cohortspark.plans.repository import ANALYST, BAM_SOURCE, INTAKE_BUCKET, SCHEMAS
from cohortspark.sources.listing import (
    list_bucket_objects,
    list_files,
    with_bodies,
    with_digests,
    write_files,
)
from cohortspark.sources.raw_files import StoredFiles
from cohortspark.sources.tables import StoredTable
from tests import brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    create_df,
    crash_at_call,
    collect_tuples,
    write_tables,
)
from tests.test_jobs import assert_job_matches_reference


def file(path: str, md5: str | None = None) -> dict:
    checksums = [
        None,
        {"checksum_type": "crc32c", "checksum": "00"},
        *([{"checksum_type": "md5", "checksum": md5}] if md5 else []),
    ]
    return {
        "file_id": f"id of {path}",
        "file_path": path,
        "size_bytes": 1,
        "checksums": checksums,
    }


def test_listing_includes_empty_hidden_and_nested_files(spark, tmp_path):
    matching_files = {
        "t/a.json": "é\r\n",
        "t/_empty.json": "",
        "t/.x/y=1/z [1]/%20 é/deep.tsv": "1\t2",
        "t/b.json/c.gz.tsv": "x",
    }
    excluded_files = {"t/a.JSON": "", "t/a.csv": "", "tt/a.json": "", "a.json": ""}
    root = str(tmp_path / "tree")
    files_df = create_df(
        spark,
        "relative_path string, body string",
        {**matching_files, **excluded_files}.items(),
    )
    write_files(files_df, root)
    listing_df = with_digests(
        list_files(spark, root, "t", ["*.json", "*.tsv"]), root, ["md5", "sha256"]
    )
    contents = {path: body.encode() for path, body in matching_files.items()}
    expected = [
        (
            path,
            len(data),
            hashlib.md5(data).hexdigest(),
            hashlib.sha256(data).hexdigest(),
        )
        for path, data in contents.items()
    ]
    assert collect_tuples(listing_df) == sorted(expected)
    assert list_files(spark, root).count() == len(matching_files) + len(excluded_files)
    assert list_files(spark, root, "absent").count() == 0
    with pytest.raises(FileExistsError):
        write_files(files_df, root)
    with pytest.raises(Exception, match="inside the folder"):
        write_files(
            create_df(spark, "relative_path string, body string", [("../outside", "")]),
            str(tmp_path / "other"),
        )


@pytest.mark.parametrize("read", [with_bodies, with_digests])
def test_single_directory_reads_are_distributed_across_partitions(
    spark, tmp_path, read
):
    for n in range(200):
        (tmp_path / f"{n}.bam").write_text(str(n))
    files_df = read(list_files(spark, str(tmp_path)), str(tmp_path))
    files_per_partition = Counter(
        column(files_df.withColumn("task", spark_partition_id()), "task")
    )
    assert (
        files_per_partition.total() == 200 and max(files_per_partition.values()) <= 50
    )


def test_listing_includes_object_names_that_are_invalid_paths(spark, tmp_path):
    names = [
        "tables//a.json",
        "tables/../../b.json",
        "tables/./~c.tsv",
        "tables/~/...json",
    ]
    names += [
        "tables/a.json",
        "tables/a.json/b.json",
        "tables/_x:%41+.json",
        f"tables/{'é' * 300}.json",
    ]
    objects = [
        {"source_path": INTAKE_BUCKET + name, "body": ""}
        for name in [*names, "tables/", "/tables/d.json"]
    ]
    listing_df = list_source_files(
        spark, write_tables(tmp_path, source_objects=objects)
    )
    assert column(listing_df, "relative_path") == sorted(names)


def test_manifest_supports_slicing_and_reports_names_without_extension(
    spark, tmp_path, workspace
):
    names = ["S3.bam", "S1.mapped.x.bam", "S2.bam.bai", "DONE"]
    data_dir = write_tables(
        tmp_path / "data",
        source_objects=[{"source_path": BAM_SOURCE + name} for name in names],
    )
    slice_df = bam_load_manifest(
        spark, data_dir, workspace.root, batch_size=2, first=2, last=1
    )
    assert collect_tuples(slice_df, "sample_id", "target_path", "line_no") == [
        ("S2", "/bam_files/S2.bam.bai", 2)
    ]
    assert column(workspace.report("names_without_dot").read(), "file_name") == ["DONE"]
    assert collect_tuples(
        bam_load_manifest(spark, data_dir, batch_size=2, first=50),
        "line_no",
        "batch_no",
    ) == [(2, 1), (3, 2)]


@pytest.fixture
def waiting(spark):
    requests = [
        ("j", "s", "/a"),
        ("j", "s", "b"),
        ("j", "s", "/c"),
        ("j", "s", "/old"),
        ("j", "s", "/e"),
        ("k", "s", "/e"),
        ("l", "gone", "/g"),
    ]
    rows = [
        {
            "line_id": n,
            "load_tag": "tag",
            "job_id": job,
            "source_path": source,
            "target_path": target,
        }
        for n, (job, source, target) in enumerate(requests)
    ]
    listing = [
        {
            "source_path": "s",
            "size_bytes": 5,
            "md5_base64": base64.b64encode(b"\xab" * 16).decode(),
        }
    ]
    tables = {
        "file_loads": rows,
        "source_objects": listing,
        "file_catalog": [file("/old")],
    }
    return [create_df(spark, SCHEMAS[name], rows) for name, rows in tables.items()]


@pytest.mark.parametrize("largest_top_k", [0, 1000])
@pytest.mark.parametrize(
    "max_failed, states", [(0, "sfnnnff"), (1, "sfsfnff"), (None, "sfsfsff")]
)
def test_load_job_stops_when_failure_limit_is_exceeded(
    waiting, monkeypatch, largest_top_k, max_failed, states
):
    monkeypatch.setattr(file_loads, "_LARGEST_TOP_K", largest_top_k)
    outcomes = collect_tuples(
        file_loads.resolve_load_outcomes(*waiting, max_failed),
        "line_id",
        "load_state",
        "error_code",
    )
    assert "".join(state[0] for _, state, _ in outcomes) == states
    assert [outcomes[n][2] for n in (0, 1, 5, 6)] == [
        None,
        "bad_target",
        "target_exists",
        "missing_source",
    ]


def test_bulk_load_is_idempotent_after_crash(waiting, workspace):
    requests_df, listing_df, catalog_df = waiting
    loader = file_loads.BulkLoader(
        workspace.table("catalog"), workspace.table("results")
    )
    loader.catalog.create(catalog_df)
    with crash_at_call(StoredTable, "append", 1), pytest.raises(SimulatedCrash):
        loader.run(requests_df, listing_df)
    assert column(loader.catalog.read(), "file_path") == ["/old"]
    first_run, second_run = (
        collect_tuples(loader.run(requests_df, listing_df)) for _ in range(2)
    )
    assert (
        first_run == second_run and len(first_run) == loader.results.read().count() == 7
    )
    assert collect_tuples(loader.catalog.read(), "file_path", "size_bytes") == [
        ("/a", 5),
        ("/old", 1),
    ]
    assert column(loader.catalog.read().filter("size_bytes = 5"), "checksums") == [
        [{"checksum_type": "md5", "checksum": "ab" * 16}]
    ]


def test_control_file_loads_files_from_local_directory(spark, tmp_path, workspace):
    (tmp_path / "bucket").mkdir()
    (tmp_path / "bucket/a.bam").write_bytes(b"reads")
    requests = [
        {
            "sourcePath": f"{tmp_path}/bucket/{name}",
            "targetPath": f"/{name}",
            "description": "first",
        }
        for name in ("a.bam", "absent.bam")
    ]
    # The last two lines are synthetic malformed records.
    (tmp_path / "control.json").write_text(
        "\n".join([*map(json.dumps, requests), "{}", '{"sourcePath":'])
    )
    loader = file_loads.BulkLoader(
        workspace.table("catalog"), workspace.table("results")
    )
    loader.catalog.declare(create_df(spark, SCHEMAS["file_catalog"], []).schema)
    listing_df = list_bucket_objects(spark, f"{tmp_path}/bucket")
    summary_df = loader.run_control_files(
        str(tmp_path / "control.json"), listing_df, "tag", max_failed=3
    )

    assert collect_tuples(summary_df) == [
        ("tag", f"file:{tmp_path}/control.json", 4, 1, 3, 0, 5, 2, "missing_source")
    ]
    errors = [
        error
        for _, error in collect_tuples(loader.results.read(), "line_no", "error_code")
    ]
    assert errors == [None, "missing_source", "bad_line", "bad_line"]
    md5 = {"checksum_type": "md5", "checksum": hashlib.md5(b"reads").hexdigest()}
    catalog_rows = collect_tuples(
        loader.catalog.read(), "file_path", "size_bytes", "checksums", "description"
    )
    assert catalog_rows == [("/a.bam", 5, [md5], "first")]


@pytest.mark.parametrize(
    "job, state", [(bulk_file_load, "not_tried"), (retry_failed_loads, "failed")]
)
def test_incremental_load_processes_new_requests_without_duplicating_files(
    spark, tmp_path, workspace, job, state
):
    def run_load(name: str, *requests: tuple[int, str, str]) -> list[tuple]:
        common = {"load_state": state, "source_path": "s"}
        rows = [
            {
                "line_id": n,
                "load_tag": tag,
                "job_id": tag,
                "target_path": path,
                **common,
            }
            for n, tag, path in requests
        ]
        listing = [{"source_path": "s", "size_bytes": 1}]
        data_dir = write_tables(
            tmp_path / name, file_loads=rows, source_objects=listing
        )
        return collect_tuples(
            job(spark, data_dir, workspace.root), "line_id", "load_state"
        )

    assert run_load("first", (5, "j", "/a")) == [(5, "succeeded")]
    second_run = run_load("second", (1, "k", "/a"), (5, "j", "/a"), (6, "j", "/b"))
    assert second_run == [(1, "failed"), (5, "succeeded"), (6, "succeeded")]
    assert column(workspace.table("file_catalog").read(), "file_path") == ["/a", "/b"]


def test_file_lookup_is_scoped_to_snapshot_and_requires_reader_role(spark, tmp_path):
    md5_by_path = {
        "/bam_files/a.bam": "aa",
        "/bam_files/a.d/x": "bb",
        "/bam_files/a.e/y": None,
        "/bam_files/b.bam": "cc",
    }
    data_dir = write_tables(
        tmp_path,
        snapshots=[{"snapshot_id": name, "asset_name": "sample_bam"} for name in "ST"],
        snapshot_roots=[("S", "a"), ("T", "b")],
        sample_info=[{"sample_id": name} for name in "ab"],
        file_catalog=[file(*entry) for entry in md5_by_path.items()],
        policies=[
            ("datasnapshot", "S", "reader", ANALYST),
            ("datasnapshot", "T", "steward", ANALYST),
        ],
    )
    assert_job_matches_reference(spark, "lookup_snapshot_files", data_dir)
    result_df = lookup_snapshot_files(
        spark,
        data_dir,
        snapshot_id="S",
        path="/bam_files",
        file_id="id of /bam_files/b.bam",
    )
    assert collect_tuples(result_df, "object_path", "size_bytes") == [("/bam_files", 3)]
    with pytest.raises(PermissionError):
        lookup_snapshot_files(spark, data_dir, snapshot_id="T", path="/")


def test_lookups_match_whole_path_segments(spark):
    catalog_df = create_df(
        spark, SCHEMAS["file_catalog"], [file("/a/b/c"), file("/a/d"), file("/ab")]
    )
    result_df = file_catalog.lookup_paths(
        catalog_df,
        {
            "a": PathLookup("/a/", 1),
            "file": PathLookup("/ab", -1),
            "none": PathLookup("/a/b/c/x"),
        },
    )
    assert collect_tuples(
        result_df, "request_name", "object_path", "file_type", "levels_down"
    ) == [
        ("a", "/a", "directory", 0),
        ("a", "/a/b", "directory", 1),
        ("a", "/a/d", "file", 1),
        ("file", "/ab", "file", 0),
    ]


def test_directory_checksum_is_hash_of_sorted_child_checksums(spark):
    catalog_df = create_df(
        spark,
        SCHEMAS["file_catalog"],
        [file("/a", "72794b6d"), file("/b", "5e089d29"), file("/c/unhashed")],
    )
    assert collect_tuples(file_catalog.compute_directory_checksums(catalog_df)) == [
        ("/", 2, "d1e304fe6e1551623cfd3b919e1d6077")
    ]
    assert (
        file_catalog.compute_directory_checksums(
            catalog_df.filter("file_path = '/c/unhashed'")
        ).count()
        == 0
    )


@pytest.mark.parametrize("max_joined", [3, 1000])
def test_streamed_checksums_for_large_directories_match_reference(spark, max_joined):
    rng = random.Random(4)
    directories = ["", "/hot", "/hot", "/hot", "/a", "/b", "/c", "/a/é é"]
    files = [
        file(
            f"{rng.choice(directories)}/{n}",
            rng.choice(["0000aa", f"000{rng.randrange(4096):03x}"]),
        )
        for n in range(300)
    ]
    files.append(file("/deep" * 11, "ff"))
    checksums_df = file_catalog.compute_directory_checksums(
        create_df(spark, SCHEMAS["file_catalog"], files), max_joined
    )
    assert_same_rows(checksums_df, brute_force.directory_checksums(files))


def test_file_ref_is_updated_only_when_record_id_matches_file_name(spark):
    id_prefix = "aggregated_alignment_file_alignment_post_processing_"
    paths = [
        "/aggregated_aln_07.bam",
        f"/{id_prefix}7",
        "/aggregated_aln_08.bam.bai",
        "/plain",
        "/sub/deep",
    ]
    ids = [f"{id_prefix}7", f"{id_prefix}8", "plain", "deep", None]
    records_df = create_df(
        spark,
        "n int, record_id string, file_ref string",
        [(n, record_id, "old") for n, record_id in enumerate(ids)],
    )
    updated_df = with_lab_file_refs(
        records_df, create_df(spark, SCHEMAS["file_catalog"], map(file, paths))
    )
    assert [row[2] for row in collect_tuples(updated_df)] == [
        f"id of {paths[0]}",
        "old",
        "id of /plain",
        "old",
        "old",
    ]


def test_small_files_are_packed_into_partitions_without_changing_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    bodies = {f"{n}.json": f"\ufeff{n}\r\n\n\u00e9\rb\r".encode() for n in range(300)}
    expected = {f"{n}.json": [str(n), "\u00e9\rb"] for n in range(300)}
    bodies |= {
        "empty": b"",
        "_hidden": b"h\n",
        "packed.gz": gzip.compress(b"p\nq"),
        "[large] %20": b"x" * (2 << 20),
    }
    expected |= {
        "_hidden": ["h"],
        "packed.gz": ["p", "q"],
        "[large] %20": ["x" * (2 << 20)],
    }
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    lines_df = StoredFiles(spark, str(tmp_path)).lines()
    lines_by_file = {}
    for path, _, text in collect_tuples(lines_df):
        lines_by_file.setdefault(path.removeprefix(f"file:{tmp_path}/"), []).append(
            text
        )
    assert lines_by_file == expected
    assert len(set(collect_tuples(lines_df.select(spark_partition_id())))) < 20
