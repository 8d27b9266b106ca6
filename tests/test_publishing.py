"""Tests for snapshot name claims, creation from requests, and deletion. The invalid requests are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortspark.operators import snapshots
from cohortspark.operators.clauses import term
from cohortspark.operators.snapshot_requests import claim_names, read_requests
from cohortspark.plans.access.policies import revoke_access
from cohortspark.plans.repository import (
    ANALYST,
    GUEST,
    SAMPLE_BAM,
    SAMPLE_PEDIGREE,
    SCHEMAS,
    Repository,
)
from cohortspark.plans.snapshots.cutting import create_pedigree_snapshots
from cohortspark.plans.snapshots.lifecycle import (
    create_requested_snapshots,
    delete_snapshots,
    publish_cohort_snapshot,
    retire_snapshots,
)
from cohortspark.sources import folders
from tests.support import (
    SimulatedCrash,
    column,
    list_local_files,
    create_df,
    inline_files,
    crash_before_commit,
    collect_tuples,
    write_tables,
)

UNAUTHORIZED_USER = "intruder@lab.example"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    memberships = {"a": ["A", "B"], "b": ["A"], "c": ["B", None]}
    return write_tables(
        tmp_path_factory.mktemp("data"),
        sample_docs=[
            {"root_id": name, "snapshot_ids": ids, "super_population": "NRV"}
            for name, ids in memberships.items()
        ],
        sample_info=[
            {"sample_id": name, "family_id": "F"}
            for name in ("a", "b", "c", "new", "twice", "twice")
        ],
        pedigree=[{"family_id": "F", "individual_id": "a"}],
        lab_records=[{"record_id": "donor1", "record_kind": "donor"}],
        snapshots=[
            {
                "snapshot_id": n,
                "snapshot_name": f"old_{n}",
                "asset_name": "sample_pedigree",
            }
            for n in "AB"
        ],
        snapshot_roots=[("A", "a"), ("A", "b"), ("B", "a"), ("B", "c")],
        policies=[
            ("datasnapshot", "A", "reader", ANALYST),
            ("dataset", "A", "steward", ANALYST),
        ],
    )


def make_request(
    request_id: str, name, roots=("a",), asset: str = "sample_pedigree", **fields
) -> dict:
    contents = [{"assetSpec": {"assetName": asset, "rootValues": roots}}]
    return {"id": request_id, "name": name, "contents": contents} | fields


def get_claim_outcomes(workspace, *lines: dict | str) -> dict[str, str]:
    body = "\n".join(
        line if isinstance(line, str) else json.dumps(line) for line in lines
    )
    requests = read_requests(inline_files(workspace.spark, body), one_per_line=True)
    catalog = create_df(
        workspace.spark, SCHEMAS["snapshots"], [{"snapshot_name": "listed"}]
    )
    return dict(
        collect_tuples(
            claim_names(workspace, catalog, requests, ["sample_pedigree"]),
            "request_id",
            "outcome",
        )
    )


def read_stored_snapshot_ids(workspace) -> set[str]:
    files = Path(workspace.path("tables/snapshot_tables")).rglob("*.parquet")
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return {row["snapshot_id"] for row in rows if not row["_deleted"]}


def test_earliest_valid_request_claims_name(workspace):
    invalid_names = [None, "", "_a", "a b", "é", "a\n", "x" * 64]
    bad_requests = [
        make_request("numbers", "n", [1]),
        make_request("no roots", "n", None),
        make_request("unknown asset", "n", asset="other"),
        make_request("one reader", "n", readers=GUEST),
        make_request("no zone", "n", submittedAt="2024-01-01T00:00:00"),
        make_request("two sources", "n", contents=make_request("", "")["contents"] * 2),
        *(make_request("parts differ", name) for name in ("n", "m")),
    ]
    outcomes = get_claim_outcomes(
        workspace,
        *(make_request(f"invalid {n}", name) for n, name in enumerate(invalid_names)),
        *bad_requests,
        '{"id": "cut off", "name": "n"',
        make_request("a undated", "n"),
        make_request("b later", "n", submittedAt="2024-01-01T00:30:00Z"),
        *(
            make_request(request_id, "n", submittedAt="2024-01-01T01:00:00+01:00")
            for request_id in ("d tied", "c first")
        ),
        make_request("other case", "N"),
        make_request("longest", "9" * 63, []),
        make_request("in the catalog", "listed"),
    )
    (fallback_id,) = (
        request_id for request_id in outcomes if request_id.startswith("0#")
    )
    assert outcomes == {
        **{f"invalid {n}": "invalid_name" for n in range(len(invalid_names))},
        **dict.fromkeys(
            [fallback_id, *(request["id"] for request in bad_requests)], "bad_request"
        ),
        **dict.fromkeys(
            ["a undated", "b later", "d tied", "in the catalog"], "name_taken"
        ),
        **dict.fromkeys(["c first", "other case", "longest"], "created"),
    }


def test_claim_is_reusable_only_by_same_request(workspace):
    assert get_claim_outcomes(
        workspace, make_request("r", "n", ["a", "b"], readers=["x"])
    ) == {"r": "created"}
    files_before = list_local_files(workspace.root)
    assert get_claim_outcomes(
        workspace,
        make_request("r", "n", ["b", None, "b"]),
        make_request("r", "n", readers=["x"]),
    ) == {"r": "created"}
    conflicting_requests = make_request(
        "r", "n", ["a"], readers=["b", "x"]
    ), make_request("q", "n", ["a", "b"], readers=["x"])
    assert get_claim_outcomes(workspace, *conflicting_requests) == {
        "q": "name_taken",
        "r": "name_taken",
    }
    assert list_local_files(workspace.root) == files_before


def test_creates_snapshots_from_request_files_and_rerun_preserves_revocations(
    spark, data_dir, workspace, tmp_path
):
    requests_dir = tmp_path / "requests"
    requests_dir.mkdir()
    source_contents = [{"source": {"assetName": "sample_bam"}, "rootValues": ["new"]}]
    requests = [
        make_request(
            "1",
            "family",
            ["a", "new", "twice", "absent"],
            readers=[GUEST, ANALYST, GUEST],
            description="é",
        ),
        make_request("2", "reads", contents=source_contents),
        make_request("3", "donors", ["donor1"], "donor_libraries"),
        make_request("4", "family", ["c"], readers=[UNAUTHORIZED_USER]),
    ]
    for request in requests:
        (requests_dir / f"{request['id']}.json").write_text(
            json.dumps(request, indent=2)
        )

    def run() -> list[tuple]:
        return collect_tuples(
            create_requested_snapshots(
                spark, data_dir, workspace.root, requests_path=str(requests_dir)
            )
        )

    expected = [
        ("1", "family", "created", 4, 1, [ANALYST, GUEST], 2),
        ("2", "reads", "created", 1, 0, [], 1),
        ("3", "donors", "created", 0, 0, [], 0),
        ("4", "family", "name_taken", None, None, None, None),
    ]
    assert run() == expected
    repository = Repository(spark, data_dir, workspace.root)
    assert ("family", "é") in collect_tuples(
        repository["snapshots"], "snapshot_name", "description"
    )
    assert UNAUTHORIZED_USER not in column(repository["policies"], "member_email")
    assert (
        snapshots.open_snapshot(
            workspace, repository["snapshots"], "donors", "donor"
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="taken"):
        publish_cohort_snapshot(spark, data_dir, workspace.root, snapshot_name="family")

    revoke_access(
        spark, data_dir, workspace.root, snapshot_names=["family"], members=[GUEST]
    )
    files_before = list_local_files(workspace.path("tables"))
    assert (
        run() == [(*expected[0][:5], [ANALYST], 2), *expected[1:]]
        and list_local_files(workspace.path("tables")) == files_before
    )


def test_publish_recovers_from_crash_at_any_write_and_rejects_conflicting_requests(
    spark, data_dir, workspace
):
    def publish(**overrides):
        return publish_cohort_snapshot(
            spark, data_dir, workspace.root, **{"snapshot_name": "cohort"} | overrides
        )

    def assert_rejected(**overrides):
        files_before = list_local_files(workspace.root)
        with pytest.raises(ValueError, match="snapshot name"):
            publish(**overrides)
        assert list_local_files(workspace.root) == files_before

    repository = Repository(spark, data_dir, workspace.root)
    for table in [
        "snapshot_claims",
        "snapshot_roots/000002",
        "pedigree",
        "policies",
        "snapshots/000002",
        "samples",
    ]:
        with crash_before_commit(table), pytest.raises(SimulatedCrash):
            publish()
        assert not repository.index.exists()
        if table == "pedigree":
            assert_rejected(member=UNAUTHORIZED_USER, readers=[UNAUTHORIZED_USER])
    assert collect_tuples(publish(), "root_id", "sample_rows", "seen_after") == [
        ("a", 1, True),
        ("b", 1, True),
    ]
    assert [
        repository[name].count() for name in ("snapshots", "snapshot_roots", "policies")
    ] == [3, 6, 3]

    assert_rejected(member=UNAUTHORIZED_USER, readers=[UNAUTHORIZED_USER])
    assert_rejected(readers=[GUEST, UNAUTHORIZED_USER])
    assert_rejected(query=term("root_id", "a"))
    assert_rejected(asset=SAMPLE_BAM)
    assert_rejected(snapshot_name="_hidden")


def test_delete_recovers_from_crashes_and_removes_all_snapshot_data(
    spark, data_dir, workspace, configure
):
    # Force a single partition directory so that both snapshots share data files.
    configure({"spark.sql.shuffle.partitions": "2"})
    retained_rows = collect_tuples(
        create_pedigree_snapshots(spark, data_dir, workspace.root).filter(
            "snapshot_id = 'B'"
        )
    )
    for table in ["snapshot_roots/000002", "sample_info", "samples"]:
        with crash_before_commit(table), pytest.raises(SimulatedCrash):
            delete_snapshots(spark, data_dir, workspace.root, snapshot_ids=["A"])
    outcomes = delete_snapshots(
        spark, data_dir, workspace.root, snapshot_ids=["A", "A", "unknown"]
    )
    assert collect_tuples(outcomes) == [
        ("A", "deleted", 3),
        ("unknown", "not_found", None),
    ]

    assert (
        read_stored_snapshot_ids(workspace) == {"B"}
        and workspace.report("files_to_remove").read().isEmpty()
    )
    assert sum(column(snapshots.count_stored_rows(workspace), "row_count")) == len(
        retained_rows
    )
    assert column(
        snapshots.read_snapshot(workspace, SAMPLE_PEDIGREE, "sample_info", "B"),
        "sample_id",
    ) == ["a", "c"]
    repository = Repository(spark, data_dir, workspace.root)
    with pytest.raises(LookupError, match="deleted"):
        snapshots.open_snapshot(
            workspace, repository.given("snapshots"), "old_A", "pedigree"
        )
    assert column(repository["snapshots"], "snapshot_id") * 2 == column(
        repository["snapshot_roots"], "snapshot_id"
    )
    assert collect_tuples(repository["policies"]) == [
        ("dataset", "A", "steward", ANALYST)
    ]
    assert collect_tuples(repository.documents(), "root_id", "snapshot_ids") == [
        ("a", ["B"]),
        ("c", ["B", None]),
    ]


def test_delete_reports_files_from_previous_run_without_removing_them(
    spark, data_dir, workspace, monkeypatch
):
    create_pedigree_snapshots(spark, data_dir, workspace.root)
    retire_snapshots(spark, data_dir, workspace.root, ["old_A"])
    assert column(
        snapshots.read_snapshots(workspace, SAMPLE_PEDIGREE, "pedigree"), "snapshot_id"
    ) == ["B"]
    assert get_claim_outcomes(workspace, make_request("again", "old_A")) == {
        "again": "name_taken"
    }

    monkeypatch.setattr(folders, "_started", set())
    files_before = list_local_files(workspace.root)
    assert collect_tuples(
        delete_snapshots(spark, data_dir, workspace.root, snapshot_ids=["A"])
    ) == [("A", "deleted", 3)]
    assert files_before < list_local_files(workspace.root)
    for path in column(workspace.report("files_to_remove").read(), "file_path"):
        Path(path).unlink()
    assert read_stored_snapshot_ids(workspace) == {"B"}
    assert collect_tuples(snapshots.count_stored_rows(workspace)) == [
        ("B", "pedigree", 1),
        ("B", "sample_info", 2),
    ]
