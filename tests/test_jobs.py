"""Compare jobs with their SQL or brute-force reference implementations on a dirty copy of the generated tables."""

import inspect

import pytest

from cohortspark.__main__ import main
from cohortspark.jobs import discover_jobs, equivalent_sql
from tests import brute_force
from tests.roughen import write_dirty_dataset
from tests.support import assert_matches_sql, assert_same_rows, read_rows

JOBS = discover_jobs()
EXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if equivalent_sql(job) or hasattr(brute_force, name)
]


def assert_job_matches_reference(spark, name: str, data_dir: str, **job_kwargs) -> None:
    actual_df = JOBS[name](spark, data_dir, **job_kwargs)
    if sql := equivalent_sql(JOBS[name]):
        assert_matches_sql(actual_df, sql, data_dir)
    else:
        reference_fn = getattr(brute_force, name)
        assert_same_rows(
            actual_df,
            reference_fn(
                *(
                    read_rows(data_dir, table)
                    for table in inspect.signature(reference_fn).parameters
                )
            ),
        )


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    return write_dirty_dataset(
        str(data_root / "sf0.01"), tmp_path_factory.mktemp("roughened")
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_returns_expected_rows(spark, data_dir, name):
    assert_job_matches_reference(spark, name, data_dir)


def test_cli_runs_job_with_arguments(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr("cohortspark.__main__.create_session", lambda name: spark)
    main(
        [
            "rank_bm25",
            str(data_root / "sf0.001"),
            "--output-dir",
            str(tmp_path),
            "--set",
            "size=3",
            "--set",
            "text=blood",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "results/rank_bm25/000001")).count() == 3
    with pytest.raises(SystemExit):
        main(["rank_bm25", str(data_root / "sf0.001"), "--set", "colour=red"])
