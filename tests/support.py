"""Helpers for building small inputs and comparing results."""

import itertools
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.plans.repository import SCHEMAS
from cohortspark.sources.folders import Folder
from cohortspark.sources.raw_files import InlineFiles


def at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def _to_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def inline_files(spark: SparkSession, *bodies: str | None) -> InlineFiles:
    """Create inline files with the given contents, using each file's index as its source path."""
    return InlineFiles(
        create_df(
            spark,
            "source_path string, body string",
            [(str(n), body) for n, body in enumerate(bodies)],
        )
    )


def create_policies_df(
    spark: SparkSession,
    others: Iterable[tuple] = (),
    **snapshots_by_member: Iterable[str],
) -> DataFrame:
    """Create policies granting each member read access to their snapshots, plus any rows in ``others``."""
    grants = [
        ("datasnapshot", snapshot, "reader", member)
        for member in snapshots_by_member
        for snapshot in snapshots_by_member[member]
    ]
    return create_df(spark, SCHEMAS["policies"], [*grants, *others])


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_at_call(target_class: type, method_name: str, call_number: int):
    """Patch a method so that the given call (1-based) raises :class:`SimulatedCrash` instead of running."""
    original = getattr(target_class, method_name)
    call_counter = itertools.count(1)

    def maybe_crash(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedCrash
        return original(*args, **kwargs)

    return mock.patch.object(target_class, method_name, maybe_crash)


def crash_before_commit(name: str):
    """Patch writes to crash just before committing to a table or index whose path contains ``name``."""
    original = Folder.write_note

    def maybe_crash(folder, *args):
        if f"/{name}/" in f"{folder.path}/":
            raise SimulatedCrash
        original(folder, *args)

    return mock.patch.object(Folder, "write_note", maybe_crash)


def list_local_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def rows_scanned(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by all tasks in the session."""
    return _get_task_counter(spark, "recordsRead")


def rows_shuffled(spark: SparkSession) -> int:
    return _get_task_counter(spark, "shuffleRecordsWritten")


def bytes_shuffled(spark: SparkSession) -> int:
    return _get_task_counter(spark, "shuffleBytesWritten")


def _get_task_counter(spark: SparkSession, name: str) -> int:
    executor_source = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(name).getCount()


def write_tables(folder: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write a data repository as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def count_rows_per_write(folder: str) -> list[int]:
    """Return the on-disk row count of each write to a table, oldest first."""
    version_dirs = sorted(
        path for path in Path(folder).iterdir() if path.name.isdecimal()
    )
    return [
        sum(pq.read_metadata(file).num_rows for file in version_dir.rglob("*.parquet"))
        for version_dir in version_dirs
    ]


def max_task_row_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))),
        key=_sort_key,
    )


def column(df: DataFrame, name: str) -> list:
    return [value for (value,) in collect_tuples(df, name)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: Iterable[Mapping]
) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = sorted(
        collect_dicts(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(
            left, right
        ), f"\n   found {left}\nexpected {right}\n({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows and expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"\n   found {_get_column_types(actual)}\nexpected {_get_column_types(expected)}"
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including changes made by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("<")[0].partition("[")[0])
        for field in table.schema
    ]


def _row_sort_key(row: Mapping) -> tuple:
    """Return a key that compares floats last, so rounding errors cannot reorder rows that differ in other columns."""
    values = [row[name] for name in sorted(row)]
    return _sort_key(
        [None if isinstance(value, float) else value for value in values]
    ), _sort_key(values)


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (Mapping, list, tuple)):
        return (
            1,
            [
                _sort_key(item)
                for item in (value.values() if isinstance(value, Mapping) else value)
            ],
        )
    return (1, value)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, Mapping) and isinstance(right, Mapping):
        return left.keys() == right.keys() and all(
            _values_equal(left[name], right[name]) for name in left
        )
    return left == right
