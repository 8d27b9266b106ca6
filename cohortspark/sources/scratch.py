"""Truncate lineage by materializing DataFrames to shared storage, where they survive executor loss."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cohortspark.sources.folders import Folder, new_shared_folder

_scratch_dirs_by_application: dict[str, str] = {}
# A Spark local property, so the scope applies to one thread and to the concurrent actions that it launches.
_SCOPE_KEY = "cohortspark.scratch"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. Files last until the :func:`scratch_scope` or application ends."""
    spark = rows.sparkSession
    path = f"{_get_scratch_dir(spark)}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized, metrics = materialize_measured(rows, rows_written=count("*"))
    return materialized, metrics["rows_written"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit."""
    sc = spark.sparkContext
    folder = Folder(spark, _get_scratch_dir(spark)) / uuid.uuid4().hex
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    sc.setLocalProperty(_SCOPE_KEY, folder.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_KEY, outer_scope)
        folder.remove_if_own()


def _get_scratch_dir(spark: SparkSession) -> str:
    if scope_dir := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        return scope_dir
    app_id = spark.sparkContext.applicationId
    if app_id not in _scratch_dirs_by_application:
        _scratch_dirs_by_application[app_id] = new_shared_folder(
            spark, "scratch", temporary=True
        ).path
    return _scratch_dirs_by_application[app_id]
