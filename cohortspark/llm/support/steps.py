"""Helpers for bounding disk and memory usage in text-heavy pipeline steps."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from cohortspark.sources.scratch import materialize_measured

ARROW_BATCH_BYTES = "8m"
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size, since tokens use several times the memory of their text. Does not affect results.

    Evaluation is lazy, so the config must remain set. A value already set on the session is not overridden.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, ARROW_BATCH_BYTES)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage so it survives executor loss, and clean up its shuffle files."""
    return materialize_with_count(df)[0]


def materialize_with_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, restricted to rows matching ``condition`` if given."""
    materialized, metrics = materialize_with_metrics(
        df, count=count("*") if condition is None else count_if(condition)
    )
    return materialized, metrics["count"]


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` during the write."""
    with shuffles_freed(df.sparkSession):
        return materialize_measured(df, **metrics)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block, so each action's files are removed as soon as it finishes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
