"""Build search documents from table rows.

A builder takes a DataFrame with one row per document and adds a ``_body`` struct column containing
the document's fields. The input has the root table's columns plus ``_root_id``, ``_snapshot_id``,
``_snapshot_name`` and ``_data_project``. A builder that can fail on individual documents also adds
an ``_error`` column, which is null on success.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import DataType

from cohortspark.functions.times import date_created_column
from cohortspark.model import SYSTEM_FIELDS, Table
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshots import get_requested_roots
from cohortspark.session import get_shuffle_partitions
from cohortspark.sources.json_formats import NOT_BLANK, JsonObjects

Builder = Callable[[DataFrame], DataFrame]

EMPTY_OUTPUT = "empty_output"
INVALID_OUTPUT = "invalid_output"


def minimal_builder(now: datetime) -> Builder:
    """Return the default builder, whose documents contain only their creation time."""
    return column_builder([], now)


def column_builder(
    columns: Sequence[str | Column], now: datetime, time_style: str = "timestamp"
) -> Builder:
    """Return a builder that selects the given columns or expressions from the root row and adds the creation time."""
    return lambda df: df.withColumn(
        "_body", struct(date_created_column(now, time_style), *columns)
    )


def provenance_builder(now: datetime) -> Builder:
    """Return a builder that records each document's source root and snapshot."""
    columns = [
        col("_root_id").alias("root_row_id"),
        col("_snapshot_id").alias("snapshot_id"),
        col("_snapshot_name").alias("snapshot_name"),
        col("_data_project").alias("snapshot_data_project"),
    ]
    return column_builder(columns, now, "text")


def json_builder(
    func: Callable[[str, str, str, str | None], str | None],
    fields: Mapping[str, DataType],
) -> Builder:
    """Return a builder that parses ``fields`` from the JSON object returned by ``func``.

    The function runs on the executors over Arrow batches and receives the root id, snapshot id,
    snapshot name and data project. Empty or invalid output fails only the affected document.
    """

    def generate_json(
        root_id: pd.Series, snapshot_id: pd.Series, name: pd.Series, project: pd.Series
    ) -> pd.Series:
        return pd.Series(map(func, root_id, snapshot_id, name, project), dtype=object)

    def build(df: DataFrame) -> DataFrame:
        # Mark the UDF as nondeterministic so the optimizer never evaluates it twice for the same document.
        json_udf = pandas_udf(generate_json, "string").asNondeterministic()
        # The function may be slow, so repartition for full parallelism even when the input is small.
        repartitioned_df = _drop_root_columns(df).repartition(
            get_shuffle_partitions(df.sparkSession), "_snapshot_id", "_root_id"
        )
        json_df = repartitioned_df.withColumn(
            "_text",
            json_udf("_root_id", "_snapshot_id", "_snapshot_name", "_data_project"),
        )
        parsed_df = JsonObjects().parse_texts(json_df, Table("document", fields))
        error = when(col("_text").rlike(NOT_BLANK), INVALID_OUTPUT).when(
            isnotnull("_error"), EMPTY_OUTPUT
        )
        body = when(isnull("_error"), struct(*fields))
        return parsed_df.withColumns({"_body": body, "_error": error}).drop(*fields)

    return build


def run_builder(builder: Builder, df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply a builder to a DataFrame with ``_root_id`` and ``_snapshot_id`` columns.

    Builders must not set system fields, since that would let them grant access to their documents.
    """
    # Grouping tells the optimizer that the join key is unique, so it can eliminate the join if it is unused.
    metadata_df = catalog.groupBy(col("snapshot_id").alias("_snapshot_id")).agg(
        first("snapshot_name").alias("_snapshot_name"),
        first("data_project").alias("_data_project"),
    )
    built_df = builder(adaptive_skew_join(df, metadata_df, "_snapshot_id", "left"))
    if reserved_fields := {
        name.lower() for name in built_df.schema["_body"].dataType.names
    } & set(SYSTEM_FIELDS):
        raise ValueError(f"a builder cannot set {sorted(reserved_fields)}")
    return _drop_root_columns(built_df)


def _drop_root_columns(df: DataFrame) -> DataFrame:
    """Drop the root table's columns, keeping only the underscore-prefixed internal columns."""
    return df.select(*(name for name in df.columns if name.startswith("_")))


def build_per_snapshot(
    catalog: DataFrame,
    roots: DataFrame,
    known_roots: DataFrame,
    builder: Builder | None,
    now: datetime,
) -> DataFrame:
    """Build one document per snapshot and root, for roots whose ``root_value`` is in ``known_roots``.

    ``outcome`` is ``built`` or the builder's error. On error, ``output`` contains the builder's raw output.
    """
    matched_roots = adaptive_skew_join(
        get_requested_roots(catalog, roots).distinct(),
        known_roots.distinct(),
        "root_value",
        "left_semi",
    )
    input_df = matched_roots.selectExpr(
        "root_value AS _root_id", "snapshot_id AS _snapshot_id"
    )
    built_df = run_builder(
        builder or column_builder([], now, "text"), input_df, catalog
    )
    built_df = built_df.withColumns(
        {
            name: lit(None).cast("string")
            for name in ("_error", "_text")
            if name not in built_df.columns
        }
    )
    return built_df.selectExpr(
        "_snapshot_id AS snapshot_id",
        "_root_id AS root_id",
        "coalesce(_error, 'built') AS outcome",
        "if(_error IS NULL, array(_snapshot_id), NULL) AS snapshot_ids",
        "_body AS body",
        "_text AS output",
    )


@dataclass(frozen=True)
class RelatedTable:
    """A table whose ``rows`` are aggregated by ``key`` into document ``fields`` and joined to root column ``on``."""

    rows: DataFrame
    key: str
    on: str
    fields: Mapping[str, Column]


def assemble_documents(roots: DataFrame, *related_tables: RelatedTable) -> DataFrame:
    """Enrich root rows with fields from related tables. The fields are null for roots with no related rows.

    Each table is aggregated to one row per join key before the join to avoid fan-out.
    """
    for table in related_tables:
        grouped = table.rows.dropna(subset=[table.key]).groupBy(
            col(table.key).alias(table.on)
        )
        agg_exprs = (expr.alias(name) for name, expr in table.fields.items())
        roots = adaptive_skew_join(roots, grouped.agg(*agg_exprs), table.on, "left")
    return roots
