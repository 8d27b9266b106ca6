"""Row keys that tolerate null or duplicate ids, and helpers for joining results back to the input."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    substring,
    unhex,
    xxhash64,
)

NULL_ID_SENTINEL = 2**63 - 1


def null_safe_id(column: str) -> Column:
    """Return the id as a non-null join key, replacing null with the maximum long value."""
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL))


def original_id(value: Column | str) -> Column:
    return nullif(value, lit(NULL_ID_SENTINEL))


def text_bytes(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Return the composite key ``id`` and ``version``, shared only by rows with the same id and text."""
    return {
        "id": null_safe_id(id_column),
        "version": xxhash64(coalesce(col(text_column), lit(""))),
    }


def digest(content: Column) -> Column:
    """Return the SHA-256 of ``content`` truncated to 128 bits, for use as a join key."""
    return substring(unhex(sha2(content, 256)), 1, 16)


def temp_column_name(prefix: str) -> str:
    """Generate a unique column name that does not collide with input columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def join_results(
    df: DataFrame, key: Mapping[str, Column], results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to ``df`` on ``key``. Result columns replace existing columns of the same name."""
    temp_names = {name: temp_column_name(name) for name in key}
    result_columns = [name for name in results.columns if name not in key]
    keyed = df.withColumns(
        {temp_names[name]: value for name, value in key.items()}
    ).drop(*result_columns)
    return keyed.join(
        results.withColumnsRenamed(temp_names), list(temp_names.values()), how
    ).drop(*temp_names.values())


def expand_struct(df: DataFrame, struct_expr: Column, **aliases: str) -> DataFrame:
    """Evaluate ``struct_expr`` once and flatten its fields into columns. ``aliases`` maps field names to column names."""
    temp_name = temp_column_name("result")
    df = df.withColumn(temp_name, struct_expr)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns(
        {aliases.get(field, field): col(temp_name)[field] for field in fields}
    ).drop(temp_name)
