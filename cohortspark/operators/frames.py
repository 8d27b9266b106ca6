"""DataFrame reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cohortspark.functions.arrays import quoted


def create_string_df(
    spark: SparkSession, name: str, values: Sequence[str]
) -> DataFrame:
    """Create a DataFrame with one string column. A bare string is rejected, as it would be split into characters."""
    if isinstance(values, str):
        raise TypeError(
            f"expected a list of values for {name}, not the text {values!r}"
        )
    return spark.createDataFrame(pa.table({name: pa.array(values, pa.string())}))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that holds the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def add_missing_columns(df: DataFrame, schema: str) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    missing_fields = (
        field for field in StructType.fromDDL(schema) if field.name not in df.columns
    )
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def explode_if_array(df: DataFrame, column: str) -> Column:
    """Explode the distinct elements of an array column, or return a non-array column unchanged."""
    is_array = isinstance(df.select(column).schema[0].dataType, ArrayType)
    return explode(array_distinct(column)) if is_array else col(column)


def filter_unique_key_rows(df: DataFrame, *key: str) -> DataFrame:
    """Keep rows whose ``key`` is non-null and occurs exactly once. Identical rows also count as duplicates."""
    value_aggs = [first(quoted(name)).alias(name) for name in df.drop(*key).columns]
    counted = (
        df.dropna(subset=key)
        .groupBy(*key)
        .agg(count("*").alias("_copies"), *value_aggs)
    )
    return counted.filter("_copies = 1").drop("_copies")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null ``key`` values that occur more than once, with their ``row_count``."""
    return (
        df.dropna(subset=[key])
        .groupBy(key)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation before the shuffle."""
    value_struct = struct(*(quoted(name) for name in df.drop(*keys).columns))
    return (
        df.groupBy(*keys)
        .agg(max_by(value_struct, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def diff_struct_fields(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Return the names of the ``fields`` that differ between two structs, using null-safe comparison.

    The result is an empty array if either struct is null.
    """
    both_not_null = old.isNotNull() & new.isNotNull()
    changed_fields = (
        when(both_not_null & ~old[name].eqNullSafe(new[name]), name) for name in fields
    )
    return array_compact(array(*changed_fields).cast("array<string>"))
