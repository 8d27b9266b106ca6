"""Helpers for working with array columns and building expressions."""

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    collect_set,
    concat,
    expr,
    get,
    lit,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``value`` once, even if ``expression`` uses it repeatedly or conditionally."""
    return get(transform(array(value), lambda bound: expression(bound)), 0)


def lookup_last_values(keys: Column, values: Column, lookup_keys: Column) -> Column:
    """Return the element of ``values`` at each lookup key's last position in ``keys``, or null if it is absent.

    ``lookup_keys`` must be distinct.
    """

    def lookup(reversed_arrays: Column) -> Column:
        positions = transform(
            lookup_keys,
            lambda key: array_position(reversed_arrays["keys"], key).cast("int"),
        )
        return transform(
            positions, lambda position: get(reversed_arrays["values"], position - 1)
        )

    last_values = evaluate_once(
        struct(reverse(keys).alias("keys"), reverse(values).alias("values")), lookup
    )
    return when(keys == lookup_keys, values).otherwise(last_values)


def coalesce_to_empty_array(values: Column | str) -> Column:
    return coalesce(values, array())


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array sorted in ascending order."""
    return sort_array(collect_set(value))


def append_missing(values: Column | str, additions: Column | str) -> Column:
    """Append the additions not already in ``values``, preserving existing elements, including duplicates and nulls."""
    existing = coalesce_to_empty_array(values)
    return concat(existing, array_except(coalesce_to_empty_array(additions), existing))


def contains_any(column: str, values: Collection[str]) -> Column:
    """Check whether a string array contains any of ``values``, using one hash lookup per element.

    The values are passed as a single SQL expression because ``isin`` makes one JVM call per value.
    """
    if not values:
        return lit(False)
    return expr(
        f"exists({quoted(column)}, element -> element IN ({_string_literals(values)}))"
    )


def is_one_of(column: str, values: Collection[str]) -> Column:
    """Scalar version of :func:`contains_any`. Spark pushes this predicate down to Parquet."""
    return (
        expr(f"{quoted(column)} IN ({_string_literals(values)})")
        if values
        else lit(False)
    )


def _string_literals(values: Collection[str]) -> str:
    return ", ".join(_string_literal(value) for value in sorted(values))


def _string_literal(value: str) -> str:
    if re.fullmatch(r"[\w-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"
