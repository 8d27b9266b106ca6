"""Document field access for searches and facets. A field holds zero or more values of one type."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    exists,
    flatten,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cohortspark.functions.arrays import quoted
from cohortspark.functions.times import timestamp_literal
from cohortspark.operators.mapping import token_column


@dataclass(frozen=True, eq=False)
class Field:
    """A resolved document field. A text field's values are its tokens, and an array's are its elements."""

    name: str
    column: Column
    value_type: DataType
    is_list: bool = False
    is_text: bool = False

    def any(self, predicate: Callable[[Column], Column]) -> Column:
        """Check whether any value satisfies the predicate. Scalars are tested directly to allow Parquet pushdown."""
        return (
            exists(self.column, lambda value: predicate(value))
            if self.is_list
            else predicate(self.column)
        )

    def equals(self, value: Any) -> Column:
        literal = self.literal(value)
        return (
            array_contains(self.column, literal)
            if self.is_list
            else self.column == literal
        )

    def values(self, distinct: bool = False) -> Column:
        """Return the non-null values as an array, which is null or empty if there are none."""
        if not self.is_list:
            return when(isnotnull(self.column), array(self.column))
        values = self.column if self.is_text else array_compact(self.column)
        return array_distinct(values) if distinct else values

    def literal(self, value: Any) -> Column:
        """Convert a request value to a literal of the field's type, raising ``ValueError`` if it is incompatible."""
        try:
            return _literal(value, self.value_type)
        except (TypeError, ValueError, KeyError):
            raise ValueError(
                f"{value!r} does not fit the {self.value_type.simpleString()} field {self.name}"
            ) from None


def find_field(documents: DataFrame, name: str, analyzed: bool = True) -> Field | None:
    """Resolve a field by exact name, or return None. Dotted paths traverse structs and arrays of structs.

    If ``analyzed`` is false, a text field resolves to its raw text instead of its tokens.
    """
    schema = documents.schema
    if analyzed and token_column(name) in schema.names:
        return Field(
            name,
            col(quoted(token_column(name))),
            StringType(),
            is_list=True,
            is_text=True,
        )
    column, datatype, is_list = None, schema, False
    for part in [name] if name in schema.names else name.split("."):
        if not isinstance(datatype, StructType) or part not in datatype.names:
            return None
        column = col(quoted(part)) if column is None else column[part]
        datatype = datatype[part].dataType
        if isinstance(datatype, ArrayType):
            column = flatten(array_compact(column)) if is_list else column
            datatype, is_list = datatype.elementType, True
    return Field(name, column, datatype, is_list)


def get_field_or_empty(documents: DataFrame, name: str, analyzed: bool = True) -> Field:
    """Like :func:`find_field`, but return a field with no values if it is missing from the index."""
    return find_field(documents, name, analyzed) or Field(
        name, lit(None).cast("string"), StringType()
    )


def field_values(documents: DataFrame, name: str, distinct: bool = False) -> Column:
    """Return a field's non-null values as an array, which is null or empty if there are none."""
    return get_field_or_empty(documents, name).values(distinct)


def _literal(value: Any, datatype: DataType) -> Column:
    if isinstance(datatype, BooleanType):
        return lit({"true": True, "false": False}[str(value).lower()])
    if value is None or isinstance(value, bool):
        raise TypeError
    if isinstance(datatype, StringType) and isinstance(value, (str, int, float)):
        return lit(str(value))
    if isinstance(datatype, NumericType) and math.isfinite(float(value)):
        is_integer = (
            isinstance(datatype, IntegralType) and str(value).lstrip("-").isdecimal()
        )
        return lit(int(value) if is_integer else float(value))
    if isinstance(datatype, (TimestampType, TimestampNTZType, DateType)):
        timestamp = datetime.fromisoformat(
            value.isoformat() if isinstance(value, date) else value
        )
        return (
            timestamp_literal(timestamp)
            if isinstance(datatype, TimestampType)
            else lit(timestamp.isoformat()).cast(datatype)
        )
    raise TypeError
