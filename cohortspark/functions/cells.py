"""Cleaning and type casting for cells in delimited text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, trim, when
from pyspark.sql.types import DataType

from cohortspark.functions.times import parse_utc_timestamp
from cohortspark.model import BOOLEAN, FLOAT, INTEGER, STRING, TIMESTAMP

# Validate numbers before casting, since the cast alone would also accept "12d", "NaN" and padded text.
INTEGER_TEXT = r"\A-?[0-9]{1,18}\z"
FLOAT_TEXT = r"\A-?[0-9]{1,18}(\.[0-9]+)?\z"

# Placeholders that study downloads use for missing values.
NULL_MARKERS = ("'--", "null")

# Substrings removed from a header, in order, to form a column name: "# Genes" becomes "Genes".
HEADER_STRIP_TOKENS = ("# ", " ")


def column_name(header: str, strip_tokens: Sequence[str] = HEADER_STRIP_TOKENS) -> str:
    return reduce(lambda name, token: name.replace(token, ""), strip_tokens, header)


def normalize_header(
    header: Column, strip_tokens: Sequence[str] = HEADER_STRIP_TOKENS
) -> Column:
    """Apply the same normalization as :func:`column_name` to headers stored in a column."""
    return reduce(lambda name, token: replace(name, lit(token)), strip_tokens, header)


def clean_cell(cell: Column, null_markers: Sequence[str] = ()) -> Column:
    """Trim spaces (but not other whitespace), returning null if the result is empty or equals a null marker."""
    trimmed = trim(cell)
    return when(~trimmed.isin("", *null_markers), trimmed)


def typed_cell(cell: Column, datatype: DataType) -> Column:
    """Cast a cell to ``datatype``, returning null for invalid values."""
    if datatype == STRING:
        return cell
    if datatype == INTEGER:
        return when(cell.rlike(INTEGER_TEXT), cell.try_cast("bigint"))
    if datatype == FLOAT:
        return when(cell.rlike(FLOAT_TEXT), cell.try_cast("double"))
    if datatype == BOOLEAN:
        return cell.try_cast("boolean")
    if datatype == TIMESTAMP:
        return parse_utc_timestamp(cell)
    raise ValueError(
        f"delimited text cannot hold a column of type {datatype.simpleString()}"
    )
