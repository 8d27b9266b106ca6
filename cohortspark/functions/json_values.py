"""Strict JSON parsing built on ``from_json``.

By default, ``from_json`` ignores trailing content after the first value and does not distinguish the
number 1 from the string "1". To preserve types, every string is prefixed with a marker (a space) before
parsing. Values are then read as text, and the first character identifies the JSON type. To detect
trailing content, an unmarked string, which cannot occur in marked input, is appended as a sentinel.
It only appears at the expected position if the parser consumed the entire input.

In this module, a *value* is this marked text (null for a JSON null), and *fields* is a map of such values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from cohortspark.functions.arrays import lookup_last_values, evaluate_once
from cohortspark.functions.times import parse_utc_timestamp
from cohortspark.model import BOOLEAN, FLOAT, INTEGER, STRING, TIMESTAMP

_STRING_MARKER = " "
_SENTINEL = "end"
_REST_OF_STRING = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_NUMBER = {
    INTEGER: rf"\A{_STRING_MARKER}-?[0-9]+\z",
    FLOAT: rf"\A{_STRING_MARKER}-?[0-9]+(\.[0-9]+)?\z",
}
# Matches a newline between two objects. It cannot match inside a string because JSON escapes newlines there.
_OBJECT_BOUNDARY = r"\}[ \t\r]*+\n[ \t\r\n]*+\{"


def parse_object(text: Column) -> Column:
    """Parse ``text`` into a map of fields. Return null unless it is exactly one JSON object."""
    with_sentinel = concat(
        lit("["), _add_string_markers(text), lit(f',{{"{_SENTINEL}":0}}]')
    )
    return evaluate_once(
        from_json(with_sentinel, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(
            map_contains_key(get(parsed, 1), _SENTINEL), get(parsed, 0)
        ),
    )


def parse_array(text: Column) -> Column:
    """Parse ``text`` into an array of values. Return null unless it is exactly one JSON array."""
    with_sentinel = concat(
        lit("["), _add_string_markers(text), lit(f',["{_SENTINEL}"]]')
    )
    return evaluate_once(
        from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS),
        lambda parsed: when(get(get(parsed, 1), 0) == _SENTINEL, get(parsed, 0)),
    )


def parse_sequence(text: Column) -> Column:
    """Parse a single JSON value or newline-delimited objects into an array of values. Return null for other input.

    Each object boundary is replaced with a sentinel between two array elements. A boundary nested inside an
    object makes the array too short, and any other separator puts a sentinel at the wrong position.
    """
    delimited = regexp_replace(
        _add_string_markers(text), _OBJECT_BOUNDARY, f'}},\n"{_SENTINEL}",{{'
    )
    with_sentinels = concat(lit("["), delimited, lit(f',"{_SENTINEL}"]'))
    expected_count = regexp_count(text, lit(_OBJECT_BOUNDARY)) + 1

    def extract_values(elements: Column) -> Column:
        sentinels = array_distinct(
            F.filter(elements, lambda _, position: position % 2 == 1)
        )
        is_valid = (array_size(elements) == 2 * expected_count) & (
            sentinels == lit([_SENTINEL])
        )
        return when(is_valid, array_remove(elements, _SENTINEL))

    return evaluate_once(
        from_json(with_sentinels, "array<string>", _STRICT_JSON_OPTIONS), extract_values
    )


def _add_string_markers(text: Column) -> Column:
    """Prefix the contents of every JSON string with the string marker.

    Text without escapes only needs a space after every quote, since whitespace after a closing quote is ignored.
    """
    marked = regexp_replace(text, f'"{_REST_OF_STRING}', f'"{_STRING_MARKER}$1')
    return when(text.contains("\\"), marked).otherwise(
        replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    )


def to_display_text(value: Column) -> Column:
    """Strip the string markers from a value for display."""
    unmarked = regexp_replace(value, f'"{_STRING_MARKER}{_REST_OF_STRING}', '"$1')
    return coalesce(typed_value(value, STRING), unmarked)


def is_object(value: Column) -> Column:
    return value.isNotNull() & value.startswith("{")


def as_fields(value: Column) -> Column:
    return when(value.startswith("{"), from_json(value, "map<string,string>"))


def as_elements(value: Column) -> Column:
    return when(value.startswith("["), from_json(value, "array<string>"))


def field_key(name: str) -> str:
    """Return the key for a field name in a map of parsed fields."""
    return _STRING_MARKER + name


def field(fields: Column | str, name: str) -> Column:
    return try_element_at(fields, lit(field_key(name)))


def field_types(fields: Column) -> Column:
    """Return the ``field_name`` and ``json_type`` of each distinct field, using the last value for duplicate keys."""

    def infer_types(parsed: Column) -> Column:
        keys = array_distinct(map_keys(parsed))
        values = lookup_last_values(map_keys(parsed), map_values(parsed), keys)
        names = transform(keys, lambda key: typed_value(key, STRING))
        return arrays_zip(
            names.alias("field_name"), transform(values, json_type).alias("json_type")
        )

    return evaluate_once(fields, infer_types)


def json_type(value: Column) -> Column:
    """Return ``string``, ``array``, ``object``, ``boolean`` or ``number``, or null for a JSON null."""
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.isNotNull(), "number")
    )


def typed_value(
    value: Column, datatype: DataType, quoted_numbers: bool = False
) -> Column:
    """Cast a value to ``datatype``, returning null if its JSON type is incompatible."""
    if datatype == STRING:
        return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
    if datatype == BOOLEAN:
        return when(value == "true", True).when(value == "false", False)
    if datatype in (INTEGER, FLOAT):
        should_cast = ~value.startswith(_STRING_MARKER)
        if quoted_numbers:
            should_cast |= value.rlike(_QUOTED_NUMBER[datatype])
        return when(should_cast, value.try_cast(datatype.simpleString()))
    if datatype == TIMESTAMP:
        return parse_utc_timestamp(typed_value(value, STRING))
    if isinstance(datatype, ArrayType):
        elements = transform(
            as_elements(value),
            lambda item: typed_value(item, datatype.elementType, quoted_numbers),
        )
        return evaluate_once(
            elements, lambda typed: when(forall(typed, isnotnull), typed)
        )
    raise ValueError(
        f"JSON cannot be loaded into a column of type {datatype.simpleString()}"
    )
