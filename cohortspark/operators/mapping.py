"""Field mappings, which define document fields as exact-match keywords or searchable text.

The mapping is stored in column metadata. Each text field also has a token column, so searching a
persisted index does not tokenize the text again.

Documents may contain any number of undeclared fields, called open fields. These have no dedicated columns:
their values are stored as strings in a single map column, and their types as rows in a table.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from cohortspark.functions import json_values
from cohortspark.functions.arrays import quoted, collect_sorted_set
from cohortspark.functions.text import tokens
from cohortspark.model import BOOLEAN, FLOAT, STRING, SYSTEM_FIELDS, array_of

_TOKEN_COLUMN_PREFIX = "_tokens_"
OPEN_FIELDS = "open_fields"

# Spark type of an open field, by JSON type. Objects, including those inside arrays, are kept as JSON strings.
_COLUMN_TYPES = {
    "string": STRING,
    "number": FLOAT,
    "boolean": BOOLEAN,
    "array": array_of(STRING),
    "object": STRING,
}
_JSON_TYPES = {
    NumericType: "number",
    BooleanType: "boolean",
    ArrayType: "array",
    StructType: "object",
}


@dataclass(frozen=True)
class FieldMapping:
    kind: str
    datatype: DataType


def keyword(datatype: DataType = STRING) -> FieldMapping:
    """Return the mapping for an exact-match field of the given data type."""
    return FieldMapping("keyword", datatype)


def text() -> FieldMapping:
    """Return the mapping for a full-text field, searched by its lowercase tokens."""
    return FieldMapping("text", STRING)


_SYSTEM_MAPPING = {"root_id": keyword(), "snapshot_ids": keyword(array_of(STRING))}


def token_column(field: str) -> str:
    return _TOKEN_COLUMN_PREFIX + field


def drop_token_columns(documents: DataFrame) -> DataFrame:
    return documents.drop(
        *(name for name in documents.columns if name.startswith(_TOKEN_COLUMN_PREFIX))
    )


def mapping_from_schema(schema: StructType) -> dict[str, FieldMapping]:
    mapped_columns = (column for column in schema if "kind" in column.metadata)
    return {
        column.name: FieldMapping(column.metadata["kind"], column.dataType)
        for column in mapped_columns
    }


def apply_mapping(
    documents: DataFrame, mapping: Mapping[str, FieldMapping]
) -> DataFrame:
    """Cast the declared and system fields to their mapped types and tokenize the text fields.

    Missing declared fields are added as nulls, and undeclared fields are left unchanged. A scalar
    value in an array field is wrapped in a single-element array.
    """
    documents = drop_token_columns(documents)
    source_types = {column.name: column.dataType for column in documents.schema}
    metadata = {column.name: column.metadata for column in documents.schema}
    columns = {name: col(quoted(name)) for name in source_types}
    for name, field_mapping in {**mapping, **_SYSTEM_MAPPING}.items():
        value = columns.get(name, lit(None))
        if isinstance(field_mapping.datatype, ArrayType) and isinstance(
            source_types.get(name), AtomicType
        ):
            value = array_compact(array(value))
        if source_types.get(name) != field_mapping.datatype:
            value = value.cast(field_mapping.datatype)
        columns[name] = value.alias(
            name, metadata={**metadata.get(name, {}), "kind": field_mapping.kind}
        )
    token_columns = {
        token_column(name): tokens(quoted(name))
        for name, field_mapping in mapping.items()
        if field_mapping.kind == "text"
    }
    return documents.select(*columns.values()).withColumns(token_columns)


def with_tokens(documents: DataFrame, mapping: Mapping[str, FieldMapping]) -> DataFrame:
    """Add any missing token columns for the text fields in ``mapping`` that the documents contain."""
    text_fields = (
        name
        for name, field_mapping in mapping.items()
        if field_mapping.kind == "text" and name in documents.columns
    )
    untokenized_fields = (
        name for name in text_fields if token_column(name) not in documents.columns
    )
    return documents.withColumns(
        {token_column(name): tokens(quoted(name)) for name in untokenized_fields}
    )


def analyze_once(documents: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Make downstream filters and scores reuse the tokens of the text fields in ``fields``. Rows are unchanged.

    Spark inlines the tokenization into every filter it pushes down, so a generator is used as a pushdown barrier.
    Filters on other fields are still pushed down to the scan.
    """
    for name in sorted(
        {token_column(field) for field in fields}.intersection(documents.columns)
    ):
        documents = documents.withColumn(name, explode(array(quoted(name))))
    return documents


def describe_fields(documents: DataFrame) -> DataFrame:
    """Return each field's kind, whether it is a system field, and the number of documents with a value."""
    descriptions = []
    for column in drop_token_columns(documents).schema:
        is_array = isinstance(column.dataType, ArrayType)
        has_value = (
            exists(quoted(column.name), isnotnull)
            if is_array
            else isnotnull(quoted(column.name))
        )
        descriptions.append(
            struct(
                lit(column.name).alias("field_name"),
                lit(column.metadata.get("kind", "unmapped")).alias("field_kind"),
                lit(column.name in SYSTEM_FIELDS).alias("is_system"),
                count_if(has_value).alias("doc_count"),
            )
        )
    return documents.agg(array(*descriptions).alias("_fields")).select(
        inline("_fields")
    )


def compare_fields(
    documents: DataFrame, open_field_types: DataFrame, bodies: DataFrame
) -> DataFrame:
    """Compare the top-level fields of the JSON objects in ``body`` with an index's columns and open fields.

    The ``outcome`` is ``conflict`` if a field has mixed types or its type differs from the index's. Otherwise it is
    ``existing`` for a known field, ``skipped`` for a new field with only nulls, or ``added``.
    """
    field_types = bodies.select(
        inline(json_values.field_types(json_values.parse_object(col("body"))))
    )
    observed_fields = field_types.groupBy("field_name").agg(
        count("json_type").alias("doc_count"),
        collect_sorted_set("json_type").alias("json_types"),
    )

    index_schema = drop_token_columns(documents).drop(OPEN_FIELDS).schema
    column_types = map_from_arrays(
        lit(index_schema.names), lit([_json_type_of(column) for column in index_schema])
    )
    stored_type = coalesce(try_element_at(column_types, "field_name"), "json_type")
    outcome = (
        when(
            (array_size("json_types") > 1) | (get("json_types", 0) != stored_type),
            "conflict",
        )
        .when(stored_type.isNotNull(), "existing")
        .when(col("doc_count") == 0, "skipped")
        .otherwise("added")
    )
    return observed_fields.join(open_field_types, "field_name", "left").select(
        *observed_fields.columns, outcome.alias("outcome")
    )


def extract_open_fields(body: Column, declared_fields: Sequence[str]) -> Column:
    """Parse a JSON object into a string map of open fields, excluding ``declared_fields``."""
    return map_filter(
        from_json(body, "map<string, string>"),
        lambda name, _: ~name.isin(*declared_fields),
    )


def get_open_field(name: str, json_type: str) -> Column:
    """Return an open field cast to its type, or null if it is missing or has an incompatible type."""
    value = try_element_at(OPEN_FIELDS, lit(name))
    datatype = _COLUMN_TYPES[json_type]
    return (
        from_json(value, datatype) if json_type == "array" else value.try_cast(datatype)
    )


def _json_type_of(column: StructField) -> str:
    return next(
        (
            json_type
            for spark_type, json_type in _JSON_TYPES.items()
            if isinstance(column.dataType, spark_type)
        ),
        "string",
    )
