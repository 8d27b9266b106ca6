"""Parsers for three JSON layouts: JSON Lines, one array per file, and concatenated multiline objects."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    get,
    isnull,
    lit,
    lower,
    map_keys,
    map_values,
    transform,
    when,
)

from cohortspark.functions import json_values
from cohortspark.functions.arrays import lookup_last_values, evaluate_once
from cohortspark.model import Table
from cohortspark.sources.raw_files import RawFiles, explode_and_repartition
from cohortspark.sources.records import (
    NOT_AN_OBJECT,
    UNREADABLE_FILE,
    cast_and_validate_records,
)

NOT_BLANK = r"(?U)\S"


@dataclass(frozen=True, kw_only=True)
class JsonObjects:
    """Base parser that maps JSON fields to table columns. Missing fields are null, and type mismatches are errors.

    ``field_names`` maps column names to JSON field names where they differ. With ``quoted_numbers``,
    numeric columns also accept strings containing a decimal number. With ``lenient``, a value of the wrong
    type becomes null instead, and a record is invalid only if its primary key is then null.
    """

    ignore_unknown: bool = True
    ignore_case: bool = False
    quoted_numbers: bool = False
    lenient: bool = False
    field_names: Mapping[str, str] = field(default_factory=dict)

    def parse_texts(self, df: DataFrame, table: Table) -> DataFrame:
        """Parse the JSON object in ``_text`` into typed columns, preserving the other columns."""
        return self._typed(
            df.withColumn("_fields", json_values.parse_object(col("_text"))), table
        )

    def _parse_values(self, df: DataFrame, table: Table) -> DataFrame:
        """Like :meth:`parse_texts`, but for rows whose ``_text`` holds an already parsed JSON value."""
        typed = self._typed(
            df.withColumn("_fields", json_values.as_fields(col("_text"))), table
        )
        return typed.withColumn("_text", json_values.to_display_text(col("_text")))

    def _typed(self, objects: DataFrame, table: Table) -> DataFrame:
        names = [
            json_values.field_key(self.field_names.get(column, column))
            for column in table.columns
        ]
        expected_keys = lit(
            [name.lower() if self.ignore_case else name for name in names]
        )
        keys = transform(
            map_keys("_fields"), lambda key: lower(key) if self.ignore_case else key
        )
        error = when(isnull("_fields"), NOT_AN_OBJECT)
        if "_error" in objects.columns:
            error = coalesce("_error", error)

        extracted = objects.withColumns(
            {
                "_error": error,
                "_values": lookup_last_values(
                    keys, map_values("_fields"), expected_keys
                ),
            }
        )
        raw = extracted.withColumns(
            {column: get("_values", i) for i, column in enumerate(table.columns)}
        )
        unknown_keys = array_except(keys, expected_keys)
        return cast_and_validate_records(
            raw,
            objects.drop("_fields").columns,
            table,
            partial(json_values.typed_value, quoted_numbers=self.quoted_numbers),
            has_unknown=None if self.ignore_unknown else array_size(unknown_keys) > 0,
            lenient=self.lenient,
        )


@dataclass(frozen=True, kw_only=True)
class JsonLines(JsonObjects):
    """Parser for one JSON object per line. Blank lines are skipped."""

    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        return self.parse_texts(
            files.lines().filter(col("_text").rlike(NOT_BLANK)), table
        )


@dataclass(frozen=True, kw_only=True)
class JsonSequence(JsonObjects):
    """Parser for concatenated JSON objects that may span lines. A malformed file yields a single bad record."""

    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        return self._parse_values(
            explode_json_objects(files, json_values.parse_sequence(col("_body"))), table
        )


@dataclass(frozen=True, kw_only=True)
class JsonArray(JsonObjects):
    """Parser for one JSON array of objects per file. A file with any other content yields a single bad record.

    If ``nested`` is set, records are read from that array field and the outer objects are dropped.
    """

    nested: str | None = None

    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        records = explode_json_objects(files, json_values.parse_array(col("_body")))
        if self.nested is not None:
            nested_value = json_values.field(
                json_values.as_fields(col("_text")), self.nested
            )
            elements = when(
                isnull("_error"), evaluate_once(nested_value, json_values.as_elements)
            ).otherwise(array("_text"))
            records = records.withColumn("_text", explode(elements))
        return self._parse_values(records, table)


def explode_json_objects(files: RawFiles, values: Column) -> DataFrame:
    """Explode each file's ``values`` if all are objects, otherwise emit one ``_error`` row. Skip blank files."""

    def validate_objects(parsed: Column) -> Column:
        return when(forall(parsed, json_values.is_object), parsed).otherwise(
            array(lit(None))
        )

    records = explode_and_repartition(
        files.bodies().filter(col("_body").rlike(NOT_BLANK)),
        evaluate_once(values, validate_objects),
    )
    return records.withColumn("_error", when(isnull("_text"), UNREADABLE_FILE))
