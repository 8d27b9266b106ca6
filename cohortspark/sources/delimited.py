"""Delimited text parsers: quoted CSV mapped by position, and unquoted text mapped by each file's header.

Spark's CSV reader is unsuitable for both. It uses one header for all files, cannot distinguish records
with too few cells from those with too many, and skips at most one leading row.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)

from cohortspark.functions.arrays import lookup_last_values, evaluate_once
from cohortspark.functions.cells import clean_cell, normalize_header, typed_cell
from cohortspark.model import Table
from cohortspark.sources.raw_files import RawFiles, explode_and_repartition
from cohortspark.sources.records import (
    STRAY_QUOTE,
    TOO_FEW_CELLS,
    cast_and_validate_records,
)


@dataclass(frozen=True)
class Csv:
    """CSV parser that maps cells to table columns by position. Quotes in a quoted cell are escaped by doubling.

    Whitespace is preserved, backslashes are literal and empty lines are skipped. Extra cells are
    dropped if ``ignore_unknown`` is set, and otherwise invalidate the record. With ``quoted_newlines``
    disabled, stored files are read in splits rather than whole.
    """

    delimiter: str = ","
    quote: str = '"'
    skip_rows: int = 0
    quoted_newlines: bool = True
    null_marker: str = ""
    ignore_unknown: bool = True

    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        delimiter = _escape_regex_char(self.delimiter)
        quote = _escape_regex_char(self.quote)
        # Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
        quoted_cell = rf"{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}"
        cell = rf"(?>{quoted_cell}(?={delimiter}|\r?\n|\z)|(?:[^{delimiter}\r\n]++|\r(?!\n))*+)"
        valid_cell = rf"(?>{quoted_cell}|(?!{quote})[^{delimiter}]*+)"

        if self.quoted_newlines:
            matches = regexp_extract_all(
                "_body", lit(rf"({cell}(?:{delimiter}{cell})*+)(?:\r?\n|\z)"), 1
            )
            records = explode_and_repartition(files.bodies(), array_remove(matches, ""))
            records = records.filter(col("_position") > self.skip_rows)
        else:
            records = files.lines(self.skip_rows)

        cells = regexp_extract_all(
            concat("_text", lit(self.delimiter)), lit(f"({cell}){delimiter}"), 1
        )
        tokenized = records.withColumn(
            "_cells", transform(cells, lambda text: self._value(text))
        )
        is_well_formed = col("_text").rlike(
            rf"\A{valid_cell}(?:{delimiter}{valid_cell})*+\z"
        )
        cell_count = array_size("_cells")
        error = when(~is_well_formed, STRAY_QUOTE).when(
            cell_count < len(table.columns), TOO_FEW_CELLS
        )
        raw = tokenized.withColumns(
            {
                "_error": error,
                **{name: get("_cells", i) for i, name in enumerate(table.columns)},
            }
        )
        has_unknown = None if self.ignore_unknown else cell_count > len(table.columns)
        return cast_and_validate_records(
            raw, records.columns, table, typed_cell, has_unknown
        )

    def _value(self, text: Column) -> Column:
        unquoted = replace(
            substr(text, lit(2), length(text) - 2), lit(self.quote * 2), lit(self.quote)
        )
        value = when(text.startswith(self.quote), unquoted).otherwise(text)
        return when(value != self.null_marker, value)


@dataclass(frozen=True)
class DelimitedWithHeader:
    """Parser for unquoted delimited text with a header row. Column order may vary between files.

    For duplicate headers, the last is used. Missing columns and cells are null, and extra ones are dropped.
    Cells are trimmed of spaces, then set to null if they are empty or match one of ``null_markers``.
    ``header_noise`` is removed from header names only.
    """

    delimiter: str = "\t"
    null_markers: Sequence[str] = ()
    header_noise: Sequence[str] = ()
    ignore_case: bool = False

    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        lines = self.cells(files, list(table.columns))
        cleaned = lines.withColumn(
            "_cells",
            transform("_cells", lambda cell: clean_cell(cell, self.null_markers)),
        )
        values = {name: get("_cells", i) for i, name in enumerate(table.columns)}
        raw = cleaned.withColumns({"_error": lit(None).cast("string"), **values})
        return cast_and_validate_records(
            raw, lines.drop("_cells").columns, table, typed_cell
        )

    def cells(self, files: RawFiles, names: Sequence[str]) -> DataFrame:
        """Return the data lines with a ``_cells`` array of the raw values for the headers in ``names``."""
        lines = files.headed_lines(
            lambda header: self._positions(header, names)
        ).filter("NOT _is_header")
        selected = evaluate_once(
            self.split(col("_text")),
            lambda cells: transform("_layout", lambda i: get(cells, i)),
        )
        return lines.withColumn("_cells", selected).drop("_layout", "_is_header")

    def split(self, line: Column) -> Column:
        return F.split(
            line,
            (
                self.delimiter
                if self.delimiter in "\t,;"
                else _escape_regex_char(self.delimiter)
            ),
        )

    def _positions(self, header: Column, names: Sequence[str]) -> Column:
        """Return the index of each name's last occurrence in the header, or null if it is missing."""

        def normalize_name(cell: Column) -> Column:
            name = normalize_header(cell, self.header_noise)
            return lower(name) if self.ignore_case else name

        headers = transform(self.split(header), normalize_name)
        lookup_keys = lit(
            [name.lower() if self.ignore_case else name for name in names]
        )
        return lookup_last_values(
            headers, transform(headers, lambda _, index: index), lookup_keys
        )


def _escape_regex_char(character: str) -> str:
    if len(character) != 1:
        raise ValueError(f"a delimiter or quote is one character, not {character!r}")
    return rf"\x{{{ord(character):x}}}"
