"""The output contract shared by all file formats: typed records, with an error reason on each invalid one."""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import DataType

from cohortspark.model import Table
from cohortspark.sources.raw_files import RawFiles

UNREADABLE_FILE = "unreadable file"
NOT_AN_OBJECT = "not one JSON object"
UNKNOWN_VALUES = "values that the table does not declare"
TOO_FEW_CELLS = "too few cells"
STRAY_QUOTE = "stray or unclosed quote"
NULL_KEY = "null key"
DUPLICATE_KEY = "repeated key"


class FileFormat(Protocol):
    def parse(self, files: RawFiles, table: Table) -> DataFrame:
        """Return one row per record: the table's columns, ``_source_path``, ``_position``, ``_error`` and ``_text``.

        The last two are null for valid records. For invalid records they hold the error reason and the raw text.
        """


def cast_and_validate_records(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    table: Table,
    cast_fn: Callable[[Column, DataType], Column],
    has_unknown: Column | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Cast raw values to the table's column types and set ``_error`` to each record's first validation failure."""
    columns = table.columns
    typed = df.withColumns(
        {
            f"_typed_{name}": cast_fn(col(name), datatype)
            for name, datatype in columns.items()
        }
    )
    if lenient:
        checks = {f"`_typed_{name}` IS NULL": NULL_KEY for name in table.primary_key}
    else:
        checks = {
            f"`{name}` IS NOT NULL AND `_typed_{name}` IS NULL": f"{name} is not {datatype.simpleString()}"
            for name, datatype in columns.items()
        }
    error_exprs = [
        expr(f"if({check}, '{reason}', NULL)") for check, reason in checks.items()
    ]
    if has_unknown is not None:
        error_exprs.append(when(has_unknown, UNKNOWN_VALUES))
    return typed.withColumn("_error", coalesce("_error", *error_exprs)).selectExpr(
        *(name for name in passthrough_columns if name not in ("_error", "_text")),
        "_error",
        "if(_error IS NULL, NULL, _text) AS _text",
        *(f"`_typed_{name}` AS `{name}`" for name in columns),
    )
