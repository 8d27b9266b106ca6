"""Turning raw columns into a typed table, and finding out which types raw text would fit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from cohortspark.functions.arrays import quoted
from cohortspark.functions.cells import (
    FLOAT_TEXT,
    INTEGER_TEXT,
    NULL_MARKERS,
    clean_cell,
    column_name,
    normalize_header,
)
from cohortspark.model import FLOAT, INTEGER, STRING, Table
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.sources.delimited import DelimitedWithHeader
from cohortspark.sources.raw_files import RawFiles
from cohortspark.sources.scratch import materialize

# The types that raw text can have, each holding all values of the one before.
DATATYPES = {"INTEGER": INTEGER, "FLOAT": FLOAT, "STRING": STRING}

# A code such as 007, which would be another one as a number.
_LEADING_ZERO_PATTERN = r"\A-?0[0-9]"
# Cells that are data and never names: a number, the start of a date, and a UUID.
_DATA_VALUE_PATTERN = rf"{FLOAT_TEXT}|\A\d{{4}}-\d\d-\d\d|\A\p{{XDigit}}{{8}}(-\p{{XDigit}}{{4}}){{4}}\p{{XDigit}}{{8}}\z"
MAX_COLUMNS = 10_000


def read_delimited(
    files: RawFiles,
    delimiter: str = "\t",
    assume_headers: bool = False,
    max_columns: int = MAX_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Headed files without a declared table as text columns with cells as written, and the files that have no header.

    Each file is judged by itself, as :func:`judge_headers` describes, unless ``assume_headers``. Every header of
    any other file is a column. More than ``max_columns`` are an error, since the driver has to hold their names.
    """
    text_format = DelimitedWithHeader(delimiter)
    judged = materialize(validate_headers(files, text_format))
    headless = judged.filter(isnotnull("reason") & lit(not assume_headers))
    headed = judged.join(headless, "source_path", "left_anti")
    headers = headed.select(posexplode(text_format.split(col("first_line")))).filter(
        "trim(col) <> ''"
    )
    in_order = (
        headers.groupBy("col").agg(F.min("pos").alias("pos")).orderBy("pos", "col")
    )
    columns = [row["col"] for row in in_order.take(max_columns + 1)]
    if len(columns) > max_columns:
        raise ValueError(f"the files have more than {max_columns} different headers")
    left_out = headless.selectExpr("source_path AS _source_path")
    lines = adaptive_skew_join(
        text_format.cells(files, columns), left_out, "_source_path", "left_anti"
    )
    return (
        lines.select(*(get("_cells", n).alias(name) for n, name in enumerate(columns))),
        headless,
    )


def validate_headers(files: RawFiles, text_format: DelimitedWithHeader) -> DataFrame:
    """Each file's ``source_path`` and ``first_line``, and the ``reason`` why that line is no header, if it is none.

    A header names at least one column. None of its cells is a number, a date, a UUID or a null marker, and
    none comes again in its own column, other than in a repeat of the whole line.
    """

    def trimmed(line: Column) -> Column:
        return transform(text_format.split(line), lambda cell: clean_cell(cell))

    lines = files.headed_lines(trimmed).withColumn("_cells", trimmed(col("_text")))
    shares_cell = array_contains(
        zip_with("_layout", "_cells", lambda name, cell: name == cell), True
    )
    telling = lines.filter(
        col("_is_header") | (shares_cell & (col("_layout") != col("_cells")))
    )
    per_file = telling.groupBy(col("_source_path").alias("source_path")).agg(
        max_by("_text", "_is_header").alias("first_line"),
        bool_or(~col("_is_header")).alias("_recurs"),
    )
    names = array_compact(trimmed(col("first_line")))
    reason = (
        when(size(names) == 0, "no names")
        .when(
            exists(
                names,
                lambda name: name.rlike(_DATA_VALUE_PATTERN) | name.isin(*NULL_MARKERS),
            ),
            "holds a value",
        )
        .when(col("_recurs"), "a name recurs in its column")
    )
    return per_file.select("source_path", "first_line", reason.alias("reason"))


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Make headers column names: ``Case ID`` becomes ``CaseID`` and ``# Genes`` becomes ``Genes``.

    Columns whose names then differ at most in case are merged into the first of them.
    """
    names, merged = {}, {}
    for position, header in enumerate(rows.columns):
        name = names.setdefault(column_name(header).lower(), column_name(header))
        merged.setdefault(name, []).append(f"_{position}")
    numbered = rows.toDF(*(f"_{position}" for position in range(len(rows.columns))))
    return numbered.select(
        *(coalesce(*sources).alias(name) for name, sources in merged.items())
    )


def clean_cells(
    rows: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Trim spaces from every text column, and make empty cells and ``null_markers`` null."""
    return rows.withColumns(
        {
            name: clean_cell(cell, null_markers)
            for name, cell in _text_columns(rows).items()
        }
    )


def coerce_numbers(rows: DataFrame) -> DataFrame:
    """Make a text column numeric if every value in it is a number without leading zeros. One pass profiles them all."""
    cells = _text_columns(rows)
    if not cells:
        return rows
    text = list(DATATYPES).index("STRING")
    types = (
        when(cell.rlike(_LEADING_ZERO_PATTERN), text).otherwise(
            _infer_narrowest_type(cell)
        )
        for cell in cells.values()
    )
    profile = rows.agg(*(_datatype_name(F.max(position)) for position in types)).first()
    return rows.withColumns(
        {
            name: cell.cast(DATATYPES[found])
            for (name, cell), found in zip(cells.items(), profile)
        }
    )


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Cast to the declared columns, matching names without case. Absent columns and misfits become null."""
    present = {name.lower(): col(quoted(name)) for name in rows.columns}
    return rows.select(
        *(
            present.get(name.lower(), lit(None)).try_cast(datatype).alias(name)
            for name, datatype in table.columns.items()
        )
    )


def flatten_records(
    rows: DataFrame, array_column: str, drop: Sequence[str] = ()
) -> DataFrame:
    """One row per struct in ``array_column``, without the fields in ``drop`` and without the parent's."""
    return rows.select(inline(array_compact(array_column))).drop(*drop)


def profile_columns(files: RawFiles, text_format: DelimitedWithHeader) -> DataFrame:
    """For each file and header position: the column's name, narrowest type and counts of values and nulls."""
    lines = files.headed_lines(lambda header: array_size(text_format.split(header)))
    cells = lines.select(
        "_source_path",
        "_is_header",
        posexplode(F.slice(text_format.split(col("_text")), 1, col("_layout"))).alias(
            "_index", "_cell"
        ),
    )
    is_data = ~col("_is_header")
    cells = cells.withColumn(
        "_value", when(is_data, clean_cell(col("_cell"), text_format.null_markers))
    )
    # The name is a grouping key at first, which keeps the aggregate over all cells numeric and hashed.
    name = when(~is_data, normalize_header(col("_cell"), text_format.header_noise))
    partial = cells.groupBy("_source_path", "_index", name.alias("_name")).agg(
        F.max(_infer_narrowest_type(col("_value"))).alias("_type"),
        count("_value").alias("_values"),
        count_if(is_data).alias("_cells"),
    )
    of_file = Window.partitionBy("_source_path")
    of_column = Window.partitionBy("_source_path", "_index")
    value_count = F.sum("_values").over(of_column)
    return partial.select(
        col("_source_path").alias("source_path"),
        (col("_index") + 1).alias("column_no"),
        col("_name").alias("column_name"),
        _datatype_name(F.max("_type").over(of_column)).alias("datatype"),
        value_count.alias("value_count"),
        (F.max("_cells").over(of_file) - value_count).alias("null_count"),
    ).filter("column_name IS NOT NULL")


def _text_columns(rows: DataFrame) -> dict[str, Column]:
    return {
        name: col(quoted(name))
        for name, datatype in rows.dtypes
        if datatype == "string"
    }


def _infer_narrowest_type(cell: Column) -> Column:
    """The position in ``DATATYPES`` of the first type that a cell fits; null for a null cell."""
    return (
        when(cell.rlike(INTEGER_TEXT), 0)
        .when(cell.rlike(FLOAT_TEXT), 1)
        .when(cell.isNotNull(), 2)
    )


def _datatype_name(position: Column) -> Column:
    return coalesce(get(lit(list(DATATYPES)), position), lit("STRING"))
