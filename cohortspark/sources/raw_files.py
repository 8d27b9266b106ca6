"""Read raw text files, from storage or from a DataFrame column, line by line or as whole files."""

import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    get,
    input_file_name,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    split,
)

from cohortspark.functions.paths import percent_decode
from cohortspark.sources.folders import Folder
from cohortspark.sources.listing import list_files, read_lines, with_bodies

_MARKER_FILE_PATTERN = r"/(_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/)"
# Names that Spark's file sources ignore. Applies below the input path, or to the input path itself if it is a file.
_HIDDEN_PATH_PATTERN = (
    r"(/|\A(?![^/]*/))(\.|_(?!(common_)?metadata[^/]*/|[^/]*=))|\._COPYING_(/|\z)"
)
# File extensions that Spark's reader decompresses.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|lzo|snappy|zst|zstd)\z"

# Spark's reader lists every file on the driver and assigns only a few to each task. Above this many small
# files, that overhead exceeds the cost of reading the data.
MANY_FILES_THRESHOLD = 200
SMALL_FILE_BYTES = 1 << 20


class RawFiles(ABC):
    """A source of raw text files. Every returned DataFrame identifies the file in ``_source_path``."""

    @abstractmethod
    def paths(self) -> DataFrame:
        """Return one row per file, including empty files."""

    @abstractmethod
    def bodies(self) -> DataFrame:
        """Return the full text of each file as ``_body``, for formats with multiline records."""

    @abstractmethod
    def lines(self, skip: int = 0) -> DataFrame:
        """Return each file's non-empty lines as ``_text``, omitting the first ``skip`` of them.

        ``_position`` orders the lines within a file. Lines end at LF or CRLF.
        """

    @abstractmethod
    def headed_lines(self, parse_header: Callable[[Column], Column]) -> DataFrame:
        """Return :meth:`lines`, with ``_is_header`` flagging each file's first line and ``_layout`` parsed from it."""


class InlineFiles(RawFiles):
    """Files given as rows of ``source_path`` and ``body``. Other columns that start with ``_`` are passed through."""

    def __init__(self, rows: DataFrame):
        self._carried = [
            "_source_path",
            *(name for name in rows.columns if name.startswith("_")),
        ]
        self._rows = rows.withColumnsRenamed(
            {"source_path": "_source_path", "body": "_body"}
        )

    def paths(self) -> DataFrame:
        return self._rows.select("_source_path")

    def bodies(self) -> DataFrame:
        return self._rows.filter("_body <> ''").select(*self._carried, "_body")

    def lines(self, skip: int = 0) -> DataFrame:
        return explode_and_repartition(self.bodies(), self._split()).filter(
            col("_position") > skip
        )

    def headed_lines(self, parse_header: Callable[[Column], Column]) -> DataFrame:
        with_layout = self.bodies().withColumn(
            "_layout", parse_header(get(self._split(), 0))
        )
        return explode_and_repartition(with_layout, self._split()).withColumn(
            "_is_header", col("_position") == 1
        )

    @staticmethod
    def _split() -> Column:
        return array_remove(split("_body", r"\r?\n"), "")


class StoredFiles(RawFiles):
    """All files at or under ``path``, excluding the marker files created by Spark's writers.

    Lines are read in input splits, so files can be of any size. Spark's reader ignores names that start with
    ``_`` or ``.``, so those files are read whole in separate tasks, as are small files when there are many.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        if not folder.exists():
            raise FileNotFoundError(path)
        self._spark = spark
        self._path = folder.qualified()
        self._parent, _, self._name = self._path.rpartition("/")

    def paths(self) -> DataFrame:
        return self._listing.select("_source_path")

    def bodies(self) -> DataFrame:
        bodies = self._scan([self._path], wholetext=True).select(
            _input_file_path(), col("value").alias("_body")
        )
        return bodies.unionByName(self._hidden.bodies())

    def lines(self, skip: int = 0) -> DataFrame:
        # Pack the split offset (KiB) into the high bits and the line's index within its task into the low 33 bits.
        split_offset = shiftleft(shiftright("_metadata.file_block_start", 10), 33)
        position = split_offset + monotonically_increasing_id().bitwiseAND(
            (1 << 33) - 1
        )
        small_files, scan_paths = self._by_size
        lines = self._scan(scan_paths, lineSep="\n").select(
            _input_file_path(), position.alias("_position"), "value"
        )
        if small_files is not None:
            lines = lines.union(
                read_lines(small_files, self._parent).select(
                    self._listed_path(), "line_no", "value"
                )
            )
        text = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
        lines = lines.select("_source_path", "_position", text.alias("_text"))
        lines = lines.filter("_text <> ''").unionByName(self._hidden.lines())
        if not skip:
            return lines
        line_no = row_number().over(
            Window.partitionBy("_source_path").orderBy("_position")
        )
        skipped_lines = lines.withColumn("_line_no", line_no).filter(
            col("_line_no") <= skip
        )
        return lines.join(skipped_lines, ["_source_path", "_position"], "left_anti")

    def headed_lines(self, parse_header: Callable[[Column], Column]) -> DataFrame:
        lines = self.lines()
        headers = lines.groupBy("_source_path").agg(
            F.min("_position").alias("_first"),
            min_by("_text", "_position").alias("_header"),
        )
        layouts = headers.select(
            "_source_path", "_first", parse_header(col("_header")).alias("_layout")
        )
        # Rebalance so that AQE can split the skewed join partition caused by a very large file.
        with_layout = lines.join(layouts.hint("rebalance"), "_source_path")
        return with_layout.withColumn(
            "_is_header", col("_position") == col("_first")
        ).drop("_first")

    @cached_property
    def _listing(self) -> DataFrame:
        files = list_files(self._spark, self._parent, self._name).filter(
            ~col("relative_path").rlike(_MARKER_FILE_PATTERN)
        )
        return files.withColumn("_source_path", self._listed_path())

    @cached_property
    def _by_size(self) -> tuple[DataFrame | None, list[str]]:
        """The small uncompressed files (None unless over the count threshold) and the paths left for Spark's reader."""
        visible_files = self._listing.filter(
            ~col("relative_path").rlike(_HIDDEN_PATH_PATTERN)
        )
        is_small = (col("content_bytes") <= SMALL_FILE_BYTES) & ~col(
            "relative_path"
        ).rlike(_COMPRESSED_FILE_PATTERN)
        if visible_files.filter(is_small).count() <= MANY_FILES_THRESHOLD:
            return None, [self._path]
        return visible_files.filter(is_small), [
            row[0]
            for row in visible_files.filter(~is_small).select("_source_path").collect()
        ]

    @cached_property
    def _hidden(self) -> InlineFiles:
        hidden_files = with_bodies(
            self._listing.filter(col("relative_path").rlike(_HIDDEN_PATH_PATTERN)),
            self._parent,
        )
        return InlineFiles(
            hidden_files.selectExpr("_source_path AS source_path", "body")
        )

    def _listed_path(self) -> Column:
        return concat(lit(f"{self._parent}/"), "relative_path")

    def _scan(self, paths: list[str], **options) -> DataFrame:
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return self._spark.read.text(escaped_paths, recursiveFileLookup=True, **options)


def _input_file_path() -> Column:
    """Return the current input file's path, normalized to match the paths in file listings."""
    return percent_decode(
        regexp_replace(input_file_name(), "^([^/]*):///", "$1:/")
    ).alias("_source_path")


def explode_and_repartition(bodies: DataFrame, records: Column) -> DataFrame:
    """Explode records into ``_position`` and ``_text`` rows, rebalancing to avoid skew from large files."""
    passthrough_columns = bodies.drop("_body").columns
    exploded = bodies.select(
        *passthrough_columns, posexplode(records).alias("_index", "_text")
    )
    numbered = exploded.select(
        *passthrough_columns,
        (col("_index") + 1).cast("bigint").alias("_position"),
        "_text",
    )
    return numbered.hint("rebalance", "_source_path", "_position")
