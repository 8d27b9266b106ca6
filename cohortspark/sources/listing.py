"""List, hash and write the files of a folder tree on the executors.

Spark's ``binaryFile`` source skips empty and hidden files and has a 2 GiB limit, far below the size
of an alignment file. Tasks therefore access the file system through Arrow and stream each file.
"""

import codecs
import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    base64,
    col,
    concat,
    count_if,
    isnull,
    lit,
    posexplode,
    substring_index,
    unhex,
)
from pyspark.sql.types import StringType, StructField, StructType

from cohortspark.functions.text import wildcard_match
from cohortspark.session import get_shuffle_partitions
from cohortspark.sources.folders import Folder
from cohortspark.sources.scratch import materialize_measured

READ_BYTES = 8 << 20
_LISTING_BATCH_SIZE = 10_000


def list_files(
    spark: SparkSession, root: str, subpath: str = "", names: Sequence[str] = ("*",)
) -> DataFrame:
    """Recursively list files at or under ``subpath``, with ``relative_path`` (from ``root``) and ``content_bytes``.

    Only files whose name matches a wildcard pattern in ``names`` are included. The folders at each
    depth are distributed across tasks.
    """
    filesystem, base = resolve_filesystem(spark, root)

    def list_entries(path: str) -> list[fs.FileInfo]:
        info = filesystem.get_file_info(path)
        return (
            [info]
            if info.is_file
            else filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        )

    def list_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        paths = (
            f"{base}/{name}".rstrip("/")
            for batch in batches
            for name in batch["relative_path"]
        )
        rows = (
            (entry.path[len(base) + 1 :], entry.size)
            for path in paths
            for entry in list_entries(path)
        )
        while chunk := list(islice(rows, _LISTING_BATCH_SIZE)):
            yield pd.DataFrame(chunk)

    folders = spark.range(1, numPartitions=1).select(
        lit(subpath.strip("/")).alias("relative_path")
    )
    folder_count, files_by_level = 1, []
    while folder_count:
        entries = folders.mapInPandas(
            list_partition, "relative_path string, content_bytes bigint"
        )
        entries, metrics = materialize_measured(
            entries, folders=count_if(isnull("content_bytes"))
        )
        files_by_level.append(entries.where("content_bytes IS NOT NULL"))
        folder_count = metrics["folders"]
        folders = entries.where("content_bytes IS NULL").repartition(
            max(1, min(folder_count, get_shuffle_partitions(spark)))
        )
    return reduce(DataFrame.union, files_by_level).where(
        matches_file_name("relative_path", names)
    )


def matches_file_name(path: Column | str, names: Sequence[str]) -> Column:
    """Return whether the last path segment matches any wildcard pattern in ``names``."""
    name = substring_index(path, "/", -1)
    return array_contains(
        array(*(wildcard_match(name, pattern) for pattern in names)), True
    )


def with_bodies(files: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with the full text of each listed file."""
    filesystem, base = resolve_filesystem(files.sparkSession, root)

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, path in enumerate(batch["relative_path"]):
                with filesystem.open_input_stream(f"{base}/{path}") as stream:
                    yield batch.iloc[[i]].assign(
                        body=stream.read().decode(errors="replace")
                    )

    return _repartition_files(files).mapInPandas(
        read_partition, StructType([*files.schema, StructField("body", StringType())])
    )


def read_lines(files: DataFrame, root: str) -> DataFrame:
    """Read small listed files into ``relative_path``, ``line_no`` and ``value`` rows, splitting on LF as Spark does.

    Each task can read many files, and emits their lines in batches of roughly ``READ_BYTES``.
    """
    filesystem, base = resolve_filesystem(files.sparkSession, root)

    def read_file_lines(path: str) -> list[bytes]:
        with filesystem.open_input_file(f"{base}/{path}") as stream:
            return stream.read().removeprefix(codecs.BOM_UTF8).split(b"\n")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in (batch.to_pandas() for batch in batches):
            for _, paths in listing["relative_path"].groupby(
                listing["content_bytes"].cumsum() // READ_BYTES
            ):
                lines = pa.array(
                    [read_file_lines(path) for path in paths], pa.list_(pa.binary())
                )
                yield pa.record_batch(
                    {
                        "relative_path": pa.array(list(paths), pa.string()),
                        "lines": lines,
                    }
                )

    repartitioned = _repartition_files(files.select("relative_path", "content_bytes"))
    file_lines = repartitioned.mapInArrow(
        read_partition, "relative_path string, lines array<binary>"
    )
    exploded = file_lines.select("relative_path", posexplode("lines"))
    return exploded.selectExpr(
        "relative_path", "pos + 1L AS line_no", "string(col) AS value"
    )


def with_digests(
    files: DataFrame, root: str, algorithms: Sequence[str] = ("sha256",)
) -> DataFrame:
    """Add a lowercase hex digest column per hash algorithm to a listing, reading each file once."""
    filesystem, base = resolve_filesystem(files.sparkSession, root)

    def compute_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashers = [
                [hashlib.new(algorithm) for algorithm in algorithms]
                for _ in batch.index
            ]
            for path, file_hashers in zip(batch["relative_path"], hashers):
                with filesystem.open_input_stream(
                    f"{base}/{path}", compression=None
                ) as stream:
                    while block := stream.read(READ_BYTES):
                        for hasher in file_hashers:
                            hasher.update(block)
            yield batch.assign(
                **{
                    name: [row[i].hexdigest() for row in hashers]
                    for i, name in enumerate(algorithms)
                }
            )

    return _repartition_files(files).mapInPandas(
        compute_digests,
        StructType(
            [*files.schema, *(StructField(name, StringType()) for name in algorithms)]
        ),
    )


def list_bucket_objects(spark: SparkSession, root: str) -> DataFrame:
    """Return ``source_path``, ``size_bytes`` and ``md5_base64`` of every file under ``root`` for a bulk load."""
    return with_digests(list_files(spark, root), root, ["md5"]).select(
        concat(lit(root.rstrip("/") + "/"), "relative_path").alias("source_path"),
        col("content_bytes").alias("size_bytes"),
        base64(unhex("md5")).alias("md5_base64"),
    )


def write_files(df: DataFrame, root: str) -> None:
    """Write each row's ``body`` as UTF-8 to its ``relative_path`` under ``root``, which must not already exist.

    Task retries are idempotent because they rewrite the same bytes.
    """
    if Folder(df.sparkSession, root).exists():
        raise FileExistsError(root)
    filesystem, base = resolve_filesystem(df.sparkSession, root)
    filesystem.create_dir(base)

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, body in zip(batch["relative_path"], batch["body"]):
                if {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} does not name a file inside the folder")
                target = f"{base}/{path}"
                filesystem.create_dir(target.rpartition("/")[0])
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(body.encode())
            yield batch[["relative_path"]]

    written = (
        df.select("relative_path", "body")
        .hint("rebalance", "relative_path")
        .mapInPandas(write_partition, "relative_path string")
    )
    written.write.format("noop").mode("append").save()


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a listing for parallel reads. It is so small that Spark would otherwise use a single task."""
    return files.repartition(
        max(1, min(files.count(), get_shuffle_partitions(files.sparkSession))),
        "relative_path",
    )


def resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``root`` as Spark would, returning a serializable Arrow file system and the path within it."""
    scheme, _, location = Folder(spark, root).qualified().partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")
