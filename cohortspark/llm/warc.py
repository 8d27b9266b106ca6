"""Read and write web archives (WARC 1.1) as a table of chunks, so no task holds a whole record in memory.

Each row is one chunk of a record's payload, keyed by ``record_id`` and ``chunk_no``. ``head`` contains the
record's raw WARC and HTTP headers, and ``fields`` maps lowercase WARC field names to their values.
``payload_bytes`` and ``payload_digest`` (Base32 SHA-1) are cumulative through the end of the chunk, so the
``is_last`` chunk describes the full payload. An empty payload is represented by one empty chunk.
``record_offset`` is the offset in ``archive`` of the record, or of the gzip member that starts with it.
"""

import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lpad,
    nullif,
    posexplode,
    raise_error,
    regexp_extract_all,
    sequence,
    sha1,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortspark.functions.arrays import evaluate_once
from cohortspark.functions.checksums import deterministic_uuid
from cohortspark.functions.times import as_utc
from cohortspark.llm.kernels.warc_streams import (
    NOT_A_RECORD,
    Chunk,
    compress_record,
    read_chunks,
    read_record_at,
)
from cohortspark.llm.support.rows import null_safe_id, text_bytes
from cohortspark.llm.support.steps import materialize, materialize_with_count
from cohortspark.operators.frames import union_all
from cohortspark.operators.skew import (
    adaptive_skew_join,
    profiled_fan_out_join,
    salted_join,
)
from cohortspark.session import get_shuffle_partitions
from cohortspark.sources.folders import Folder
from cohortspark.sources.listing import list_files, resolve_filesystem

CHUNK_BYTES = 64 << 10
CHUNK_SCHEMA = """archive string, record_id string, chunk_no long, is_last boolean, fields map<string, string>, head binary,
    data binary, payload_bytes long, payload_digest string, error string, record_offset long"""
MISSING_ORIGINAL = "no original"
MAX_READ_TASKS = 100_000
_BATCH_BYTES = 4 << 20

# Stored alongside the archives: a manifest of their names, and a completion marker containing their count.
_MANIFEST, _FINISHED = "manifest", "_FINISHED"
# The standard WARC profile for a revisit record that omits a payload stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The Base32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass(frozen=True)
class WriteOptions:
    """Tasks roll over to a new archive after ``archive_bytes``. Each record is a gzip member compressed at ``level``."""

    archive_bytes: int = 256 << 20
    level: int = 6


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    chunk_bytes: int = CHUNK_BYTES,
    layout: WriteOptions = WriteOptions(),
) -> DataFrame:
    """Write one record per page to archives in the new folder ``path``, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the lowest id becomes a
    ``response`` and the others become ``revisit`` records without a payload. Grouping uses only the digests, and
    pages sharing a frequent payload are never collected in one task. The id is stored as ``WARC-Page-ID``.

    The payload is the UTF-8 encoded HTML, of any length, or empty for null. Null ids sort last, null URLs become
    ``about:blank``, and whitespace and control characters in URLs are percent-encoded. Rows with the same
    id, URL and HTML are deduplicated. Other columns are dropped, and empty input produces no archives.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk has at least one byte")
    date = lit(as_utc(captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    pages = pages.select(
        col(id_column).cast("long"), _target_uri(url_column), text_bytes(html_column)
    )
    pages = pages.toDF("page_id", "url", "payload").withColumns(
        {
            "content": sha2("payload", 256),
            "sha1": sha1("payload"),
            "size": length("payload"),
        }
    )
    pages = pages.withColumn(
        "record_id",
        format_string("<urn:uuid:%s>", deterministic_uuid("page_id", "url", "content")),
    )

    duplicates, dup_response_count = materialize_with_count(
        _find_duplicate_pages(pages, min_revisit_bytes), isnull("original")
    )
    responses = adaptive_skew_join(
        pages, duplicates.select("record_id"), "record_id", "left_anti"
    )
    if dup_response_count:
        dup_responses = adaptive_skew_join(
            pages,
            duplicates.where("original IS NULL").select("record_id"),
            "record_id",
            "left_semi",
        )
        responses = responses.unionByName(dup_responses.dropDuplicates(["record_id"]))
    revisits = duplicates.where("original IS NOT NULL").withColumn("payload", lit(b""))

    def split_payload(payload: Column) -> Column:
        starts = sequence(lit(1), greatest(length(payload), lit(1)), lit(chunk_bytes))
        return transform(starts, lambda start: substr(payload, start, lit(chunk_bytes)))

    records = union_all([responses, revisits]).select(
        "record_id", _build_headers(date).alias("head"), "payload"
    )
    chunk_columns = posexplode(evaluate_once(col("payload"), split_payload)).alias(
        "chunk_no", "data"
    )
    return _write_sorted_chunks(
        records.select("record_id", "head", chunk_columns), path, layout
    )


def write_chunks(
    chunks: DataFrame, path: str, layout: WriteOptions = WriteOptions()
) -> DataFrame:
    """Reassemble records from chunks in any order and write them to archives in the new folder ``path``.

    Use this to copy selected records from other archives byte for byte. Duplicate chunks are written once, and
    rows with a null record id are dropped. A record with a missing or invalid chunk raises an error.
    """
    valid_chunks = chunks.select("record_id", "head", "chunk_no", "data").dropna(
        subset=["record_id"]
    )
    sorted_chunks = valid_chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return _write_sorted_chunks(sorted_chunks, path, layout)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read chunks from the archives in the manifest at ``path``, or else all ``.warc`` and ``.warc.gz`` files under it.

    Each task streams one ``archive`` and verifies its records' declared digests. ``error`` is set on the last chunk
    of a corrupt record, and on a row with no record id for bytes outside any record. A corrupt gzip member
    affects only its own records: reading resumes at the next member that starts with a record.
    """
    archives, count = _list_archives(Folder(spark, path))
    partitioned = archives.repartitionByRange(
        min(max(count, 1), MAX_READ_TASKS), "archive"
    )
    return _read_at_offsets(
        partitioned.withColumn("record_offset", lit(None).cast("long")),
        path,
        chunk_bytes,
        1 << 20,
    )


def fetch_records(
    records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the chunks of ``records`` from the archives under ``path``, seeking by ``archive`` and ``record_offset``.

    Store the output of :func:`list_records` as an index and pass a subset of it. Only those records are read, and a
    large archive is split across tasks. Duplicate rows are read once. An offset where no record starts yields a chunk
    with an ``error``. A row with no location, such as a record in the middle of a gzip member, raises an error.
    """
    has_location = isnotnull("archive") & (col("record_offset") >= 0)
    offset = when(has_location, col("record_offset")).otherwise(
        raise_error("a record has no place")
    )
    locations = materialize(
        records.select("archive", offset.alias("record_offset")).distinct()
    )
    partitioned = locations.repartitionByRange(
        get_shuffle_partitions(records.sparkSession), *locations.columns
    )
    return _read_at_offsets(
        partitioned.sortWithinPartitions(*locations.columns),
        path,
        chunk_bytes,
        64 << 10,
    )


def fetch_payloads(
    selected: DataFrame, records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read full payloads, as chunks, for the ``selected`` rows of ``records``, the output of :func:`list_records`.

    A revisit gets its original's chunks under its own ``record_id``, whether or not the original is selected.
    Each original is read once, and its revisits are distributed across tasks. Duplicate rows count once. A record
    that was listed with an ``error``, or is no longer at its offset, yields one chunk with an error and no data.
    """
    source_id = coalesce("original_id", "record_id").alias("holder_id")
    requests = materialize(selected.select("record_id", source_id, "error").distinct())
    valid_requests = requests.where("error IS NULL").drop("error")
    sources = records.where("error IS NULL AND original_id IS NULL").groupBy(
        col("record_id").alias("holder_id")
    )
    locations = sources.agg(F.max(struct("record_offset", "archive")).alias("place"))
    locations = locations.join(
        valid_requests.select("holder_id").distinct(), "holder_id", "left_semi"
    ).select("place.*")

    columns = [
        "chunk_no",
        "is_last",
        "data",
        "payload_bytes",
        "payload_digest",
        "error",
    ]
    chunks = materialize(
        fetch_records(locations, path, chunk_bytes).select(
            col("record_id").alias("holder_id"), *columns
        )
    )
    fetched = profiled_fan_out_join(valid_requests, chunks, "holder_id", "record_id")
    unmatched = adaptive_skew_join(
        valid_requests,
        chunks.where("is_last").select("holder_id"),
        "holder_id",
        "left_anti",
    )
    failed = union_all(
        [
            requests.dropna(subset=["error"]),
            unmatched.withColumn("error", lit(NOT_A_RECORD)),
        ]
    )
    failed = failed.selectExpr(
        "record_id", "0L AS chunk_no", "true AS is_last", "error"
    )
    return union_all([fetched, failed]).select("record_id", *columns)


def _read_at_offsets(
    locations: DataFrame, path: str, chunk_bytes: int, buffer_bytes: int
) -> DataFrame:
    """Read the chunks of the record at each ``record_offset``, or of the entire ``archive`` if the offset is null."""
    if chunk_bytes < 1:
        raise ValueError("a chunk has at least one byte")
    (fs, base_path), schema = resolve_filesystem(
        locations.sparkSession, path
    ), to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
            schema,
        )

    def read_archive(name: str, offsets: Iterator[int | None]) -> Iterator[Chunk]:
        with io.BufferedReader(
            fs.open_input_file(f"{base_path}/{name}"), buffer_bytes
        ) as archive:
            read_args = archive, chunk_bytes, name.endswith(".gz")
            for offset in offsets:
                yield from (
                    read_chunks(*read_args)
                    if offset is None
                    else read_record_at(offset, *read_args)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_rows, batch_bytes = [], 0
        for name, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("archive"),
        ):
            for chunk in read_archive(name, map(itemgetter("record_offset"), rows)):
                batch_rows.append((name, *chunk))
                batch_bytes += len(chunk.data) + 2 * len(chunk.head or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield to_record_batch(batch_rows)
                    batch_rows, batch_bytes = [], 0
        if batch_rows:
            yield to_record_batch(batch_rows)

    return locations.mapInArrow(read_partition, CHUNK_SCHEMA)


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the ``payload_bytes`` and ``payload_digest`` computed while reading.

    A revisit inherits both from the record referenced by ``original_id``, and gets its page id as ``refers_to``.
    If ``chunks`` has no valid record with that id and digest, these columns are null and ``error`` is set.
    """
    fields = col("fields")
    records = chunks.where("is_last").select(
        "record_id",
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        fields["warc-type"].alias("record_type"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-date"].try_cast("timestamp").alias("captured_at"),
        when(fields["warc-type"] == "revisit", fields["warc-refers-to"]).alias(
            "original_id"
        ),
        fields["warc-payload-digest"].alias("declared_digest"),
        "archive",
        "record_offset",
        (col("chunk_no") + 1).alias("n_chunks"),
        "error",
        "payload_bytes",
        "payload_digest",
    )
    records = materialize(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    metadata = struct("payload_bytes", "payload_digest", "page_id", "declared_digest")
    valid_records = records.where(~is_revisit & isnull("error"))
    originals = valid_records.groupBy(col("record_id").alias("original_id")).agg(
        F.min(metadata).alias("original")
    )
    revisits = salted_join(
        records.where(is_revisit), originals, ["original_id"], "record_id", "left"
    )

    original = when(
        expr("(original.declared_digest = declared_digest) IS NOT FALSE"),
        col("original"),
    )
    resolved = {name: original[name] for name in ("payload_bytes", "payload_digest")}
    resolved |= {
        "refers_to": original["page_id"],
        "error": coalesce("error", when(original.isNull(), MISSING_ORIGINAL)),
    }
    return union_all(
        [records.where(~is_revisit), revisits.withColumns(resolved).drop("original")]
    )


def _find_duplicate_pages(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return revisit pages with their ``original``, plus non-revisit pages that have duplicate rows."""
    page_counts = materialize(pages.groupBy(*pages.drop("payload").columns).count())
    first_page = F.min(
        struct(
            isnull("page_id").alias("last"),
            null_safe_id("page_id").alias("id"),
            "record_id",
            "url",
        )
    )
    digest_groups = page_counts.groupBy("content").agg(
        first_page.alias("original"), F.sum("count").alias("rows")
    )
    candidates = salted_join(
        page_counts, digest_groups.where("rows > 1"), ["content"], "record_id"
    )
    is_revisit = (col("size") >= min_revisit_bytes) & (
        col("original.record_id") != col("record_id")
    )
    duplicates = candidates.where(is_revisit | (col("count") > 1))
    return duplicates.withColumn("original", when(is_revisit, col("original"))).drop(
        "count", "rows"
    )


def _target_uri(url_column: str) -> Column:
    """Percent-encode whitespace and control characters in a URL to prevent header injection."""
    url = coalesce(nullif(col(url_column), lit("")), lit("about:blank"))
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def append_encoded(segment: Column, character: Column) -> Column:
        return concat_ws("%", segment, F.hex(character))

    parts = zip_with(
        split(url, unsafe_pattern),
        regexp_extract_all(url, lit(unsafe_pattern), 0),
        append_encoded,
    )
    return when(url.rlike(unsafe_pattern), array_join(parts, "")).otherwise(url)


def _build_headers(date: Column) -> Column:
    """Build the WARC and HTTP headers for a page, omitting null fields."""

    def format_headers(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            concat(lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))

    is_revisit = isnotnull("original")
    content_type = lit("text/html; charset=utf-8")
    http_headers = format_headers(
        "HTTP/1.1 200 OK", {"Content-Type": content_type, "Content-Length": col("size")}
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _base32("sha1")),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "WARC-Truncated": when(is_revisit, "length"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers).cast("long") + length("payload"),
    }
    return concat(format_headers("WARC/1.1", fields), http_headers).cast("binary")


def _base32(sha1_column: str) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every 10 hex digits to 8 Base32 digits."""
    parts = (
        lpad(conv(substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*parts), _SPARK_DIGITS, _BASE32_DIGITS)


def _write_sorted_chunks(
    chunks: DataFrame, path: str, layout: WriteOptions
) -> DataFrame:
    """Stream each partition into archives. A record's chunks must be contiguous and in order.

    An archive is renamed to its content hash only once it is complete. It becomes visible when Spark
    commits that name to the manifest, so orphaned files from failed or retried tasks are never read.
    """
    spark = chunks.sparkSession
    folder, (fs, base_path) = Folder(spark, path), resolve_filesystem(spark, path)
    if folder.exists():
        raise FileExistsError(path)

    def write_archive(records: Iterator[Iterator[bytes]]) -> dict:
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.open"
        hasher = hashlib.sha1()
        count = 0
        size = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for count, member in enumerate(records, 1):
                for part in member:
                    hasher.update(part)
                    size += archive.write(part)
                if size >= layout.archive_bytes:
                    break
        name = f"{hasher.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{base_path}/{name}")
        return {"archive": [name], "records": [count], "bytes": [size]}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            _compress(record_chunks, layout.level)
            for _, record_chunks in groupby(rows, itemgetter("record_id"))
        )
        for first_record in records:
            yield pa.record_batch(write_archive(chain([first_record], records)))

    manifest = chunks.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    observation = Observation()
    fs.create_dir(base_path)
    manifest.observe(observation, F.count("*").alias("archives")).write.parquet(
        (folder / _MANIFEST).path
    )
    folder.write_note(_FINISHED, str(observation.get["archives"]))
    return spark.read.schema(manifest.schema).parquet((folder / _MANIFEST).path)


def _compress(chunks: Iterator[dict], level: int) -> Iterator[bytes]:
    unique_chunks = (
        next(duplicates) for _, duplicates in groupby(chunks, itemgetter("chunk_no"))
    )
    first_chunk = next(unique_chunks)
    return compress_record(
        first_chunk["head"],
        (chunk["data"] or b"" for chunk in chain([first_chunk], unique_chunks)),
        level,
    )


def _list_archives(folder: Folder) -> tuple[DataFrame, int]:
    if count := folder.read_note(_FINISHED):
        return folder.spark.read.schema("archive string").parquet(
            (folder / _MANIFEST).path
        ), int(count)
    if not folder.exists() or (folder / _MANIFEST).exists():
        raise FileNotFoundError(
            f"{folder.path} is absent, or the write to it did not finish"
        )
    files = list_files(folder.spark, folder.path, names=("*.warc", "*.warc.gz"))
    return files.selectExpr("relative_path AS archive"), files.count()
