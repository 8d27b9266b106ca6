"""WARC tests using a reference parser and round trips. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from cohortspark.llm import queries, warc
from cohortspark.llm.kernels import warc_streams
from cohortspark.llm.support.steps import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import (
    at,
    column,
    collect_dicts,
    create_df,
    read_rows,
    collect_tuples,
)

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows),
        "payload",
        "record_id",
        "content",
        "size",
        "original",
        "head",
    )


def expected_record_metadata(rows, min_revisit_bytes=0):
    first_id_by_payload = {}
    for page_id, _, html in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        is_revisit = (
            payload in first_id_by_payload and len(payload) >= min_revisit_bytes
        )
        first_id = first_id_by_payload.setdefault(payload, page_id)
        yield page_id, len(payload), sha1(payload), (
            "revisit" if is_revisit else "response"
        ), (first_id if is_revisit else None)


def parse_warc_records(archive_dir: Path) -> list[tuple[dict, bytes]]:
    """Parse the archives in memory and return each record's header fields and content block."""
    records = []
    for remaining in (
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    ):
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (
                version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
            )
            records.append((fields, remaining[:length]))
            remaining = remaining[length + 4 :]
    return sorted(records, key=lambda record: record[0]["WARC-Record-ID"])


def record(name: str, block: bytes, *header_lines: str) -> bytes:
    header = [
        "WARC/1.0",
        f"warc-record-id: {name}",
        f"Content-Length: {len(block)}",
        *header_lines,
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    embedded_record = record("inner", b"x").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x" * 1000,
        "x" * 1001,
        generate_text(1, 50_000),
        generate_text(1, 50_000),
        embedded_record,
    ]
    urls = [
        None,
        "",
        "http://example.org/a b\r\nWARC-Type: forged",
        "http://example.org/é",
    ]
    rows = [(50 - n, urls[n % 4], text) for n, text in enumerate(texts)] + [
        (None, None, "one")
    ]
    rows += rows[:8]
    write_options = warc.WriteOptions(archive_bytes=1500)
    path = str(tmp_path / "new")
    manifest_df = warc.archive_pages(
        create_pages_df(spark, rows),
        path,
        min_revisit_bytes,
        chunk_bytes=700,
        layout=write_options,
    )
    assert (
        sum(column(manifest_df, "records")) == len(set(rows))
        and manifest_df.count() > 3
    )

    chunks_df = warc.read_archives(spark, path, chunk_bytes=500)
    records_df = warc.list_records(chunks_df)
    assert set(collect_tuples(records_df, *RECORD_METADATA_COLUMNS)) == set(
        expected_record_metadata(rows, min_revisit_bytes)
    )
    assert column(records_df, "error") == [None] * len(set(rows))
    assert set(column(records_df, "url")) == {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20forged",
        urls[3],
    }

    payloads = {}
    for chunk in collect_dicts(chunks_df.orderBy("chunk_no")):
        payload = payloads[chunk["record_id"]] = (
            payloads.get(chunk["record_id"], b"") + chunk["data"]
        )
        assert len(chunk["data"]) <= 500
        assert (chunk["payload_bytes"], chunk["payload_digest"]) == (
            len(payload),
            sha1(payload),
        )
    assert set(payloads.values()) == {(text or "").encode() for text in texts}


def test_reference_parser_reads_written_archives(spark, tmp_path):
    rows = [
        (2, "http://example.org/copy", "é" * 9),
        (1, "http://example.org/", "é" * 9),
    ]
    warc.archive_pages(
        create_pages_df(spark, rows),
        str(tmp_path / "new"),
        captured_at=at(2024, 2, 29),
        chunk_bytes=5,
    )
    records_by_type = {
        fields["WARC-Type"]: (fields, block)
        for fields, block in parse_warc_records(tmp_path / "new")
    }
    (response, block), (revisit, revisit_block) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert (
        revisit_block
        == b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 18\r\n\r\n"
    )
    assert block == revisit_block + rows[0][2].encode()
    assert (
        response["WARC-Payload-Digest"]
        == revisit["WARC-Payload-Digest"]
        == f"sha1:{sha1(rows[0][2].encode())}"
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2024-02-29T00:00:00Z"
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"] == rows[1][1]
        and "WARC-Profile" not in response
    )


def test_query_returns_metadata_for_every_page(spark, data_root, tmp_path):
    source_rows = [
        tuple(row.values()) for row in read_rows(str(data_root / "sf0.01"), "pages")
    ]
    rows = source_rows + [
        (1000 + n, f"http://example.org/{n}", source_rows[7][2] if n % 4 else None)
        for n in range(150)
    ]
    create_df(spark, PAGE_SCHEMA, rows).repartition(5).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_tuples(
        queries.archive_pages(spark, str(tmp_path)), *RECORD_METADATA_COLUMNS
    ) == list(expected_record_metadata(rows))


def test_rewriting_shuffled_chunks_produces_identical_records(spark, tmp_path):
    source_dir, rewritten_dir, failed_dir = (
        tmp_path / name for name in ("first", "second", "third")
    )
    warc.archive_pages(
        create_pages_df(
            spark, [(n, None, generate_text(n % 5, 300)) for n in range(8)]
        ),
        str(source_dir),
    )
    chunks_df = warc.read_archives(spark, str(source_dir), chunk_bytes=100)
    warc.write_chunks(chunks_df.union(chunks_df).repartition(5), str(rewritten_dir))
    assert parse_warc_records(rewritten_dir) == parse_warc_records(source_dir) != []

    with pytest.raises(Exception, match="not the payload"):
        warc.write_chunks(chunks_df.filter("chunk_no <> 3"), str(failed_dir))
    with pytest.raises(FileNotFoundError):
        warc.read_archives(spark, str(failed_dir))
    with pytest.raises(FileExistsError):
        warc.write_chunks(chunks_df, str(rewritten_dir))
    orphan_revisits_df = warc.list_records(
        chunks_df.filter(col("fields")["warc-type"] == "revisit")
    )
    assert (
        collect_tuples(orphan_revisits_df, "payload_bytes", "error")
        == [(None, warc.MISSING_ORIGINAL)] * 3
    )


def test_empty_input_writes_no_archives_and_uncommitted_files_are_ignored(
    spark, tmp_path
):
    assert (
        warc.archive_pages(create_pages_df(spark, []), str(tmp_path / "new")).count()
        == 0
    )
    (tmp_path / "new" / "left.warc.gz").write_bytes(gzip.compress(record("left", b"x")))
    assert (
        warc.list_records(warc.read_archives(spark, str(tmp_path / "new"))).collect()
        == []
    )


def test_reads_third_party_archives_and_reports_corruption(spark, tmp_path):
    content_type_lines = ["Content-Type: application/http;", " msgtype=response"]
    block = b"HTTP/1.0 200 OK\n\nbody"
    uncompressed_records = [
        record("info", b"software: test\r\n\r\n", "WARC-Type: warcinfo"),
        record(
            "sound",
            block,
            *content_type_lines,
            f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        ),
        b"junk\r\nmore junk\r\n",
        record(
            "altered",
            block,
            *content_type_lines,
            f"WARC-Payload-Digest: sha1:{sha1(b'other')}",
        ),
        b"WARC/1.0\r\nWARC-Record-ID: unmeasured\r\n\r\nlost\r\n\r\n",
        record("short", b"0123456789")[:-9],
    ]
    (tmp_path / "deep").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    members = [
        gzip.compress(record(name, random.Random(0).randbytes(300_000)))
        for name in ("whole", "torn")
    ]
    (tmp_path / "deep" / "torn.warc.gz").write_bytes(b"".join(members)[:-1000])
    records_df = warc.list_records(warc.read_archives(spark, str(tmp_path)))
    assert dict(collect_tuples(records_df, "record_id", "error")) == {
        **dict.fromkeys(["info", "sound", "whole"]),
        None: "not a record",
        "altered": "wrong digest",
        "unmeasured": "bad header",
        "short": "cut off",
        "torn": "bad compression",
    }
    assert column(records_df.filter("error IS NULL"), "payload_bytes") == [
        4,
        18,
        300_000,
    ]


@pytest.mark.parametrize("size", [40, 100_000])
@pytest.mark.parametrize("damaged", [0, 2, 4])
def test_corrupt_gzip_member_does_not_affect_other_records(damaged, size):
    payloads = [
        generate_text(n, size // 5).encode()
        + b"\x1f\x8b\x08"
        + random.Random(n).randbytes(size)
        for n in range(5)
    ]
    records = (
        record(str(n), data, f"WARC-Payload-Digest: sha1:{sha1(data)}")
        for n, data in enumerate(payloads)
    )
    members = list(map(gzip.compress, records))
    member = members[damaged]
    midpoint = len(members[damaged]) // 2
    bit_flipped_members = (
        member[:n] + bytes([member[n] ^ 0xFF]) + member[n + 1 :]
        for n in (0, 2, 12, midpoint, -6)
    )
    for corrupt_member in (*bit_flipped_members, member[:midpoint], member[midpoint:]):
        archive = b"\0\0".join(
            [*members[:damaged], corrupt_member, *members[damaged + 1 :]]
        )
        chunks = list(
            warc_streams.read_chunks(
                io.BufferedReader(io.BytesIO(archive)), 5000, is_gzipped=True
            )
        )
        valid_final_chunks = [
            chunk for chunk in chunks if chunk.is_last and not chunk.error
        ]
        expected = [
            (sha1(payloads[n]), archive.index(members[n]))
            for n in range(5)
            if n != damaged
        ]
        assert [
            (chunk.payload_digest, chunk.record_offset) for chunk in valid_final_chunks
        ] == expected
        assert warc_streams.BAD_COMPRESSION in {chunk.error for chunk in chunks}


def test_fetches_records_by_offset(spark, tmp_path):
    records = [record(f"<{n}>", generate_text(n, 400).encode()) for n in range(90)]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[:60]))
    )
    (tmp_path / "plain.warc").write_bytes(b"".join(records[60:80]))
    concatenated = b"".join(records[80:])
    (tmp_path / "solid.warc.gz").write_bytes(
        gzip.compress(concatenated[:999]) + gzip.compress(concatenated[999:])
    )
    chunks_df = warc.read_archives(spark, str(tmp_path), chunk_bytes=700)
    records_df = warc.list_records(chunks_df)
    assert (
        column(records_df, "error") == [None] * 90
        and records_df.dropna(subset=["record_offset"]).count() == 81
    )

    selected_df = records_df.filter("record_id LIKE '%0>' OR record_id LIKE '<7%'")
    fetched_df = warc.fetch_records(
        selected_df.union(selected_df), str(tmp_path), chunk_bytes=700
    )
    assert (
        collect_tuples(fetched_df)
        == collect_tuples(
            chunks_df.filter(col("record_id").isin(column(selected_df, "record_id")))
        )
        != []
    )
    invalid_locations = [
        (name, offset)
        for name in ("members.warc.gz", "plain.warc")
        for offset in (5, 10**7)
    ]
    not_found_df = warc.fetch_records(
        create_df(spark, "archive string, record_offset long", invalid_locations),
        str(tmp_path),
    )
    assert (
        collect_tuples(
            not_found_df.filter("error IS NOT NULL AND record_id IS NULL"),
            "archive",
            "record_offset",
        )
        == invalid_locations
    )
    assert warc.fetch_records(selected_df.limit(0), str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="no place"):
        warc.fetch_records(records_df, str(tmp_path))


def test_large_record_round_trips_with_bounded_memory():
    chunk_data = bytes(range(256)) * 256
    num_chunks = 1024
    header = f"WARC/1.1\r\nWARC-Record-ID: huge\r\nContent-Length: {len(chunk_data) * num_chunks}\r\n\r\n".encode()
    tracemalloc.start()
    member = b"".join(
        warc_streams.compress_record(
            header, (chunk_data for _ in range(num_chunks)), level=6
        )
    )
    chunks = warc_streams.read_chunks(
        io.BufferedReader(io.BytesIO(member)), len(chunk_data)
    )
    (last_chunk,) = (chunk for chunk in chunks if chunk.is_last)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (last_chunk.chunk_no, last_chunk.payload_digest, last_chunk.error) == (
        num_chunks - 1,
        sha1(chunk_data * num_chunks),
        None,
    )
    assert peak_bytes < len(chunk_data) * num_chunks / 30


def test_fetch_payloads_resolves_revisits_to_original_payload(spark, tmp_path):
    html = {
        0: generate_text(1, 300),
        1: generate_text(1, 300),
        2: generate_text(1, 300),
        3: None,
        4: "",
        5: "é",
    }
    path = str(tmp_path / "web")
    warc.archive_pages(
        create_pages_df(
            spark, [(n, f"https://site.example/{n}", text) for n, text in html.items()]
        ),
        path,
    )
    records_df = materialize(warc.list_records(warc.read_archives(spark, path)))
    page_id_by_record = dict(collect_tuples(records_df, "record_id", "page_id"))

    def copy_last_record(record_id: str, **overrides):
        values = {
            name: lit(value)
            for name, value in {"record_id": record_id, **overrides}.items()
        }
        return records_df.filter("page_id = 5").withColumns(values)

    records_df = records_df.union(copy_last_record("torn", error="cut off")).union(
        copy_last_record("moved", record_offset=10**7)
    )
    selected_df = records_df.filter("page_id > 0")
    chunks_df = warc.fetch_payloads(
        selected_df.union(selected_df), records_df, path, chunk_bytes=500
    )
    payloads = {}
    errors = {}
    for record_id, _, _, data, size, digest, error in collect_tuples(chunks_df):
        if error:
            errors[record_id] = error
            continue
        payload = payloads[page_id_by_record[record_id]] = (
            payloads.get(page_id_by_record[record_id], b"") + data
        )
        assert (size, digest) == (len(payload), sha1(payload))
    assert payloads == {n: (text or "").encode() for n, text in html.items() if n > 0}
    assert errors == {"torn": "cut off", "moved": "not a record"}
