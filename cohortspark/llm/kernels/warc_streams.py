"""Stream WARC records (ISO 28500) to and from chunks, keeping one chunk in memory regardless of record size."""

import base64
import hashlib
import io
import itertools
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

from cohortspark.llm.kernels.gzip_members import (
    GZIP_WBITS,
    GZIP_MAGIC,
    GzipMemberReader,
    seek_member,
)

# Record headers are buffered in full, so headers over this limit are treated as corrupt.
MAX_HEADER_BYTES = 64 << 20
_VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
_END_OF_RECORD = b"\r\n\r\n"
_DECOMPRESSION_ERRORS = (EOFError, zlib.error)
_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

NOT_A_RECORD = "not a record"
BAD_HEADER = "bad header"
TRUNCATED = "cut off"
DIGEST_MISMATCH = "wrong digest"
BAD_COMPRESSION = "bad compression"


class Chunk(NamedTuple):
    """A chunk of a record's payload, with the cumulative payload length and SHA-1 through the end of the chunk."""

    record_id: str | None = None
    chunk_no: int = 0
    is_last: bool = True
    fields: dict[str, str] | None = None
    head: bytes | None = None
    data: bytes = b""
    payload_bytes: int | None = None
    payload_digest: str | None = None
    error: str | None = None
    record_offset: int | None = None


class _Digests:
    """Incremental hashers for a payload's SHA-1 and for each digest declared in its record header."""

    def __init__(self, fields: dict[str, str], http_head: bytes):
        self.length, self._payload = 0, hashlib.sha1()
        self._running = [self._payload]
        self._declared = []
        # Revisit, truncated and segmented records declare the digest of a payload they do not fully contain.
        is_partial = (
            fields.get("warc-type") == "revisit"
            or {"warc-truncated", "warc-segment-number"} & fields.keys()
        )
        digest_prefixes = {"warc-block-digest": http_head} | (
            {} if is_partial else {"warc-payload-digest": b""}
        )
        for name, prefix in digest_prefixes.items():
            algorithm, _, expected = fields.get(name, "").lower().partition(":")
            if (algorithm, prefix) == ("sha1", b""):
                self._declared.append((self._payload, expected))
            elif algorithm in _ALGORITHMS:
                self._running.append(hashlib.new(algorithm, prefix))
                self._declared.append((self._running[-1], expected))

    def update(self, data: bytes) -> None:
        self.length += len(data)
        for hasher in self._running:
            hasher.update(data)

    def so_far(self) -> str:
        return _base32(self._payload.digest())

    def are_as_declared(self) -> bool:
        pairs = (
            (hasher.digest(), expected.rstrip("="))
            for hasher, expected in self._declared
        )
        return all(
            expected == digest.hex() or expected == _base32(digest).lower()
            for digest, expected in pairs
        )


def read_chunks(
    archive: BinaryIO, chunk_bytes: int, is_gzipped: bool = False
) -> Iterator[Chunk]:
    """Yield chunks from the current position of a buffered, seekable archive. Corrupt data yields an ``error`` chunk.

    Reading resumes at the next record or, after a decompression error, at the next gzip member that starts with one.
    Compression is detected from the magic bytes, falling back to ``is_gzipped`` if they are corrupt.
    """
    magic = archive.peek(len(GZIP_MAGIC))
    if not magic.startswith(GZIP_MAGIC[:1]) and (
        magic.startswith(b"WARC") or not is_gzipped
    ):
        yield from _read_records(archive, chunk_bytes, lambda position: position)
        return
    while True:
        reader = GzipMemberReader(archive)
        try:
            for chunk in _read_records(
                io.BufferedReader(reader), chunk_bytes, reader.offset_of
            ):
                yield chunk
                if chunk.error == BAD_COMPRESSION:
                    break
            else:
                return
        except _DECOMPRESSION_ERRORS:
            yield Chunk(error=BAD_COMPRESSION, record_offset=reader.member_offset)
        if not seek_member(archive, reader.member_offset + 1, _VERSION):
            return


def read_record_at(
    offset: int, archive: BinaryIO, chunk_bytes: int, is_gzipped: bool = False
) -> Iterator[Chunk]:
    """Yield the chunks of the record starting at ``offset``, or an ``error`` chunk."""
    archive.seek(offset)
    for chunk in read_chunks(archive, chunk_bytes, is_gzipped):
        if chunk.record_offset != offset:
            break
        yield chunk
        if chunk.is_last:
            return
    yield Chunk(error=NOT_A_RECORD, record_offset=offset)


def _read_records(
    stream: BinaryIO, chunk_bytes: int, resolve_offset: Callable[[int], int | None]
) -> Iterator[Chunk]:
    is_resyncing = False
    while line := stream.readline(1 << 16):
        if _VERSION.fullmatch(line):
            for chunk in _read_record(
                stream, line, chunk_bytes, resolve_offset(stream.tell() - len(line))
            ):
                yield chunk
            is_resyncing = chunk.error is not None
        elif line.strip() and not is_resyncing:
            is_resyncing = True
            yield Chunk(
                head=line,
                error=NOT_A_RECORD,
                record_offset=resolve_offset(stream.tell() - len(line)),
            )


def _read_record(
    stream: BinaryIO, version_line: bytes, chunk_bytes: int, offset: int | None
) -> Iterator[Chunk]:
    head = version_line + _read_headers(stream, MAX_HEADER_BYTES)
    fields, remainder = _parse_headers(head)
    record_id = fields.get("warc-record-id")
    content_length = fields.get("content-length", "")
    if (
        remainder is None
        or record_id is None
        or not re.fullmatch(r"[0-9]{1,18}", content_length)
    ):
        yield Chunk(
            record_id, fields=fields, head=head, error=BAD_HEADER, record_offset=offset
        )
        return
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_head = (
        _read_headers(stream, min(int(content_length), MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    head = head + http_head
    payload_size = int(content_length) - len(http_head)
    digests = _Digests(fields, http_head)

    for chunk_no in itertools.count():
        read_size = min(chunk_bytes, payload_size - digests.length)
        try:
            data = stream.read(read_size)
            error = TRUNCATED if len(data) < read_size else None
        except _DECOMPRESSION_ERRORS:
            data, error = b"", BAD_COMPRESSION
        digests.update(data)
        is_last = error is not None or digests.length == payload_size
        if is_last and error is None and not digests.are_as_declared():
            error = DIGEST_MISMATCH
        yield Chunk(
            record_id,
            chunk_no,
            is_last,
            fields,
            head,
            data,
            digests.length,
            digests.so_far(),
            error,
            offset,
        )
        if is_last:
            return


def compress_record(
    head: bytes, chunks: Iterable[bytes], level: int
) -> Iterator[bytes]:
    """Compress a record into one gzip member. Raise if the payload's length or digest does not match ``head``."""
    fields, http_head = _parse_headers(head)
    digests = _Digests(fields, http_head)
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    yield compressor.compress(head)
    for data in chunks:
        digests.update(data)
        yield compressor.compress(data)
    if (
        len(http_head) + digests.length != int(fields["content-length"])
        or not digests.are_as_declared()
    ):
        raise ValueError(
            f"the chunks of {fields.get('warc-record-id')} are not the payload that its header declares"
        )
    yield compressor.compress(_END_OF_RECORD) + compressor.flush()


def _read_headers(stream: BinaryIO, limit: int) -> bytes:
    """Read through the first empty line, up to ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(head: bytes) -> tuple[dict[str, str], bytes | None]:
    """Return the WARC fields keyed by lowercase name, and the remaining bytes (None if the header is unterminated)."""
    header, *remainder = re.split(rb"\r?\n\r?\n", head, maxsplit=1)
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")[1:]
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    return fields, remainder[0] if remainder else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")
