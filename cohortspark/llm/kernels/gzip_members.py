"""Read multi-member gzip files (RFC 1952), tracking member offsets and resynchronizing after corrupt data."""

import io
import re
import zlib
from typing import BinaryIO

GZIP_WBITS = 31
# A member's two magic bytes, followed by its compression method.
GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 16 << 10


class GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members from the file's current position. Corrupt input raises ``zlib.error`` or ``EOFError``.

    A single read never spans two members, so the last byte read belongs to the member :meth:`offset_of` refers to.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._pending = b""
        self._member = None
        self._position = self._member_position = 0
        self.member_offset = self._taken = file.tell()

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def offset_of(self, position: int) -> int | None:
        """Return the current member's file offset if its decompressed data starts at ``position``, else ``None``."""
        return self.member_offset if position == self._member_position else None

    def readinto(self, buffer: memoryview) -> int:
        while self._member or self._begin_member():
            data = self._member.decompress(self._pending, len(buffer))
            if self._member.eof:
                self._pending, self._member = self._member.unused_data, None
            else:
                self._pending = self._member.unconsumed_tail
            if data:
                buffer[: len(data)] = data
                self._position += len(data)
                return len(data)
            if self._member and not self._pending and not self._refill():
                raise EOFError("the file ends inside a gzip member")
        return 0

    def _begin_member(self) -> bool:
        """Skip any zero padding and start the next member. Return ``False`` at end of file."""
        while not (remaining := self._pending.lstrip(b"\0")):
            if not self._refill():
                return False
        self._pending, self._member = remaining, zlib.decompressobj(GZIP_WBITS)
        self.member_offset, self._member_position = (
            self._taken - len(remaining),
            self._position,
        )
        return True

    def _refill(self) -> bool:
        self._pending = self._file.read(_READ_BYTES)
        self._taken += len(self._pending)
        return bool(self._pending)


def seek_member(file: BinaryIO, start: int, prefix_pattern: re.Pattern[bytes]) -> bool:
    """Seek to the first member at or after ``start`` whose content begins with ``prefix_pattern``. Return whether one exists."""
    while True:
        file.seek(start)
        # The second half is lookahead for decompressing members that start in the first half.
        block = file.read(2 * _READ_BYTES)
        if not block:
            return False
        for match in re.finditer(
            GZIP_MAGIC, block[: _READ_BYTES + len(GZIP_MAGIC) - 1]
        ):
            if prefix_pattern.match(_decompress_prefix(block[match.start() :])):
                file.seek(start + match.start())
                return True
        start += _READ_BYTES


def _decompress_prefix(member: bytes) -> bytes:
    try:
        return zlib.decompressobj(GZIP_WBITS).decompress(member, 32)
    except zlib.error:
        return b""
