"""File checksums, set digests and content-derived IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    get,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    try_to_binary,
    when,
)


def get_checksum(checksums: Column | str, checksum_type: str) -> Column:
    """Return the checksum of the given type from a file's checksum array, or null if there is none."""
    return get(
        F.filter(checksums, lambda entry: entry["checksum_type"] == checksum_type), 0
    )["checksum"]


def decode_base64(text: Column | str) -> Column:
    return try_to_binary(text, lit("base64"))


def md5_hex(md5_base64: Column | str) -> Column:
    """Convert a bucket listing's base64 MD5 to lowercase hex. Return null unless it decodes to 16 bytes."""
    digest = decode_base64(md5_base64)
    return when(octet_length(digest) == 16, lower(F.hex(digest)))


def deterministic_uuid(*parts: Column | str) -> Column:
    """Derive a version 8 UUID from a hash of ``parts`` so that task retries produce the same ID."""
    digest = sha2(to_json(struct(*parts)), 256)
    return regexp_replace(
        digest, r"(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )


def set_digest(value: Column | str) -> Column:
    """Aggregate distinct strings into an order-independent digest, summing hash chunks to avoid collecting them."""
    value_hash = sha2(value, 256)
    chunks = (
        conv(substring(value_hash, start, 15), 16, 10).cast("decimal(38, 0)")
        for start in range(1, 60, 15)
    )
    return sha2(concat_ws(" ", *(F.sum(chunk).cast("string") for chunk in chunks)), 256)
