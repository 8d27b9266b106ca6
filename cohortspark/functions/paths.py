"""Column expressions for slash-separated paths. Directories have no trailing slash, except for ``/``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

# Escaped in this order: characters reserved by encode_object_name, colons (rejected by Hadoop), hidden-file
# prefixes, compression extensions, and the empty last segment of an object name that ends in a slash.
_ESCAPES = {
    "%": "%25",
    "~": "%7E",
    ":": "%3A",
    "(?<![^/])_": "%5F",
    r"(?<![^/])\.": "%2E",
    r"(?i)\.(?=(gz|gzip|bz2|deflate|snappy|lz4|zstd?)\z)": "%2E",
    r"(?<![^/])\z": "%",
}
_MAX_NAME_BYTES = 245


def strip_prefix(path: Column | str, prefix: str) -> Column:
    """Remove ``prefix`` from a path that is known to start with it."""
    return substr(path, lit(len(prefix) + 1))


def name_stem(name: Column) -> Column:
    """Return a file name up to its first dot, if any. For alignment files, this is the sample name."""
    return substring_index(name, ".", 1)


def path_depth(path: Column) -> Column:
    """Return the number of segments in an absolute path (0 for ``/``)."""
    return when(path == "/", 0).otherwise(
        length(path) - length(replace(path, lit("/")))
    )


def ancestor(path: Column, depth: Column) -> Column:
    """Return the first ``depth`` segments of an absolute path."""
    return when(depth == 0, "/").otherwise(
        call_function("substring_index", path, lit("/"), depth + 1)
    )


def parent(path: Column) -> Column:
    return ancestor(path, path_depth(path) - 1)


def parent_dir(relative_path: Column | str) -> Column:
    """Return a relative path up to its last slash, or an empty string if it has none."""
    return regexp_extract(relative_path, r"(?s)\A(.*)/", 1)


def derive_key(name: Column, pattern: str, replacement: str) -> Column:
    """Derive a join key from a name that fully matches ``pattern``. Other names are returned unchanged."""
    return regexp_replace(name, rf"(?s)\A(?:{pattern})\z", replacement)


def encode_object_name(object_name: Column | str) -> Column:
    """Encode a bucket object name as a filesystem-safe path that Spark reads as plain text.

    Directories get a ``~`` suffix so that ``a`` and ``a/b`` can coexist. Segments that are too long are split
    across nested directories with a ``~~`` suffix. Special characters are percent-encoded.
    """
    for pattern, replacement in _ESCAPES.items():
        object_name = regexp_replace(object_name, pattern, replacement)

    def split_long_name(name: Column) -> Column:
        chunked = regexp_replace(name, r"(?s)(.{1,60})(?=[^_.])", "$1~~/")
        return when(octet_length(name) > _MAX_NAME_BYTES, chunked).otherwise(name)

    return array_join(transform(split(object_name, "/"), split_long_name), "~/")


def decode_object_name(file_path: Column | str) -> Column:
    """Recover the object name from a path produced by :func:`encode_object_name`."""
    return percent_decode(regexp_replace(file_path, r"~~/|~|%\z", ""))


def percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
