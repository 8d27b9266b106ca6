"""Cluster tables by key and run point lookups without a full table scan."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cohortspark.functions.arrays import is_one_of

# Maximum number of keys to push down to Parquet. Larger sets would hit most row groups anyway, so they use a join.
MAX_INLINE_KEYS = 2_000
# The row group size limits how much data a lookup reads per key.
ROW_GROUP_BYTES = 32 << 20


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by the key as a string, so each file, row group and page covers its own key range."""
    string_key = col(key).cast("string")
    return rows.repartitionByRange(string_key).sortWithinPartitions(string_key)


def bloom_filter_options(key: str) -> dict[str, str]:
    """Return writer options for a Bloom filter on the key, to skip row groups that min/max pruning misses."""
    return {
        "parquet.block.size": str(ROW_GROUP_BYTES),
        f"parquet.enable.dictionary#{key}": "false",
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{key}": "10",
    }


class LookupKeys:
    """The distinct non-null ``values`` of the string column ``key``, reusable for lookups in multiple tables."""

    def __init__(self, rows: DataFrame, key: str, max_inline: int = MAX_INLINE_KEYS):
        self._key = key
        self.values = rows.select(key).dropna().distinct()
        key_rows = self.values.take(max_inline + 1)
        self.are_few = len(key_rows) <= max_inline
        self._condition = (
            is_one_of(key, [row[0] for row in key_rows]) if self.are_few else None
        )

    def look_up(self, read_filtered: Callable[[Column], DataFrame]) -> DataFrame:
        """Return the rows matching any key. ``read_filtered`` applies a predicate to a table, like ``where``."""
        if self._condition is not None:
            return read_filtered(self._condition)
        return read_filtered(lit(True)).join(self.values, self._key, "left_semi")
