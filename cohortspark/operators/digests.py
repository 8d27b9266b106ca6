"""Compute a file group's checksum: the MD5 of its file checksums, sorted and concatenated without a separator."""

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    collect_list,
    get,
    inline,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

# Maximum number of checksums to concatenate into a single value (about 8 MB).
MAX_CONCAT_CHECKSUMS = 250_000
# Checksums are uniformly distributed, so a four-digit hex prefix splits a group into 65,536 evenly sized ranges.
RANGE_PREFIX_LENGTH = 4


def compute_group_checksums(
    df: DataFrame, key: str, max_group_size: int, chunk_size: int = MAX_CONCAT_CHECKSUMS
) -> DataFrame:
    """Compute ``child_count`` and ``dir_md5`` over non-null ``checksum`` values, grouped by the string column ``key``.

    ``max_group_size`` is an upper bound on the row count per key, used to decide whether groups fit in memory.
    """
    df = df.select(key, "checksum").dropna()
    if max_group_size > chunk_size:
        return _hash_chunks(_build_sorted_chunks(df, key, chunk_size), key, chunk_size)
    checksums = sort_array(collect_list("checksum"))
    return df.groupBy(key).agg(
        array_size(checksums).cast("bigint").alias("child_count"),
        F.md5(array_join(checksums, "")).alias("dir_md5"),
    )


def _build_sorted_chunks(df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Sort and concatenate each group in parallel by prefix range. Oversized ranges stay run-length encoded."""
    counts_df = df.groupBy(key, "checksum").agg(F.count("*").alias("copies"))
    ranges_df = counts_df.groupBy(
        key, substring("checksum", 1, RANGE_PREFIX_LENGTH)
    ).agg(
        sort_array(collect_list(struct("checksum", "copies"))).alias("runs"),
        F.sum("copies").alias("children"),
    )
    concatenated = array_join(
        transform(
            "runs", lambda run: repeat(run["checksum"], run["copies"].cast("int"))
        ),
        "",
    )

    def build_chunk(sort_key, text, repeats, count):
        return struct(
            sort_key.alias("first"),
            text.alias("text"),
            repeats.alias("repeats"),
            count.alias("children"),
        )

    single_chunk = array(
        build_chunk(get("runs", 0)["checksum"], concatenated, lit(1), col("children"))
    )
    run_chunks = transform(
        "runs",
        lambda run: build_chunk(
            run["checksum"], run["checksum"], run["copies"], run["copies"]
        ),
    )
    return ranges_df.select(
        key,
        inline(when(col("children") <= chunk_size, single_chunk).otherwise(run_chunks)),
    )


def _hash_chunks(chunks_df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Stream each group's chunks through one hash in order, without buffering them. MD5 cannot be parallelized."""

    def hash_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = []
        chunks = (
            chunk
            for batch in batches
            for chunk in batch.itertuples(index=False, name=None)
        )
        for group_key, group in groupby(chunks, key=lambda chunk: chunk[0]):
            md5 = hashlib.md5(usedforsecurity=False)
            child_count = 0
            for _, text, repeats, count in group:
                child_count += count
                for offset in range(0, repeats, chunk_size):
                    md5.update(text.encode() * min(chunk_size, repeats - offset))
            results.append((group_key, child_count, md5.hexdigest()))
            if len(results) == chunk_size:
                yield pd.DataFrame(results)
                results = []
        if results:
            yield pd.DataFrame(results)

    sorted_df = (
        chunks_df.repartition(key).sortWithinPartitions(key, "first").drop("first")
    )
    return sorted_df.mapInPandas(
        hash_partition, f"`{key}` string, child_count bigint, dir_md5 string"
    )
