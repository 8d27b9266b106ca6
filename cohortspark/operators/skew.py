"""Joins and group aggregations that handle data skew, where one key accounts for a large share of the rows.

Salts are computed by hashing ``salt_by``, a column that varies within a key. Unlike random salts,
they are deterministic across task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortspark.session import get_shuffle_partitions

SALTS_PER_TASK = 4
# Minimum row count for a hot key. Only the most frequent are salted; any other has under 1 percent of the rows.
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 100
# Minimum output row count for a hot key in a many-to-many join.
HOT_KEY_PAIRS = 100_000
# Fraction of rows sampled to detect hot keys. Affects only the query plan, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.005

# An aggregate function that can merge its own partial results (sum, min, max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join materialized, possibly skewed ``rows`` to a table with few rows per key (inner, left, semi or anti).

    Hot keys are detected in one scan of the key columns of ``rows``. Only those keys are salted, with their
    lookup rows replicated across all salts, so other keys cost the same as in a plain join.
    """
    hot_hashes = find_hot_key_hashes(rows, keys)
    if not hot_hashes:
        return rows.join(lookup_df, list(keys), how)
    salted_df, replicated_df = _salt_hot_keys(
        rows, lookup_df, _key_hash(keys).isin(hot_hashes), salt_by
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def adaptive_skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`salted_join`, but let AQE split hot keys. Use when ``rows`` is expensive to recompute.

    AQE handles skew only if both sides come directly from a shuffle, which an aggregate on the join key does
    not. Adding the key's hash to the join keys forces a separate shuffle of that aggregate, the smaller side.
    One bit of the hash is enough and, unlike the full hash, barely increases the compressed shuffle size.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    left_df, right_df = (
        df.withColumn("_hash", _key_hash(keys).bitwiseAND(1))
        for df in (rows, lookup_df)
    )
    return left_df.join(right_df, [*keys, "_hash"], how).drop("_hash")


def fan_out_join(
    rows: DataFrame, right_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Perform a salted many-to-many inner join.

    AQE sees the size of the join inputs but not of the output, so ``rows`` is always salted.
    Rows of ``right_df`` are replicated across the salts used by their key.
    """
    salted_df = rows.withColumn("_salt", _salt(rows, salt_by))
    return _join_with_fixed_partitions(
        salted_df, salted_df.select(key, "_salt").distinct().join(right_df, key), key
    )


def profiled_fan_out_join(
    rows: DataFrame, right_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join like :func:`fan_out_join`, but avoid shuffling a wide ``right_df`` twice.

    One scan of the join key on both sides finds the keys with many output rows, and only those are salted.
    """
    key_hash = _key_hash([key])
    hashes_df = (
        rows.select(key_hash, lit(True))
        .union(right_df.select(key_hash, lit(False)))
        .toDF("_hash", "_left")
    )
    pair_count = count_if("_left").cast("double") * count_if(~col("_left"))
    pair_counts_df = hashes_df.groupBy("_hash").agg(pair_count.alias("_pairs"))
    hot_keys = (
        pair_counts_df.filter(col("_pairs") >= HOT_KEY_PAIRS)
        .orderBy(desc("_pairs"))
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows.join(right_df, key)
    return _join_with_fixed_partitions(
        *_salt_hot_keys(
            rows, right_df, key_hash.isin([row["_hash"] for row in hot_keys]), salt_by
        ),
        key,
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, /, **totals: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without sending a whole group to one task.

    The window runs only over partial aggregates, one per salt, and the results are joined back on
    key and salt. Rows with a null key get null aggregates.
    """
    salted_df = rows.withColumn("_salt", _salt(rows, salt_by))
    partial_aggs = (
        agg_func(value).alias(name) for name, (agg_func, value) in totals.items()
    )
    final_aggs = {
        name: agg_func(name).over(Window.partitionBy(*keys))
        for name, (agg_func, _) in totals.items()
    }
    totals_df = (
        salted_df.groupBy(*keys, "_salt").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted_df.join(totals_df, [*keys, "_salt"], "left").drop("_salt")


def repartition_with_salt(
    rows: DataFrame, keys: Sequence[str], salt_by: str, probed: DataFrame
) -> DataFrame:
    """Repartition by ``keys`` and a new ``_salt``, salting only keys that are hot in the materialized ``probed``."""
    hot_hashes = find_hot_key_hashes(probed, keys)
    if not hot_hashes:
        return rows.repartition(*keys).withColumn("_salt", lit(0))
    salt = when(_key_hash(keys).isin(hot_hashes), _salt(rows, salt_by)).otherwise(0)
    return rows.withColumn("_salt", salt).repartition(*keys, "_salt")


def find_hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Sample materialized ``rows`` and return the hashes of the most frequent hot keys."""
    counts_df = (
        rows.select(_key_hash(keys).alias("_hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("_hash")
        .count()
    )
    hot_keys = (
        counts_df.filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return [row["_hash"] for row in hot_keys]


def _salt_hot_keys(
    rows: DataFrame, right_df: DataFrame, is_hot: Column, salt_by: str
) -> tuple[DataFrame, DataFrame]:
    salted_df = rows.withColumn(
        "_salt", when(is_hot, _salt(rows, salt_by)).otherwise(0)
    )
    max_salt = when(is_hot, _salt_count(rows) - 1).otherwise(0)
    return salted_df, right_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def _join_with_fixed_partitions(
    salted_df: DataFrame, replicated_df: DataFrame, key: str
) -> DataFrame:
    """Join with a fixed partition count, so AQE cannot coalesce small inputs with a large output into one task."""
    repartitioned_df = salted_df.repartition(
        get_shuffle_partitions(salted_df.sparkSession), key, "_salt"
    )
    return repartitioned_df.join(replicated_df.hint("merge"), [key, "_salt"]).drop(
        "_salt"
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so both sides of a join match even if their integer types differ in width."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def _salt_count(rows: DataFrame) -> int:
    return SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)


def _salt(rows: DataFrame, salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_salt_count(rows))).cast("int")
