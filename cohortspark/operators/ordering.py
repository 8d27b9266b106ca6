"""Ranking, row numbering and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from cohortspark.session import get_shuffle_partitions
from cohortspark.sources.scratch import materialize

SPAN_CHUNK = 100_000


def top_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    size: int,
    group_by: Sequence[str] = (),
    offset: int = 0,
) -> DataFrame:
    """Return the first ``size`` rows after ``offset`` in each group, with their rank in the group as ``row_no``.

    Spark plans this as a per-task top-k before the shuffle, so a large group costs no more than
    a small one. ``order_by`` should end with a unique column to break ties.
    """
    if size < 0 or offset < 0:
        raise ValueError("size and offset cannot be negative")
    candidates = rows if group_by else rows.orderBy(*order_by).limit(offset + size)
    ranked_df = candidates.withColumn(
        "row_no", row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter((col("row_no") > offset) & (col("row_no") <= offset + size))


def running_total(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_column`` within each group, and ``group_total``.

    ``order_by`` is ascending and must be unique within a group. A plain window would sort each group in a
    single task. Instead, the rows are range-partitioned and the window runs per partition. The few groups
    that cross a partition boundary are then adjusted by their subtotals from the other partitions.
    """
    # Materialize because range boundaries are sampled, and both uses below must see the same partitioning.
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group_by) if group_by else lit(0)
    )

    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_offsets = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            "_group",
            "_slice",
            F.sum("_sum").over(preceding_window).alias("_earlier"),
            (F.sum("_sum").over(group_window) - col("_sum")).alias("_elsewhere"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )

    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    repartitioned_df = partitioned_df.repartitionById(
        get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    # Each boundary splits at most one group, so at most two rows per shuffle partition are broadcast.
    return repartitioned_df.join(
        broadcast(partition_offsets), ["_group", "_slice"], "left"
    ).select(
        *rows.columns,
        (F.sum(value_column).over(running_window) + zeroifnull("_earlier")).alias(
            "running_total"
        ),
        (F.sum(value_column).over(total_window) + zeroifnull("_elsewhere")).alias(
            "group_total"
        ),
    )


def number_rows(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` and ``group_size``. ``order_by`` is ascending and must be unique within a group."""
    totals = running_total(
        rows.withColumn("_one", lit(1)), group_by, order_by, "_one"
    ).drop("_one")
    return totals.withColumnsRenamed(
        {"running_total": "row_no", "group_total": "group_size"}
    )


def with_lead(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    **lead_columns: str,
) -> DataFrame:
    """For each ``name=column`` pair, add ``name`` with the next row's ``column``, or null on a group's last row.

    Equivalent to ``lead``, for groups of any size. ``order_by`` is ascending and must be unique within a group.
    """
    numbered_df = materialize(
        number_rows(rows, group_by, order_by).withColumn("_group", struct(*group_by))
    )
    aliased_columns = (col(column).alias(name) for name, column in lead_columns.items())
    next_rows = numbered_df.select(
        "_group", (col("row_no") - 1).alias("row_no"), *aliased_columns
    )
    return numbered_df.join(next_rows, ["_group", "row_no"], "left").select(
        *rows.columns, *lead_columns
    )


def explode_range(rows: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Explode the integers from column ``first`` to ``last`` into ``name``, repartitioning long ranges in chunks."""
    chunks = rows.withColumn("_start", explode(sequence(first, last, lit(SPAN_CHUNK))))
    repartitioned_df = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    numbers = sequence("_start", least(col("_start") + (SPAN_CHUNK - 1), last))
    return repartitioned_df.withColumn(name, explode(numbers)).drop(
        "_start", first, last
    )
