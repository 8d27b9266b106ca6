"""Tests for row numbering, running totals and joins on skewed data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from cohortspark.operators import ordering
from cohortspark.operators.skew import (
    fan_out_join,
    adaptive_skew_join,
    salted_join,
    with_group_totals,
)
from tests.support import column, executed_plan, create_df, collect_tuples

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark, configure):
    """Return a 60,000-row DataFrame in which half the rows share the hot key 0."""
    configure(LARGE_DATA_CONF)
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 1000) AS key"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = column(
        df.groupBy(spark_partition_id()).agg(
            count("*").alias("size"), F.max(F.hash("*"))
        ),
        "size",
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("size", [0, 1, 5, 3000])
def test_running_total_matches_sequential_sum(spark, size):
    rng = random.Random(size)
    keys = {
        (
            rng.choice([None, "hot", "hot", "é", str(n % 40)]),
            rng.choice([None, 1.5, -2.0]),
            str(n),
        )
        for n in range(size)
    }
    df = create_df(
        spark,
        "g string, x double, y string, n int",
        [(*key, rng.randint(-5, 5)) for key in sorted(keys, key=str)],
    )
    totals, expected = Counter(), []
    for row in collect_tuples(df):
        totals[row[0]] += row[-1]
        expected.append((*row, totals[row[0]]))
    assert collect_tuples(ordering.running_total(df, ["g"], ["x", "y"], "n")) == [
        (*row, totals[row[0]]) for row in expected
    ]


def test_number_rows_distributes_hot_key_across_partitions(skewed):
    numbered_df = ordering.number_rows(skewed, ["key"], ["id"])
    assert (
        numbered_df.filter(
            "key = 0 AND row_no = id / 2 + 1 AND group_size = 30000"
        ).count()
        == 30_000
    )
    assert max_partition_fraction(numbered_df.filter("row_no > 0")) < 0.3


def test_group_totals_distribute_hot_key_across_partitions(skewed):
    totals_df = with_group_totals(
        skewed, ["key"], "id", rows=(F.sum, lit(1)), last=(F.max, "id")
    )
    assert collect_tuples(totals_df.filter("key < 2").drop("id").distinct()) == [
        (0, 30_000, 59_998),
        (1, 60, 59_001),
    ]
    assert max_partition_fraction(totals_df.filter("rows > 0")) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(0 if how != "left_anti" else 1, 1000, 3).selectExpr(
        "int(id) AS key", "-id AS value"
    )
    joined_df = salted_join(skewed, lookup_df, ["key"], "id", how)
    assert collect_tuples(joined_df) == collect_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_fan_out_join_distributes_hot_key_across_partitions(spark, skewed):
    right_df = spark.range(10).selectExpr("id DIV 10 AS key", "id AS partner")
    joined_df = fan_out_join(skewed, right_df, "key", "id")
    assert joined_df.count() == joined_df.distinct().count() == 300_000
    assert max_partition_fraction(joined_df) < 0.3


def test_adaptive_join_to_aggregate_splits_skewed_partition(skewed, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    assert "skew=true" in executed_plan(
        adaptive_skew_join(skewed, skewed.groupBy("key").count(), "key")
    )


def test_top_rows_applies_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in executed_plan(
        ordering.top_rows(skewed, ["id"], 3, ["key"])
    )
    page_df = ordering.top_rows(skewed, [desc("id")], 2, offset=1)
    assert "TakeOrderedAndProject" in executed_plan(page_df)
    assert collect_tuples(page_df, "row_no", "id") == [(2, 59_998), (3, 59_997)]


def test_explode_range_handles_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SPAN_CHUNK", 4)
    ranges_df = create_df(
        spark, "first bigint, last bigint", [(-3, 9), (20, 20), (None, None)]
    )
    assert column(ordering.explode_range(ranges_df, "first", "last", "n"), "n") == [
        *range(-3, 10),
        20,
    ]
