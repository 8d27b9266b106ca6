"""Approximate aggregations that shuffle a fixed-size summary per task, regardless of input size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from cohortspark.functions.arrays import coalesce_to_empty_array
from cohortspark.operators.fields import field_values
from cohortspark.sources.scratch import materialize_measured

# 2**14 HyperLogLog registers: 16 KB at most, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_PRECISION)


def approx_cardinality(
    documents: DataFrame, by: Sequence[str] = (), **fields: str
) -> DataFrame:
    """Return each group's exact ``doc_count`` and an approximate distinct count per field, aliased to its keyword."""
    # Zip the arrays before exploding, so one scan feeds all sketches without a Cartesian product.
    arrays = (
        coalesce_to_empty_array(field_values(documents, field)).alias(name)
        for name, field in fields.items()
    )
    exploded_df = documents.select(
        *by, posexplode_outer(arrays_zip(*arrays)).alias("_index", "_values")
    )
    estimates = (
        hll_sketch_estimate(distinct_sketch(col("_values")[name])).alias(name)
        for name in fields
    )
    return exploded_df.groupBy(*by).agg(
        count_if(zeroifnull("_index") == 0).alias("doc_count"), *estimates
    )


def approx_percentiles(
    documents: DataFrame, name: str, percents: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return the approximate percentile ``pct_value`` and the exact ``value_count`` for each group and ``pct``."""
    values_df = documents.select(
        *by,
        explode(field_values(documents, name).cast("array<double>")).alias("_value"),
    )
    estimates = percentile_approx(
        "_value", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    summary_df = values_df.groupBy(*by).agg(
        count("*").alias("value_count"), estimates.alias("pct_value")
    )
    return summary_df.select(
        *by,
        inline(arrays_zip(lit(list(percents)).alias("pct"), "pct_value")),
        "value_count",
    )


def frequent_terms(
    documents: DataFrame, name: str, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return all field values that occur in at least ``share`` of the documents, with ``approx_doc_count``.

    Uses lossy counting (Manku and Motwani, 2002). Each batch emits only values whose relative frequency
    in that batch exceeds ``error``, so the long tail of the vocabulary is never shuffled. Counts are
    underestimated by at most ``error`` times the document count, and values with a frequency below
    ``share - error`` are never returned.
    """
    if not 0 <= error < share:
        raise ValueError("error must be at least 0 and below share")

    def count_terms_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = pc.value_counts(pc.list_flatten(batch.column(0))).flatten()
            yield pa.record_batch([terms, counts], ["term", "count"]).filter(
                pc.greater(counts, error * batch.num_rows)
            )
            # Use a null term as a sentinel for the total document count.
            yield pa.record_batch(
                [pa.nulls(1, terms.type), pa.array([batch.num_rows])], ["term", "count"]
            )

    terms_df = documents.select(
        field_values(documents, name, distinct=True)
        .cast("array<string>")
        .alias("terms")
    )
    counts_df = (
        terms_df.mapInArrow(count_terms_per_batch, "term string, count bigint")
        .groupBy("term")
        .agg(F.sum("count").alias("approx_doc_count"))
    )
    counts_df, metrics = materialize_measured(
        counts_df, documents=F.max("approx_doc_count")
    )
    return counts_df.dropna().filter(
        col("approx_doc_count") >= (share - error) * (metrics["documents"] or 0)
    )
