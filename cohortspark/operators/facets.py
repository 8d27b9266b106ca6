"""Exact aggregations over matching documents.

Each array element counts as a value, and nulls are ignored. A document is counted once per bucket,
even if several of its values fall into it. Ties between buckets are broken by ascending value.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_max,
    array_min,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    month,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    var_pop,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, TimestampType

from cohortspark.functions.arrays import coalesce_to_empty_array
from cohortspark.functions.times import utc_date
from cohortspark.operators.clauses import Clause, exists, negate, value_range
from cohortspark.operators.fields import get_field_or_empty, field_values
from cohortspark.operators.frames import union_all
from cohortspark.operators.ordering import (
    explode_range,
    number_rows,
    running_total,
    top_rows,
)
from cohortspark.operators.search import SortKey, sorts_after
from cohortspark.sources.scratch import materialize

_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_UNIT = {"day": 1, "week": 7}
# The Unix epoch was a Thursday, so a three-day offset aligns weekly buckets to Monday.
_DAYS_SINCE_MONDAY = 3


def explode_combinations(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode each document into one row per combination of distinct field values, with one column per field."""
    for i, name in enumerate(names):
        documents = documents.withColumn(
            f"_value_{i}", explode(field_values(documents, name, distinct=True))
        )
    return documents.select(
        *(
            col(f"_value_{i}").alias(name.replace(".", "_"))
            for i, name in enumerate(names)
        )
    )


def top_buckets(
    buckets: DataFrame, value: str, size: int, by: Sequence[str] = ()
) -> DataFrame:
    return top_rows(buckets, [desc("doc_count"), value], size, by)


def term_counts(documents: DataFrame, name: str, **metrics: Column) -> DataFrame:
    """Return each distinct field value as ``term``, with its ``doc_count`` and any aggregates in ``metrics``."""
    exploded = documents.withColumn(
        "term", explode(field_values(documents, name, distinct=True))
    )
    return _count(exploded, ["term"], metrics)


def terms_facet(
    documents: DataFrame, name: str, size: int = 10, **metrics: Column
) -> DataFrame:
    """Return the ``size`` most frequent terms from :func:`term_counts`, ranked by a 1-based ``row_no``."""
    return top_buckets(term_counts(documents, name, **metrics), "term", size)


def terms_facet_with_total(
    documents: DataFrame, name: str, size: int = 10
) -> DataFrame:
    """Compute :func:`terms_facet` and the total document count in one scan. The total is row 0, with a null term."""
    terms = explode(
        concat(
            coalesce_to_empty_array(field_values(documents, name, distinct=True)),
            F.array(lit(None)),
        )
    )
    zero_row = documents.sparkSession.range(1, numPartitions=1).selectExpr("0 AS _one")
    buckets = union_all(
        [documents.select(terms.alias("term"), lit(1).alias("_one")), zero_row]
    ).groupBy("term")
    top_terms = top_buckets(
        buckets.agg(F.sum("_one").alias("doc_count")), "term", size + 1
    )
    return top_terms.withColumn("row_no", col("row_no") - 1)


def terms_facets(
    documents: DataFrame, names: Sequence[str], size: int = 10
) -> DataFrame:
    """Compute :func:`terms_facet` for several fields in one scan, casting values to strings.

    ``other_count`` sums ``doc_count`` over the values of the field that are not returned.
    """
    values = {
        name: field_values(documents, name, distinct=True).cast("array<string>")
        for name in names
    }
    unpivoted = _unpivot_fields(documents, values).select(
        "field_name", explode("_values").alias("term")
    )
    buckets = _count(unpivoted, ["field_name", "term"])
    totals = buckets.groupBy("field_name").agg(F.sum("doc_count").alias("_total"))
    returned_count = F.sum("doc_count").over(Window.partitionBy("field_name"))
    top_terms = top_buckets(buckets, "term", size, ["field_name"]).withColumn(
        "_returned", returned_count
    )
    return top_terms.join(totals, "field_name").selectExpr(
        "field_name", "row_no", "term", "doc_count", "_total - _returned AS other_count"
    )


def value_counts(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count total values, distinct values and documents with no value for each field, in one scan."""
    unpivoted = _unpivot_fields(
        documents, {name: _values_as_text(documents, name) for name in names}
    )
    per_value = (
        unpivoted.select("field_name", explode_outer("_values").alias("_value"))
        .groupBy("field_name", "_value")
        .count()
    )
    per_field = union_all([per_value, _field_names(documents, names)]).groupBy(
        "field_name"
    )
    return per_field.agg(
        _sum_or_zero(when(isnotnull("_value"), col("count"))).alias("value_count"),
        count("_value").alias("distinct_count"),
        _sum_or_zero(when(isnull("_value"), col("count"))).alias("missing_count"),
    )


def _values_as_text(documents: DataFrame, name: str) -> Column:
    """Cast values to strings, preserving equality: -0.0 becomes 0.0 and timestamps become epoch microseconds."""
    field = get_field_or_empty(documents, name)
    if isinstance(field.value_type, FractionalType):
        return transform(field.values(), lambda value: (value + 0).cast("string"))
    if isinstance(field.value_type, TimestampType):
        return transform(
            field.values(), lambda value: unix_micros(value).cast("string")
        )
    return field.values().cast("array<string>")


def compute_field_stats(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute count, min, max, sum, mean, and population variance and stddev per numeric field, in one scan."""
    unpivoted = _unpivot_fields(
        documents,
        {name: field_values(documents, name).cast("array<double>") for name in names},
    )
    values = unpivoted.select("field_name", explode("_values").alias("_value"))
    per_field = union_all([values, _field_names(documents, names)]).groupBy(
        "field_name"
    )
    return per_field.agg(
        count("_value").alias("value_count"),
        F.min("_value").alias("min_value"),
        F.max("_value").alias("max_value"),
        _sum_or_zero("_value").alias("sum_value"),
        avg("_value").alias("mean_value"),
        var_pop("_value").alias("pop_variance"),
        stddev_pop("_value").alias("pop_stddev"),
    )


def metric(
    documents: DataFrame, kind: str, name: str, where: Column | None = None
) -> Column:
    """Build a ``min``, ``max``, ``count``, ``sum`` or ``avg`` aggregate of a field, filtered by ``where``."""
    if kind == "avg":
        return try_divide(
            metric(documents, "sum", name, where),
            metric(documents, "count", name, where),
        )
    field = get_field_or_empty(documents, name, analyzed=False)
    if kind == "min":
        agg_func = F.min
        doc_value = array_min(field.column) if field.is_list else field.column
    elif kind == "max":
        agg_func = F.max
        doc_value = array_max(field.column) if field.is_list else field.column
    elif kind == "count":
        agg_func = _sum_or_zero
        doc_value = array_size(field.values())
    elif kind == "sum":
        agg_func = _sum_or_zero
        doc_value = F.aggregate(field.values(), lit(0.0), lambda acc, x: acc + x)
    else:
        raise ValueError(f"kind must be min, max, count, sum or avg, not {kind!r}")
    return agg_func(doc_value if where is None else when(where, doc_value))


def filter_buckets(
    documents: DataFrame, buckets: Mapping[str, Clause], **metrics: tuple[str, str]
) -> DataFrame:
    """Return each named bucket with its ``doc_count`` and a :func:`metric` per (kind, field) pair in ``metrics``.

    Buckets may overlap, and empty ones are included. All are counted in one scan.
    """
    flags = {
        f"_in_{i}": clause(documents).matches
        for i, clause in enumerate(buckets.values())
    }
    bucket_structs = [
        struct(
            lit(bucket).alias("bucket_name"),
            count_if(flag).alias("doc_count"),
            *(
                metric(documents, kind, name, col(flag)).alias(alias)
                for alias, (kind, name) in metrics.items()
            ),
        )
        for bucket, flag in zip(buckets, flags)
    ]
    return (
        documents.withColumns(flags)
        .agg(F.array(*bucket_structs).alias("_buckets"))
        .select(inline("_buckets"))
    )


def range_buckets(
    name: str, ranges: Mapping[str, tuple[Any, Any]], missing: str | None = None
) -> dict[str, Clause]:
    """Build half-open ``[lower, upper)`` buckets for :func:`filter_buckets`; None means unbounded.

    ``missing`` names an additional bucket for documents with no value.
    """
    buckets = {
        bucket: value_range(name, gte=lower, lt=upper)
        for bucket, (lower, upper) in ranges.items()
    }
    return buckets if missing is None else {**buckets, missing: negate(exists(name))}


def percentiles(
    documents: DataFrame, name: str, percents: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact percentiles of a field per group, interpolating linearly between adjacent values.

    Spark's built-in ``percentile`` holds all values of a group in one task. To avoid that, this counts
    each distinct value first, then uses a distributed running total to find the two around each target rank.
    """
    values = documents.select(
        *by,
        explode(field_values(documents, name).cast("array<double>")).alias("_value"),
    )
    ranked = running_total(
        values.groupBy(*by, "_value").count(), by, ["_value"], "count"
    )
    candidates = ranked.withColumn("pct", explode(lit(sorted(set(percents)))))
    candidates = candidates.withColumn(
        "_position", (col("group_total") - 1) * col("pct") / 100
    )
    bounds = candidates.filter(
        "running_total - count <= ceil(_position) AND running_total > floor(_position)"
    )
    fraction = F.max("_position") - floor(F.max("_position"))
    return bounds.groupBy(*by, "pct").agg(
        (F.min("_value") + fraction * (F.max("_value") - F.min("_value"))).alias(
            "pct_value"
        ),
        F.max("group_total").alias("value_count"),
    )


def histogram(documents: DataFrame, name: str, interval: float) -> DataFrame:
    """Count documents per fixed-width bucket, keyed by ``bucket_start``. Gaps between buckets are zero-filled."""
    if interval <= 0:
        raise ValueError("the interval must be positive")
    bucket_ids = transform(
        field_values(documents, name), lambda value: floor(value / interval)
    )
    start = col("_bucket") * interval
    return _count_buckets_with_gap_fill(documents, bucket_ids).select(
        start.alias("bucket_start"), "doc_count"
    )


def date_histogram(documents: DataFrame, name: str, unit: str = "month") -> DataFrame:
    """Count documents per UTC day, week, month, quarter or year, keyed by ``bucket_start``. Gaps are zero-filled."""
    days = transform(field_values(documents, name).cast("array<timestamp>"), utc_date)
    if unit in _MONTHS_PER_UNIT:
        unit_months = _MONTHS_PER_UNIT[unit]
        bucket_ids = transform(
            days,
            lambda day: floor(((year(day) - 1970) * 12 + month(day) - 1) / unit_months),
        )
        start = add_months(
            date_from_unix_date(lit(0)), (col("_bucket") * unit_months).cast("int")
        )
    elif unit in _DAYS_PER_UNIT:
        unit_days = _DAYS_PER_UNIT[unit]
        bucket_ids = transform(
            days, lambda day: floor((unix_date(day) + _DAYS_SINCE_MONDAY) / unit_days)
        )
        start = date_from_unix_date(
            (col("_bucket") * unit_days - _DAYS_SINCE_MONDAY).cast("int")
        )
    else:
        raise ValueError(
            f"unit must be one of {[*_DAYS_PER_UNIT, *_MONTHS_PER_UNIT]}, not {unit!r}"
        )
    return _count_buckets_with_gap_fill(documents, bucket_ids).select(
        start.alias("bucket_start"), "doc_count"
    )


def _count_buckets_with_gap_fill(documents: DataFrame, bucket_ids: Column) -> DataFrame:
    counts = _count(
        documents.select(explode(array_distinct(bucket_ids)).alias("_bucket")),
        ["_bucket"],
    )
    # Including the sum keeps the upstream aggregate identical in both branches, so Spark can reuse the scan.
    bounds = counts.agg(
        F.min("_bucket").alias("_first"),
        F.max("_bucket").alias("_last"),
        F.sum("doc_count").alias("_all"),
    )
    bucket_range = bounds.filter("_all > 0").selectExpr(
        "_first", "_last", "0L AS doc_count"
    )
    filled = union_all(
        [counts, explode_range(bucket_range, "_first", "_last", "_bucket")]
    )
    return filled.groupBy("_bucket").agg(F.sum("doc_count").alias("doc_count"))


def bucket_series(buckets: DataFrame, window: int = 3) -> DataFrame:
    """Add a running count, the change from the previous bucket and a moving average to a date histogram.

    The average covers up to ``window`` preceding buckets and excludes the current one. Calendar
    buckets are few enough for an unpartitioned window.
    """
    window_spec = Window.orderBy("bucket_start")
    return buckets.withColumns(
        {
            "running_count": F.sum("doc_count").over(window_spec),
            "count_change": col("doc_count") - lag("doc_count").over(window_spec),
            "moving_avg": avg("doc_count").over(window_spec.rowsBetween(-window, -1)),
        }
    )


def facet_tree(
    documents: DataFrame, sizes: Mapping[str, int], **metrics: Column
) -> DataFrame:
    """Compute nested facets, keeping each level's most frequent values within each retained parent bucket.

    ``sizes`` maps fields to bucket limits, outermost first. Each bucket has its ``tree_level``, its path in
    columns named after the fields, its ``doc_count`` and the ``metrics``. All levels are counted in one scan.
    """
    path_cols = [f"_step_{level}" for level in range(len(sizes))]
    reaches_level = lit(True)
    for path_col, name in zip(path_cols, sizes):
        field = get_field_or_empty(documents, name)
        # The null sentinel ends the path at this level, so the document also counts in the parent bucket.
        sentinel = F.array(lit(None).cast(field.value_type))
        level_values = coalesce(
            when(reaches_level, concat(field.values(distinct=True), sentinel)), sentinel
        )
        documents = documents.withColumn(path_col, explode(level_values))
        reaches_level = isnotnull(path_col)
    level = sum(isnotnull(path_col).cast("int") for path_col in path_cols)
    buckets = materialize(
        _count(documents.dropna(subset=path_cols[:1]), path_cols, metrics).withColumn(
            "tree_level", level
        )
    )

    top_per_level = []
    for depth, size in enumerate(sizes.values()):
        candidates = buckets.filter(col("tree_level") == depth + 1)
        if top_per_level:
            # Safe to broadcast: the row count is at most the product of the ancestor levels' sizes.
            candidates = candidates.join(
                broadcast(top_per_level[-1].select(*path_cols[:depth])),
                path_cols[:depth],
                "left_semi",
            )
        top_per_level.append(
            top_buckets(candidates, path_cols[depth], size, path_cols[:depth])
        )
    path = (
        col(path_col).alias(name.replace(".", "_"))
        for path_col, name in zip(path_cols, sizes)
    )
    return union_all(top_per_level).select("tree_level", *path, "doc_count", *metrics)


def composite_page(
    documents: DataFrame,
    names: Sequence[str],
    size: int = 10,
    after: Sequence[Any] | None = None,
) -> DataFrame:
    """Return the next ``size`` field value combinations in ascending order, strictly after the key ``after``."""
    combinations = explode_combinations(documents, names)
    keys = combinations.columns
    if after is not None:
        combinations = combinations.filter(
            sorts_after(combinations, [SortKey(key) for key in keys], after)
        )
    return top_rows(_count(combinations, keys), keys, size)


def composite_pages(
    documents: DataFrame, names: Sequence[str], size: int = 10
) -> DataFrame:
    """Return all pages of :func:`composite_page`, with ``page_no`` and the ``row_no`` within each page."""
    combinations = explode_combinations(documents, names)
    keys = combinations.columns
    numbered = number_rows(_count(combinations, keys), [], keys)
    return numbered.select(
        *keys,
        "doc_count",
        expr(f"(row_no - 1) DIV {size:d} + 1").alias("page_no"),
        ((col("row_no") - 1) % size + 1).cast("int").alias("row_no"),
    )


def _sum_or_zero(value: Column | str) -> Column:
    return zeroifnull(F.sum(value))


def _count(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    metric_cols = (aggregate.alias(name) for name, aggregate in (metrics or {}).items())
    return df.groupBy(*keys).agg(count("*").alias("doc_count"), *metric_cols)


def _unpivot_fields(documents: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Unpivot to one row per document and field, with ``field_name`` and a ``_values`` array."""
    structs = (
        struct(lit(name).alias("field_name"), array.alias("_values"))
        for name, array in values.items()
    )
    return documents.select(inline(F.array(*structs)))


def _field_names(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one placeholder row per field, so fields with no values still appear in the output."""
    return documents.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias("field_name")
    )
