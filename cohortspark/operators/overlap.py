"""Set-similarity join on snapshot roots that avoids comparing every pair of snapshots with a root in common."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, greatest, lit

from cohortspark.operators.ordering import number_rows
from cohortspark.operators.skew import fan_out_join, with_group_totals
from cohortspark.sources.scratch import materialize

# Extend prefixes by this fraction of the snapshot size, so a single chance match does not produce a candidate pair.
PREFIX_MARGIN = Fraction(1, 8)


def find_similar_snapshots(roots: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Return all snapshot pairs with a Jaccard similarity of at least ``min_jaccard``, with their sizes and overlap.

    ``roots`` has the columns ``snapshot_id`` and ``root_value``. Uses prefix filtering (Xiao, Wang, Lin
    and Yu, 2008): with roots sorted by ascending frequency, two similar snapshots must share a root in
    their prefixes. Only the prefixes are joined, which excludes frequent roots, and the exact overlap
    is then computed for the few candidate pairs.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    threshold = Fraction(str(min_jaccard))
    roots = roots.dropna().distinct()
    counted_roots = with_group_totals(
        roots, ["root_value"], "snapshot_id", _snapshots=(F.sum, lit(1))
    )
    # A root unique to one snapshot counts towards its size but cannot contribute to an overlap.
    ranked_roots = materialize(
        number_rows(
            counted_roots, ["snapshot_id"], ["_snapshots", "root_value"]
        ).filter("_snapshots > 1")
    )

    # The smaller and larger snapshots of a similar pair must each share a different minimum fraction of their roots.
    small_prefixes = _prefixes(ranked_roots, "small", 2 * threshold / (1 + threshold))
    large_prefixes = _prefixes(ranked_roots, "large", threshold)
    small_size = col("small_size")
    large_size = col("large_size")
    min_overlap = _ceil_fraction(small_size + large_size, threshold / (1 + threshold))
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    prefix_matches = fan_out_join(small_prefixes, large_prefixes, "root_value", "small")
    prefix_matches = prefix_matches.filter(
        is_ordered & (small_size >= _ceil_fraction(large_size, threshold))
    )
    pair_columns = ["small", "large", "small_size", "large_size"]
    # Any other shared roots must come after the prefix that ends first, which bounds the overlap.
    max_overlap = F.count("*") + greatest(F.max("small_rest"), F.max("large_rest"))
    candidates = (
        prefix_matches.groupBy(*pair_columns)
        .agg(max_overlap.alias("_possible"))
        .filter(col("_possible") >= min_overlap)
    )

    small_roots = candidates.join(
        ranked_roots.selectExpr("snapshot_id AS small", "root_value"), "small"
    )
    shared_roots = small_roots.join(
        ranked_roots.selectExpr("snapshot_id AS large", "root_value"),
        ["large", "root_value"],
        "left_semi",
    )
    similar_pairs = (
        shared_roots.groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_roots"))
        .filter(col("shared_roots") >= min_overlap)
    )
    return similar_pairs.selectExpr(
        "least(small, large) AS snapshot_a",
        "greatest(small, large) AS snapshot_b",
        "if(small < large, small_size, large_size) AS roots_a",
        "if(small < large, large_size, small_size) AS roots_b",
        "shared_roots",
        "shared_roots / (small_size + large_size - shared_roots) AS jaccard",
    )


def _prefixes(
    ranked_roots: DataFrame, side: str, overlap_fraction: Fraction
) -> DataFrame:
    """Return each snapshot's prefix, sized so that the suffix holds less than ``overlap_fraction`` of its roots."""
    size = col("group_size")
    suffix_size = greatest(
        _ceil_fraction(size, overlap_fraction) - 1 - floor(size * float(PREFIX_MARGIN)),
        lit(0),
    )
    return ranked_roots.filter(col("row_no") <= size - suffix_size).select(
        "root_value",
        col("snapshot_id").alias(side),
        size.alias(f"{side}_size"),
        suffix_size.alias(f"{side}_rest"),
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` with integer arithmetic to avoid floating-point error."""
    return call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )
