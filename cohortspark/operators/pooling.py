"""Pool the roots of several snapshots into a cohort that is independent of other snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, when

from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshots import get_requested_roots
from cohortspark.sources.scratch import materialize

CHOSEN = "chosen"


def pool_roots(
    catalog: DataFrame,
    roots: DataFrame,
    root_table: DataFrame,
    root_column: str,
    family_column: str,
) -> DataFrame:
    """Return each pooled ``root_id`` that exists in ``root_table``, with its ``source_count`` and ``outcome``.

    Snapshots in ``catalog`` are pooled unless flagged ``is_avoided``. A root in an avoided snapshot is ``excluded``.
    A root is ``related`` if any of its rows shares a ``family_column`` value with a root in an avoided snapshot.
    Null values never match. All other roots are ``chosen``.

    Root lists are aggregated per root and families are deduplicated by key, avoiding a pairwise join of relatives.
    """
    requested_roots = (
        get_requested_roots(catalog, roots, "is_avoided")
        .distinct()
        .groupBy(col("root_value").alias("root_id"))
    )
    requested_roots = requested_roots.agg(
        count_if(~col("is_avoided")).alias("source_count"),
        bool_or("is_avoided").alias("_out"),
    )
    root_families = root_table.select(
        col(root_column).cast("string").alias("root_id"),
        col(family_column).alias("_kin"),
    )
    matched_roots = materialize(
        adaptive_skew_join(root_families.distinct(), requested_roots, "root_id")
    )

    excluded_families = (
        matched_roots.filter("_out").selectExpr("_kin", "true AS _related").distinct()
    )
    pooled_roots = adaptive_skew_join(
        matched_roots.filter("source_count > 0"), excluded_families, "_kin", "left"
    )
    outcome = (
        when(bool_or("_out"), "excluded")
        .when(bool_or("_related"), "related")
        .otherwise(CHOSEN)
    )
    return pooled_roots.groupBy("root_id", "source_count").agg(outcome.alias("outcome"))
