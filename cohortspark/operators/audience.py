"""Document visibility metrics, computed in bulk for all members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cohortspark.operators.access import (
    READER_GRANT_FILTER,
    explode_memberships,
    reader_grants,
)
from cohortspark.operators.facets import top_buckets
from cohortspark.operators.frames import union_all
from cohortspark.operators.sketches import distinct_sketch
from cohortspark.operators.skew import fan_out_join, adaptive_skew_join
from cohortspark.sources.scratch import materialize, materialize_with_count

# A snapshot is wide when its reader and document counts both exceed this. Other snapshots have limited join fan-out.
WIDE_SNAPSHOT_THRESHOLD = 100
# At 16 KB per sketch, this caps the broadcast at 2 MB per field.
MAX_BROADCAST_SKETCHES = 128


def count_visible(
    documents: DataFrame,
    grants: DataFrame,
    by: Sequence[str] = (),
    wide_threshold: int = WIDE_SNAPSHOT_THRESHOLD,
) -> DataFrame:
    """Return the exact ``doc_count`` of distinct documents, grouped by viewer and the ``by`` columns.

    ``grants`` contains ``snapshot_id`` and the viewer key columns. Joining it directly to the documents
    would produce a Cartesian product of readers and documents for each public release. Instead, documents
    and viewers are grouped into equivalence classes by their set of wide snapshots, which can be any size,
    and the classes are joined. A direct join adds only the documents not visible through a wide snapshot.
    """
    viewer_cols = grants.drop("snapshot_id").columns
    memberships = explode_memberships(documents, *by)
    grants = grants.distinct()
    wide_df, wide_count = materialize_with_count(
        _find_wide_snapshots(memberships, grants, wide_threshold)
    )
    if not wide_count:
        return _count_distinct(
            fan_out_join(memberships, grants, "snapshot_id", "root_id"),
            [*viewer_cols, *by],
        )

    ids_by_width = sort_array(collect_list(struct("_pairs", "snapshot_id")), asc=False)[
        "snapshot_id"
    ]
    doc_sets = materialize(
        memberships.join(wide_df, "snapshot_id")
        .groupBy("root_id", *by)
        .agg(ids_by_width.alias("_held"))
    )
    viewer_sets = materialize(
        grants.join(wide_df, "snapshot_id")
        .groupBy(*viewer_cols)
        .agg(ids_by_width.alias("_read"))
    )

    memberships = memberships.join(wide_df, "snapshot_id", "left_anti").join(
        doc_sets.drop(*by), "root_id", "left"
    )
    grants = grants.join(wide_df, "snapshot_id", "left_anti").join(
        viewer_sets, viewer_cols, "left"
    )
    narrow_df = fan_out_join(memberships, grants, "snapshot_id", "root_id").filter(
        "arrays_overlap(_held, _read) IS NOT TRUE"
    )
    counts = union_all(
        [
            _count_distinct(narrow_df, [*viewer_cols, *by]),
            _count_by_equivalence_class(doc_sets, viewer_sets, by),
        ]
    )
    return counts.groupBy(*viewer_cols, *by).agg(F.sum("doc_count").alias("doc_count"))


def _find_wide_snapshots(
    memberships: DataFrame, grants: DataFrame, wide_threshold: int
) -> DataFrame:
    combined_df = union_all(
        [memberships, grants.selectExpr("snapshot_id", "true AS _is_reader")]
    )
    counts = [
        count("root_id").alias("_documents"),
        count("_is_reader").alias("_readers"),
    ]
    wide_df = (
        combined_df.groupBy("snapshot_id")
        .agg(*counts)
        .filter(least("_documents", "_readers") > wide_threshold)
    )
    return wide_df.selectExpr("snapshot_id", "double(_documents) * _readers AS _pairs")


def _count_by_equivalence_class(
    doc_sets: DataFrame, viewer_sets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count each viewer's documents in wide snapshots, attributing each to the widest snapshot that exposes it.

    Attribution depends only on which wider snapshots contain the document and which the viewer can read. The
    widest snapshot therefore has one document class and one viewer class, the next at most two of each, and so on.
    """

    def explode_snapshots(sets_df: DataFrame, array_col: str) -> DataFrame:
        exploded_df = sets_df.select(
            "*", posexplode(array_col).alias("_position", "snapshot_id")
        )
        return exploded_df.withColumn(
            f"{array_col}_wider", F.slice(array_col, 1, col("_position"))
        )

    doc_counts = explode_snapshots(doc_sets.groupBy("_held", *by).count(), "_held")
    doc_counts = doc_counts.groupBy("snapshot_id", "_held_wider", *by).agg(
        F.sum("count").alias("doc_count")
    )
    readers = explode_snapshots(viewer_sets.select("_read").distinct(), "_read")
    class_keys = ["snapshot_id", "_read_wider"]
    total = F.sum("doc_count").alias("doc_count")
    joined_df = fan_out_join(
        doc_counts, readers.select(*class_keys).distinct(), "snapshot_id", "_held_wider"
    )
    class_counts = (
        joined_df.filter("NOT arrays_overlap(_held_wider, _read_wider)")
        .groupBy(*class_keys, *by)
        .agg(total)
    )
    set_counts = (
        adaptive_skew_join(readers, class_counts, class_keys)
        .groupBy("_read", *by)
        .agg(total)
    )
    return adaptive_skew_join(viewer_sets, set_counts, "_read").drop("_read")


def _count_distinct(visible_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return visible_df.groupBy(*keys).agg(count_distinct("root_id").alias("doc_count"))


def count_documents_per_member(documents: DataFrame, policies: DataFrame) -> DataFrame:
    """Count the documents visible to each member, including members with a count of zero."""
    zero_counts = policies.selectExpr("member_email", "0L AS doc_count")
    counts = union_all([count_visible(documents, reader_grants(policies)), zero_counts])
    return counts.groupBy("member_email").agg(F.sum("doc_count").alias("doc_count"))


def compute_member_facets(
    matches: DataFrame, policies: DataFrame, field: str, size: int = 10
) -> DataFrame:
    """Return each member's most frequent values of a single-valued field and their ``total`` of visible matches."""
    counts = materialize(count_visible(matches, reader_grants(policies), [field]))
    totals = counts.groupBy("member_email").agg(F.sum("doc_count").alias("total"))
    buckets = top_buckets(counts.dropna(subset=[field]), field, size, ["member_email"])
    return buckets.join(totals, "member_email").select(
        "member_email", "row_no", field, "doc_count", "total"
    )


def compute_change_impact(
    documents: DataFrame, policies: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count each affected member's visible documents before and after a change log, with gains and losses.

    Gains and losses are derived from a third count: the documents visible either before or after the changes.
    """
    grant_changes = changes.filter(READER_GRANT_FILTER).filter(
        col("change_kind").isin("add", "remove")
    )
    grant_changes = grant_changes.selectExpr(
        "member_email",
        "resource_id AS snapshot_id",
        "change_id",
        "change_kind = 'add' AS _adds",
    )
    affected_members = grant_changes.select("member_email").distinct()
    existing_grants = adaptive_skew_join(
        reader_grants(policies), affected_members, "member_email", "left_semi"
    )
    before = bool_or(isnull("change_id"))
    after = coalesce(max_by("_adds", "change_id"), before)
    periods = array_compact(
        array(
            when(before, "before"), when(after, "after"), when(before | after, "either")
        )
    )
    history = union_all([grant_changes, existing_grants])
    grants = materialize(
        history.groupBy("member_email", "snapshot_id").agg(periods.alias("_times"))
    )

    counts = count_visible(
        documents,
        grants.select("member_email", explode("_times").alias("_time"), "snapshot_id"),
    )
    totals = {
        period: zeroifnull(F.sum(when(col("_time") == period, col("doc_count"))))
        for period in ("before", "after", "either")
    }
    per_member = union_all([counts, grants.select("member_email")]).groupBy(
        "member_email"
    )
    return per_member.agg(
        totals["before"].alias("docs_before"),
        totals["after"].alias("docs_after"),
        (totals["either"] - totals["before"]).alias("docs_gained"),
        (totals["either"] - totals["after"]).alias("docs_lost"),
    )


def estimate_reach(
    documents: DataFrame, policies: DataFrame, **fields: str
) -> DataFrame:
    """Estimate the number of distinct values visible to each member. ``fields`` maps output names to source fields.

    Each snapshot is aggregated into bounded-size HLL sketches, so cost scales with documents plus grants rather
    than their product. The sketches most expensive to replicate are broadcast at the end, not shuffled per reader.
    """
    grants = reader_grants(policies)
    memberships = explode_memberships(documents, *(set(fields.values()) - {"root_id"}))
    sketches = array(*(distinct_sketch(col(field)) for field in fields.values()))
    sketches_df = memberships.groupBy("snapshot_id").agg(sketches.alias("_sketches"))
    sketches_df = materialize(
        sketches_df.join(grants.groupBy("snapshot_id").count(), "snapshot_id")
    )

    shuffle_bytes = col("count") * octet_length(get("_sketches", 0))
    broadcast_df = sketches_df.orderBy(shuffle_bytes.desc(), "snapshot_id").limit(
        MAX_BROADCAST_SKETCHES
    )
    broadcast_df = broadcast(
        broadcast_df.selectExpr("snapshot_id AS _popular_id", "_sketches AS _popular")
    )
    shuffled_df = sketches_df.join(
        broadcast_df, col("snapshot_id") == col("_popular_id"), "left"
    ).selectExpr(
        "snapshot_id",
        "_popular_id",
        "if(_popular_id IS NULL, _sketches, NULL) AS _sketches",
    )

    merged_sketches = [hll_union_agg(get("_sketches", i)) for i in range(len(fields))]
    grant_sketches = adaptive_skew_join(grants.distinct(), shuffled_df, "snapshot_id")
    per_member = grant_sketches.groupBy("member_email").agg(
        count("*").alias("snapshot_count"),
        when(count("_sketches") > 0, array(*merged_sketches)).alias("_own"),
        collect_list("_popular_id").alias("_ids"),
    )
    # The null id is a placeholder for the member's already merged, non-broadcast sketches.
    partials = per_member.withColumn(
        "_popular_id", explode(array_append("_ids", lit(None)))
    )
    partials = partials.join(broadcast_df, "_popular_id", "left").withColumn(
        "_sketches", coalesce("_popular", "_own")
    )
    estimates = (
        hll_sketch_estimate(sketch).alias(name)
        for name, sketch in zip(fields, merged_sketches)
    )
    return partials.groupBy("member_email", "snapshot_count").agg(*estimates)
