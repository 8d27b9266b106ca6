"""Keep an index in sync with snapshots: index them, find pending work, and reconcile the results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    first,
    flatten,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from cohortspark.functions.arrays import (
    append_missing,
    coalesce_to_empty_array,
    collect_sorted_set,
)
from cohortspark.model import Table
from cohortspark.operators.access import explode_memberships
from cohortspark.operators.documents import Builder, minimal_builder, run_builder
from cohortspark.operators.frames import (
    get_latest_rows,
    find_duplicate_keys,
    filter_unique_key_rows,
    union_all,
)
from cohortspark.operators.mapping import (
    OPEN_FIELDS,
    extract_open_fields,
    drop_token_columns,
)
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.operators.snapshots import get_snapshots_by_name, get_requested_roots
from cohortspark.sources.json_formats import JsonObjects
from cohortspark.sources.scratch import materialize, materialize_measured
from cohortspark.sources.tables import DELETED


@dataclass(frozen=True)
class IndexChange:
    """The result of an index update: the full updated index, new or changed documents, and rejected input.

    Write ``documents`` to create a new index, or upsert only ``changed`` into the stored one. In
    ``changed``, deletions are tombstone rows with ``_deleted`` set to true.
    """

    documents: DataFrame
    changed: DataFrame
    rejected: DataFrame | None = None


def index_snapshots(
    index: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    root_table: DataFrame,
    root_column: str,
    builder: Builder | None = None,
    update: bool = True,
    snapshot_names: Sequence[str] | None = None,
    keep_membership: bool = False,
) -> IndexChange:
    """Index all snapshots in ``catalog``, or only ``snapshot_names``, as if processed sequentially in creation order.

    With ``update``, each root's document is rebuilt and belongs only to its latest snapshot, so readers
    of earlier snapshots lose access to it. ``keep_membership`` preserves their access, although they then
    see a body built for another snapshot. Without ``update``, only roots with no document are built, and
    existing documents gain the membership. A root that does not match exactly one row of ``root_table``,
    or whose builder fails, is rejected without affecting the index.

    Snapshots are grouped by root first, so each root is built once regardless of how many snapshots list it.
    """
    if snapshot_names is not None:
        catalog = get_snapshots_by_name(catalog, snapshot_names)
    index = drop_token_columns(index)
    source = root_table.withColumn("_root_id", col(root_column).cast("string"))
    indexed_ids = index.selectExpr("root_id AS _root_id")
    candidates = _group_snapshots_by_root(
        catalog, roots, only_last=update and not keep_membership
    )
    if snapshot_names is not None:
        # Once Spark knows the set of roots is small, it scans the two large tables without shuffling them.
        candidates = materialize(candidates)
        source, indexed_ids = (
            df.join(candidates, "_root_id", "left_semi") for df in (source, indexed_ids)
        )
    candidates = _with_root_match_counts(candidates, source, indexed_ids)

    reason = "if(_rows IS NULL, 'no row', 'several rows') AS reason"
    rejected = candidates.filter("_rows IS DISTINCT FROM 1").selectExpr(
        "_root_id AS root_id", reason
    )
    candidates = candidates.filter("_rows = 1")

    to_build = candidates if update else candidates.filter("_stored IS NULL")
    # Sequential updates would overwrite each other, so build for the last snapshot when updating, else the first.
    builder_input = to_build.join(source, "_root_id").withColumn(
        "_snapshot_id", element_at("_snapshot_ids", -1 if update else 1)
    )
    built = run_builder(
        builder or minimal_builder(datetime.now(UTC)), builder_input, catalog
    )
    if "_error" in built.columns:
        built = materialize(built)
        rejected = rejected.union(
            built.filter("_error IS NOT NULL").select("_root_id", "_error")
        )
        built = to_build = built.filter("_error IS NULL")
    new_docs = built.selectExpr(
        "_root_id AS root_id", "_snapshot_ids AS snapshot_ids", "_body.*"
    )

    if not update:
        tagged = _add_memberships(index, candidates)
        changed = tagged.filter("_changed").drop("_changed")
        return IndexChange(
            union_all([tagged.drop("_changed"), new_docs]),
            union_all([changed, new_docs]),
            rejected,
        )
    if keep_membership:
        new_docs = new_docs.join(
            index.selectExpr("root_id", "snapshot_ids AS _earlier"), "root_id", "left"
        )
        new_docs = new_docs.withColumn(
            "snapshot_ids", append_missing("_earlier", "snapshot_ids")
        ).drop("_earlier")
    unchanged = index.join(
        to_build.selectExpr("_root_id AS root_id"), "root_id", "left_anti"
    )
    return IndexChange(union_all([unchanged, new_docs]), new_docs, rejected)


def index_from_snapshot_table(
    index: DataFrame,
    catalog: DataFrame,
    snapshot_table: DataFrame,
    root_column: str,
    builder: Builder,
    update: bool = False,
) -> IndexChange:
    """Run :func:`index_snapshots` on the root rows captured in ``snapshot_table`` instead of the live root table."""
    timestamped = snapshot_table.select("snapshot_id", root_column).join(
        catalog.select("snapshot_id", "created_at"), "snapshot_id"
    )
    selected_snapshot = (F.max if update else F.min)(_indexing_order())[
        "snapshot_id"
    ].alias("snapshot_id")
    root_rows = snapshot_table.join(
        timestamped.groupBy(root_column).agg(selected_snapshot),
        [root_column, "snapshot_id"],
        "left_semi",
    )
    roots = snapshot_table.select(
        "snapshot_id", col(root_column).cast("string").alias("root_value")
    )
    return index_snapshots(
        index,
        catalog,
        roots,
        materialize(root_rows.drop("snapshot_id")),
        root_column,
        builder,
        update,
    )


def _indexing_order() -> Column:
    return struct("created_at", "snapshot_id")


def _group_snapshots_by_root(
    catalog: DataFrame, roots: DataFrame, only_last: bool
) -> DataFrame:
    """Return one row per root with the ``_snapshot_ids`` that list it, in indexing order."""
    snapshots_agg = (
        array(F.max(_indexing_order()))
        if only_last
        else collect_sorted_set(_indexing_order())
    )
    requested = get_requested_roots(catalog, roots, "created_at").dropna(
        subset=["root_value"]
    )
    return requested.groupBy(col("root_value").alias("_root_id")).agg(
        snapshots_agg["snapshot_id"].alias("_snapshot_ids")
    )


def _with_root_match_counts(
    candidates: DataFrame, source: DataFrame, indexed_ids: DataFrame
) -> DataFrame:
    """Add each root's source row count (``_rows``) and document count (``_stored``), null when nothing matches."""
    for name, df in (("_rows", source), ("_stored", indexed_ids)):
        candidates = candidates.join(
            df.groupBy("_root_id").agg(count("*").alias(name)), "_root_id", "left"
        )
    candidates, metrics = materialize_measured(
        candidates, repeated=count_if(col("_stored") > 1)
    )
    if metrics["repeated"]:
        require_unique_roots(indexed_ids.toDF("root_id"))
    return candidates


def _add_memberships(index: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return all indexed documents with new snapshot memberships appended and a ``_changed`` flag."""
    joined = index.join(
        memberships.selectExpr("_root_id AS root_id", "_snapshot_ids"),
        "root_id",
        "left",
    )
    before = col("snapshot_ids")
    after = when(isnull("_snapshot_ids"), before).otherwise(
        append_missing(before, "_snapshot_ids")
    )
    return joined.withColumns(
        {"_changed": ~after.eqNullSafe(before), "snapshot_ids": after}
    ).drop("_snapshot_ids")


def require_unique_roots(index: DataFrame) -> None:
    if duplicates := find_duplicate_keys(index, "root_id").take(3):
        raise ValueError(
            f"the index has several documents for the root ids {[row['root_id'] for row in duplicates]}"
        )


def get_expected_roots(
    catalog: DataFrame, roots: DataFrame, root_table: DataFrame, root_column: str
) -> DataFrame:
    """Return each indexable root with its source columns and its snapshot's id and ``created_at``."""
    unique_rows = filter_unique_key_rows(
        root_table.withColumn("root_id", col(root_column).cast("string")), "root_id"
    )
    requested = get_requested_roots(catalog, roots, "created_at").withColumnRenamed(
        "root_value", "root_id"
    )
    return adaptive_skew_join(requested.distinct(), unique_rows, "root_id")


def find_pending_roots(
    index: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    root_table: DataFrame,
    root_column: str,
) -> DataFrame:
    """Return memberships missing from the index, marked ``build`` (create the document) or ``tag`` (add to it).

    Roots are indexed in no particular order, so gaps are detected per root rather than from a high-water mark.
    """
    requested = get_requested_roots(catalog, roots, "created_at").withColumn(
        "_listing", _indexing_order()
    )
    comparison = _compare_roots(index, requested, root_table, root_column)
    missing = comparison.select(
        "root_id", "_stored", posexplode("_missing").alias("_turn", "snapshot_id")
    )
    needs_build = ~col("_stored") & (col("_turn") == 0)
    return missing.select(
        "snapshot_id",
        "root_id",
        when(needs_build, "build").otherwise("tag").alias("work_kind"),
    )


def _compare_roots(
    index: DataFrame,
    requested: DataFrame,
    root_table: DataFrame,
    root_column: str,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return each root's source ``_row``, indexed ``_documents``, and ``_expected`` and ``_missing`` snapshot ids.

    The three inputs are combined in a single shuffle, with one row per document regardless of its snapshot count.
    Snapshots are ordered by the ``_listing`` struct in ``requested``.
    """
    values = struct(*fields) if fields else lit(True)
    memberships = array_distinct(array_compact(coalesce_to_empty_array("snapshot_ids")))
    combined = union_all(
        [
            requested.select(col("root_value").alias("root_id"), "_listing").dropna(),
            root_table.select(
                col(root_column).cast("string").alias("root_id"), values.alias("_row")
            ).dropna(),
            index.select(
                "root_id",
                struct(memberships.alias("held"), values.alias("values")).alias(
                    "_document"
                ),
            ),
        ]
    )
    aggregated = (
        combined.repartition("root_id")
        .groupBy("root_id")
        .agg(
            coalesce_to_empty_array(
                when(count("_row") == 1, collect_sorted_set("_listing")["snapshot_id"])
            ).alias("_expected"),
            first("_row", ignorenulls=True).alias("_row"),
            collect_list("_document").alias("_documents"),
            (count("_document") > 0).alias("_stored"),
        )
    )
    return aggregated.withColumn(
        "_missing", array_except("_expected", flatten("_documents.held"))
    )


def put_documents(index: DataFrame, documents: DataFrame) -> DataFrame:
    """Upsert whole documents by root id. Fields missing from either side are filled with null."""
    return union_all(
        [index.join(documents.select("root_id"), "root_id", "left_anti"), documents]
    )


def put_json_documents(
    index: DataFrame, put_events: DataFrame, schema: Table
) -> IndexChange:
    """Apply ``put`` events, each with a complete document in ``body``, keeping the latest valid event per root.

    An event is rejected if it has no root id or its body is not a single JSON object conforming to ``schema``.
    Fields outside the schema are kept as open fields.
    """
    raw_json = put_events.selectExpr(
        "root_id",
        "snapshot_id AS _snapshot_id",
        "event_seq AS put_seq",
        "body AS _text",
    )
    raw_json = raw_json.withColumn(
        OPEN_FIELDS, extract_open_fields(col("_text"), list(schema.columns))
    )
    parsed = JsonObjects().parse_texts(raw_json, schema)
    parsed = materialize(
        parsed.withColumn(
            "_error", coalesce("_error", when(isnull("root_id"), "no root id"))
        )
    )
    rejected = parsed.filter("_error IS NOT NULL").selectExpr(
        "put_seq", "root_id", "_error AS reason", "_text AS body"
    )
    membership = array_compact(array("_snapshot_id")).alias("snapshot_ids")
    valid = parsed.filter("_error IS NULL").select(
        "root_id", membership, "put_seq", *schema.columns, OPEN_FIELDS
    )
    latest = get_latest_rows(valid, ["root_id"], ["put_seq"])
    return IndexChange(
        put_documents(drop_token_columns(index), latest), latest, rejected.distinct()
    )


def delete_documents(index: DataFrame, ids: DataFrame) -> IndexChange:
    """Remove the documents whose ``root_id`` is in ``ids``. Null, unknown and duplicate ids are tolerated."""
    ids = ids.select("root_id").distinct()
    tombstones = ids.join(index, "root_id", "left_semi").withColumn(DELETED, lit(True))
    return IndexChange(index.join(ids, "root_id", "left_anti"), tombstones)


def put_and_delete(index: DataFrame, events: DataFrame, schema: Table) -> IndexChange:
    """Apply ``put`` and ``delete`` events in ``event_seq`` order, keeping the latest delete or valid put per root."""
    put_result = put_json_documents(index, events.filter("event_kind = 'put'"), schema)
    deletes = events.filter("event_kind = 'delete' AND root_id IS NOT NULL")
    deletes = deletes.selectExpr(
        "root_id", "event_seq AS put_seq", f"true AS {DELETED}"
    )
    latest = get_latest_rows(
        union_all([put_result.changed, deletes]), ["root_id"], ["put_seq"]
    )
    return apply_document_changes(index, latest, put_result.rejected)


def apply_document_changes(
    index: DataFrame, changed: DataFrame, rejected: DataFrame | None = None
) -> IndexChange:
    """Upsert the ``changed`` documents and remove those marked ``_deleted``."""
    documents = (
        put_documents(drop_token_columns(index), changed)
        .filter(f"{DELETED} IS NOT TRUE")
        .drop(DELETED)
    )
    return IndexChange(documents, changed, rejected)


def trim_memberships(
    index: DataFrame, snapshots: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep only the memberships in ``snapshots``, or remove them if ``keep`` is false.

    Returns the changed documents with a ``removed_count``. Remaining memberships retain their order and
    duplicates. A document with no remaining memberships is marked ``_deleted``.
    """
    memberships = index.select(
        "root_id", posexplode("snapshot_ids").alias("_position", "snapshot_id")
    )
    stale = adaptive_skew_join(
        memberships,
        snapshots.select("snapshot_id"),
        "snapshot_id",
        "left_anti" if keep else "left_semi",
    )
    stale = stale.groupBy("root_id").agg(collect_list("_position").alias("_stale"))
    retained_positions = array_except(
        sequence(lit(0), size("snapshot_ids") - 1), "_stale"
    )
    column_updates = {
        "snapshot_ids": transform(
            retained_positions, lambda position: get("snapshot_ids", position)
        ),
        "removed_count": size("_stale").cast("bigint"),
        DELETED: size("_stale") == size("snapshot_ids"),
    }
    return (
        drop_token_columns(index)
        .join(stale, "root_id")
        .withColumns(column_updates)
        .drop("_stale")
    )


def compute_high_water_marks(index: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each snapshot's document count and maximum root id (an empty string if it has no documents)."""
    high_water_marks = (
        explode_memberships(index)
        .groupBy("snapshot_id")
        .agg(count("*").alias("doc_count"), F.max("root_id").alias("max_root_id"))
    )
    summary = catalog.select("snapshot_id", "snapshot_name").join(
        high_water_marks, "snapshot_id", "left"
    )
    return summary.fillna({"doc_count": 0, "max_root_id": ""})


def reconcile(
    index: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    root_table: DataFrame,
    root_column: str,
    fields: Sequence[str],
) -> DataFrame:
    """Count each snapshot's missing and surplus documents, and those whose ``fields`` differ from the source row.

    ``max_root_id`` is the snapshot's maximum document id, or an empty string if it has no documents.
    """
    requested = roots.withColumn("_listing", struct("snapshot_id"))
    comparison = _compare_roots(index, requested, root_table, root_column, fields)

    def build_state_struct(ids: Column, state: Column) -> Column:
        return struct(ids.alias("_ids"), state.alias("_state"))

    def classify_memberships(document: Column) -> Column:
        state = when(col("_row") != document["values"], "outdated").otherwise("current")
        surplus = build_state_struct(
            array_except(document["held"], "_expected"), lit("surplus")
        )
        return array(
            build_state_struct(array_intersect(document["held"], "_expected"), state),
            surplus,
        )

    missing = array(build_state_struct(col("_missing"), lit("missing")))
    classified = comparison.select(
        "root_id",
        inline(concat(flatten(transform("_documents", classify_memberships)), missing)),
    )
    memberships = classified.select(
        "root_id", "_state", explode("_ids").alias("snapshot_id")
    )
    state = col("_state")
    aggregations = {
        "expected_count": count_if(state != "surplus"),
        "indexed_count": count_if(state != "missing"),
        **{
            f"{name}_count": count_if(state == name)
            for name in ("missing", "surplus", "outdated")
        },
        "max_root_id": F.max(when(state != "missing", col("root_id"))),
    }
    counts = memberships.groupBy("snapshot_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    summary = (
        catalog.select("snapshot_id")
        .join(counts, "snapshot_id", "left")
        .fillna(0)
        .fillna("", "max_root_id")
    )
    return summary.withColumn(
        "in_sync", F.expr("missing_count + surplus_count + outdated_count = 0")
    )
