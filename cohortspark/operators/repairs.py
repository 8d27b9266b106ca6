"""Repair inconsistencies found by an index audit, changing only the affected documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_size,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from cohortspark.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from cohortspark.operators.access import explode_memberships
from cohortspark.operators.documents import Builder
from cohortspark.operators.frames import (
    diff_struct_fields,
    filter_unique_key_rows,
    union_all,
)
from cohortspark.operators.indexing import (
    IndexChange,
    apply_document_changes,
    get_expected_roots,
    index_snapshots,
)
from cohortspark.operators.mapping import drop_token_columns
from cohortspark.operators.skew import adaptive_skew_join
from cohortspark.sources.tables import DELETED

BUILD = "build"
UPDATE = "update"
DELETE = "delete"


def plan_repairs(
    index: DataFrame,
    catalog: DataFrame,
    roots: DataFrame,
    root_table: DataFrame,
    root_column: str,
    fields: Sequence[str],
) -> DataFrame:
    """Return the ``repair`` action for each root whose document is inconsistent with the snapshots in ``catalog``.

    A document belongs to the snapshots that list its root, provided the root matches exactly one ``root_table`` row.
    ``gained_ids`` lists its missing snapshots in creation order, and ``lost_ids`` lists those it should not have.
    ``changed_fields`` lists the ``fields`` that differ from the source row, if the document belongs to any snapshot.
    ``snapshot_ids`` is the repaired list, without nulls or duplicates. Memberships of snapshots outside ``catalog``
    are preserved, and a document left with no memberships is marked for deletion. Only ids and ``fields`` are read.
    """
    expected_df = get_expected_roots(
        catalog, roots, root_table.select(root_column), root_column
    )
    expected_df = expected_df.select(
        "snapshot_id", "root_id", struct("created_at", "snapshot_id").alias("_listed")
    )
    actual_df = adaptive_skew_join(
        explode_memberships(index),
        catalog.select("snapshot_id"),
        "snapshot_id",
        "left_semi",
    )
    joined_df = expected_df.join(
        actual_df.withColumn("_held", lit(True)), ["snapshot_id", "root_id"], "full"
    )
    membership_diffs = joined_df.groupBy("root_id").agg(
        collect_sorted_set(when(isnull("_held"), col("_listed")))["snapshot_id"].alias(
            "gained_ids"
        ),
        collect_sorted_set(when(isnull("_listed"), col("snapshot_id"))).alias(
            "lost_ids"
        ),
        (count("_listed") > 0).alias("_belongs"),
    )

    documents = index.select(
        "root_id", "snapshot_ids", struct("root_id", *fields).alias("_document")
    )
    comparison_df = membership_diffs.join(documents, "root_id", "left").join(
        _rows(root_table, root_column, fields), "root_id", "left"
    )
    changed_fields = diff_struct_fields(
        col("_document"), when(col("_belongs"), col("_row")), fields
    )
    new_snapshot_ids = concat(
        array_except(
            array_compact(coalesce_to_empty_array("snapshot_ids")), "lost_ids"
        ),
        "gained_ids",
    )
    action = (
        when(isnull("_document"), BUILD)
        .when(array_size(new_snapshot_ids) == 0, DELETE)
        .otherwise(UPDATE)
    )
    plan_df = comparison_df.withColumns(
        {
            "repair": action,
            "changed_fields": changed_fields,
            "snapshot_ids": new_snapshot_ids,
        }
    )
    repairs = plan_df.filter(
        array_size(concat("gained_ids", "lost_ids", "changed_fields")) > 0
    )
    return repairs.select(
        "root_id", "repair", "gained_ids", "lost_ids", "changed_fields", "snapshot_ids"
    )


def apply_repairs(
    index: DataFrame,
    repairs: DataFrame,
    catalog: DataFrame,
    root_table: DataFrame,
    root_column: str,
    fields: Sequence[str],
    builder: Builder,
) -> IndexChange:
    """Apply a materialized repair plan from :func:`plan_repairs`.

    Only missing documents are built with ``builder``. Updates overwrite a document's memberships and changed
    fields and preserve everything else, such as fields added by a different builder.
    """
    builds, updates, deletes = (
        repairs.filter(col("repair") == action) for action in (BUILD, UPDATE, DELETE)
    )
    missing_roots = builds.select(
        explode("gained_ids").alias("snapshot_id"), col("root_id").alias("root_value")
    )
    build_result = index_snapshots(
        index.limit(0),
        catalog,
        missing_roots,
        root_table,
        root_column,
        builder,
        update=False,
    )

    patches = updates.selectExpr(
        "root_id", "snapshot_ids AS _snapshot_ids", "changed_fields AS _changed"
    )
    patches = patches.join(_rows(root_table, root_column, fields), "root_id", "left")
    patched_columns = {
        name: when(array_contains("_changed", name), col("_row")[name]).otherwise(
            col(name)
        )
        for name in fields
    }
    documents = drop_token_columns(index)
    updated_df = documents.join(patches, "root_id").withColumns(
        {**patched_columns, "snapshot_ids": col("_snapshot_ids")}
    )

    tombstones = deletes.select("root_id", lit(True).alias(DELETED))
    changes = union_all(
        [
            updated_df.drop("_snapshot_ids", "_changed", "_row"),
            build_result.changed,
            tombstones,
        ]
    )
    return apply_document_changes(index, changes, build_result.rejected)


def _rows(root_table: DataFrame, root_column: str, fields: Sequence[str]) -> DataFrame:
    keyed_df = root_table.select(
        col(root_column).cast("string").alias("root_id"), *fields
    )
    return filter_unique_key_rows(keyed_df, "root_id").select(
        "root_id", struct("root_id", *fields).alias("_row")
    )
