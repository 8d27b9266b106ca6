"""Point-in-time snapshots of keyed tables, and drift detection against their current state.

A table that retains every accepted row of every load holds its full history. Each record version is valid from
its ``load_tag`` (inclusive) to the load named by ``replaced_by`` (exclusive).
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    struct,
    when,
)

from cohortspark.model import Asset
from cohortspark.operators.frames import diff_struct_fields
from cohortspark.operators.ordering import with_lead
from cohortspark.operators.snapshots import extract_snapshots
from cohortspark.sources.scratch import materialize

ADDED = "added"
DROPPED = "dropped"
REVISED = "revised"
UNCHANGED = "unchanged"


def with_validity(loads: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``replaced_by``, the key's next load tag, or null for its latest row. Keys must be unique within a load."""
    return materialize(with_lead(loads, key, ["load_tag"], replaced_by="load_tag"))


def is_valid_as_of(as_of: Column) -> Column:
    """Return whether a version is valid at the load tag ``as_of``. A null ``as_of`` selects the latest version."""
    is_latest = isnull("replaced_by")
    return coalesce(
        (col("load_tag") <= as_of) & (is_latest | (as_of < col("replaced_by"))),
        is_latest,
    )


def extract_snapshots_as_of(
    versions: Mapping[str, DataFrame], asset: Asset, roots: DataFrame
) -> dict[str, DataFrame]:
    """Extract the asset's tables, with all columns, for each ``snapshot_id`` and ``as_of`` load tag in ``roots``.

    Each snapshot includes only the versions valid at its own load, and follows only their references. All snapshots
    are extracted together, with one join per relationship regardless of the number of distinct load tags.
    """

    def filter_valid_versions(_: str, df: DataFrame) -> DataFrame:
        return materialize(df.filter(is_valid_as_of(col("snapshot_id.as_of"))))

    versioned_roots = roots.select(
        struct("snapshot_id", "as_of").alias("snapshot_id"), "root_value"
    )
    tables = extract_snapshots(
        versions, replace(asset, columns={}), versioned_roots, filter_valid_versions
    ).tables
    return {
        name: df.select("snapshot_id.*", *versions[name].columns)
        for name, df in tables.items()
    }


def drift(
    versions: Mapping[str, DataFrame],
    asset: Asset,
    roots: DataFrame,
    key: Sequence[str],
    fields: Sequence[str],
) -> dict[str, DataFrame]:
    """For each table, compare a snapshot's records as of its load with a current extract from the same roots.

    ``roots`` must have one ``as_of`` load tag per snapshot. A record's ``drift`` is ``added`` if it is only in the
    current extract, ``dropped`` if it is no longer reachable, ``revised`` if any of ``fields`` differ (listed in
    ``changed_fields``), and otherwise ``unchanged``, even if it was reloaded. ``cut_version`` and ``new_version``
    are its load tags in the snapshot and in the current extract.
    """
    comparison_roots = roots.withColumn(
        "as_of", explode(array_distinct(array("as_of", lit(None))))
    )
    version = struct("load_tag", *fields)
    is_current = isnull("as_of")
    version_aggs = first(when(~is_current, version), True).alias("_cut"), first(
        when(is_current, version), True
    ).alias("_new")
    changed_fields = diff_struct_fields(col("_cut"), col("_new"), fields)
    drift_status = (
        when(isnull("_cut"), ADDED)
        .when(isnull("_new"), DROPPED)
        .when(array_size(changed_fields) > 0, REVISED)
        .otherwise(UNCHANGED)
    )
    drift_columns = {
        "drift": drift_status,
        "cut_version": col("_cut.load_tag"),
        "new_version": col("_new.load_tag"),
        "changed_fields": changed_fields,
    }
    return {
        name: df.groupBy("snapshot_id", *key)
        .agg(*version_aggs)
        .withColumns(drift_columns)
        .drop("_cut", "_new")
        for name, df in extract_snapshots_as_of(
            versions, asset, comparison_roots
        ).items()
    }
