"""Validate links between records, trace lineage, and find kinship groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from cohortspark.operators.fields import field_values
from cohortspark.operators.frames import union_all
from cohortspark.operators.graph import connected_components, trace_to_roots
from cohortspark.operators.skew import adaptive_skew_join, salted_join
from cohortspark.sources.scratch import materialize


def explode_record_links(records: DataFrame, link_columns: Sequence[str]) -> DataFrame:
    """Explode scalar or array link columns into one (``record_id``, ``link_column``, ``target_id``) row per link."""
    link_structs = (
        struct(
            lit(name).alias("link_column"),
            field_values(records, name).alias("_targets"),
        )
        for name in link_columns
    )
    unpivoted = records.dropna(subset=["record_id"]).select(
        "record_id", inline(array(*link_structs))
    )
    return unpivoted.select(
        "record_id", "link_column", explode("_targets").alias("target_id")
    )


def find_invalid_links(
    records: DataFrame, back_links: Mapping[str, str | None]
) -> DataFrame:
    """Return the distinct links whose target is missing (``dangling``) or does not link back (``one_sided``).

    ``back_links`` maps each link column to the column in which the target must link back, or None if not required.
    """
    links = explode_record_links(records, list(back_links)).distinct()
    back_link_map = create_map(
        *(lit(name) for pair in back_links.items() for name in pair)
    )
    existing_ids = records.selectExpr(
        "record_id AS target_id", "true AS _is_present"
    ).distinct()
    reversed_links = links.selectExpr(
        "target_id AS record_id",
        "link_column AS _opposite",
        "record_id AS target_id",
        "true AS _is_returned",
    )
    checked = adaptive_skew_join(links, existing_ids, "target_id", "left").withColumn(
        "_opposite", back_link_map[col("link_column")]
    )
    checked = checked.join(
        reversed_links, ["record_id", "_opposite", "target_id"], "left"
    )
    is_one_sided = isnotnull("_opposite") & isnull("_is_returned")
    problem = when(isnull("_is_present"), "dangling").when(is_one_sided, "one_sided")
    return checked.select(
        "record_id", "link_column", "target_id", problem.alias("problem")
    ).dropna(subset=["problem"])


def trace_origins(records: DataFrame, parent_column: str) -> DataFrame:
    """Follow each record's smallest parent id to the end of its chain, returning ``origin_id`` and ``hops``.

    The ``outcome`` is ``origin`` if the last record has no parent, ``dangling`` if its parent is not
    in ``records``, and ``cycle`` if the chain enters a cycle.
    """
    parent_refs = (
        records.dropna(subset=["record_id"])
        .groupBy(col("record_id").alias("node"))
        .agg(F.min(parent_column).alias("_named"))
    )
    parent_lookup = parent_refs.selectExpr("node AS _named", "node AS parent")
    nodes = materialize(
        adaptive_skew_join(parent_refs, parent_lookup, "_named", "left")
    )
    root_outcomes = nodes.filter("parent IS NULL").selectExpr(
        "node AS root", "if(_named IS NULL, 'origin', 'dangling') AS outcome"
    )
    return (
        trace_to_roots(nodes)
        .join(root_outcomes, "root", "left")
        .selectExpr(
            "node AS record_id",
            "coalesce(outcome, 'cycle') AS outcome",
            "root AS origin_id",
            "int(hops) AS hops",
        )
    )


def find_kinship_groups(pedigree: DataFrame, unknown_id: str = "0") -> DataFrame:
    """Group individuals and parents into connected components of parent links, regardless of declared family.

    Each group is identified by its smallest member id and reports its member count and the number of
    distinct families declared on its members' own rows.
    """
    individuals = pedigree.filter(col("individual_id") != unknown_id)
    edges = individuals.selectExpr(
        "individual_id AS src",
        "explode(array(paternal_id, maternal_id)) AS dst",
        "family_id",
    )
    edges = edges.filter(col("dst") != unknown_id)
    components = connected_components(edges, near="family_id")

    families = individuals.selectExpr("individual_id AS node", "family_id").distinct()
    labels = (
        union_all([components, families])
        .groupBy("node")
        .agg(coalesce(F.max("component"), "node").alias("component"))
    )
    labels = materialize(labels)
    component_families = (
        families.join(labels, "node").select("component", "family_id").distinct()
    )
    groups = (
        union_all([labels, component_families])
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("node").alias("group_size"),
            count("family_id").alias("family_count"),
        )
    )
    members = salted_join(labels, groups, ["component"], "node")
    return members.drop("component").withColumnRenamed("node", "individual_id")
