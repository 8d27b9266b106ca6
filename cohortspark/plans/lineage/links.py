"""Jobs that audit and traverse the links in the laboratory records and the pedigree."""

from pyspark.sql import DataFrame, SparkSession

from cohortspark.operators import lineage
from cohortspark.operators.graph import shortest_paths
from cohortspark.plans.repository import Repository

# Maps each link column of a laboratory record to the required inverse column on the target record, if any.
INVERSE_LINKS = {
    "donated": "donated_by",
    "donated_by": None,
    "derived_ids": "derived_from",
    "derived_from": "derived_ids",
    "used_by": "input_ids",
    "input_ids": "used_by",
    "output_ids": None,
}
# Link columns that point from source material to the records derived from it.
DOWNSTREAM_LINKS = ("donated", "derived_ids", "used_by", "output_ids")


def lab_reference_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the links between laboratory records that have a missing target or no inverse link."""
    return lineage.find_invalid_links(
        Repository(spark, data_dir, output_dir)["lab_records"], INVERSE_LINKS
    )


def biosample_origins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trace each biosample's lineage back to its source tissue."""
    return lineage.trace_origins(
        Repository(spark, data_dir, output_dir).lab_records("biosample"), "derived_from"
    )


def donor_file_provenance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find all files downstream of each donor, e.g. to process a consent withdrawal."""
    repository = Repository(spark, data_dir, output_dir)
    edges = lineage.explode_record_links(
        repository["lab_records"], DOWNSTREAM_LINKS
    ).selectExpr("record_id AS src", "target_id AS dst")
    donors, files = (
        repository.lab_records(kind).selectExpr("record_id AS node")
        for kind in ("donor", "file")
    )
    return shortest_paths(edges, donors, files).selectExpr(
        "source AS donor_id", "target AS file_record_id", "int(hops) AS hops"
    )


def pedigree_kin_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group individuals connected by parent links, so that a cohort can exclude or include relatives."""
    return lineage.find_kinship_groups(
        Repository(spark, data_dir, output_dir)["pedigree"]
    )
