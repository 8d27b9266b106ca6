"""Point-in-time queries over persisted snapshots, regardless of later changes to the source dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, isnotnull, isnull

from cohortspark.operators.frames import union_all
from cohortspark.operators.skew import repartition_with_salt, adaptive_skew_join
from cohortspark.operators.snapshots import read_snapshots
from cohortspark.plans.repository import SAMPLE_PEDIGREE
from cohortspark.sources.workspace import Workspace

_FAMILY_KEY = ["snapshot_id", "family_id"]
_UNKNOWN_PARENT = "0"


def summarize_families(
    workspace: Workspace, catalog: DataFrame, current_samples: DataFrame
) -> DataFrame:
    """Count samples, individuals and trios per family for each persisted pedigree snapshot in ``catalog``.

    A trio is counted when an individual and both parents are samples in the snapshot. Only ``dropped_count``
    depends on the current dataset: it counts the snapshot's samples that are missing from ``current_samples``.
    """
    samples, pedigree = (
        read_snapshots(workspace, SAMPLE_PEDIGREE, name)
        for name in ("sample_info", "pedigree")
    )

    family_samples = samples.select(*_FAMILY_KEY, "sample_id").dropna()
    current_ids = current_samples.selectExpr("sample_id", "true AS _remains").distinct()
    family_samples = adaptive_skew_join(
        family_samples, current_ids, "sample_id", "left"
    )

    trios = pedigree.filter(
        (col("paternal_id") != _UNKNOWN_PARENT)
        & (col("maternal_id") != _UNKNOWN_PARENT)
    )
    for id_column in ("paternal_id", "maternal_id", "individual_id"):
        sample_keys = samples.select("snapshot_id", col("sample_id").alias(id_column))
        trios = trios.join(sample_keys, ["snapshot_id", id_column], "left_semi")

    flagged_rows = union_all(
        [
            family_samples.selectExpr(
                *_FAMILY_KEY,
                "sample_id AS individual_id",
                "true AS _sample",
                "_remains"
            ),
            pedigree.select(*_FAMILY_KEY, "individual_id").dropna(),
            trios.selectExpr(*_FAMILY_KEY, "individual_id", "true AS _trio"),
        ]
    )
    # Rows are stored clustered by family. Partitioning by family preserves this, so the shuffle compresses far better.
    salted_rows = repartition_with_salt(
        flagged_rows, _FAMILY_KEY, "individual_id", probed=pedigree
    )
    individuals = salted_rows.groupBy(*_FAMILY_KEY, "_salt", "individual_id")
    count_conditions = {
        "sample_count": isnotnull("_sample"),
        "dropped_count": isnotnull("_sample") & isnull("_remains"),
        "individual_count": isnull("_sample"),
        "trio_count": isnotnull("_trio"),
    }
    individuals = individuals.agg(
        *(
            bool_or(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    families = individuals.groupBy(*_FAMILY_KEY).agg(
        *(count_if(name).alias(name) for name in count_conditions)
    )
    families = families.filter("sample_count > 0")

    summary = catalog.select("snapshot_id", "snapshot_name").join(
        families, "snapshot_id"
    )
    return summary.drop("snapshot_id")
