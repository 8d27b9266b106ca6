"""Jobs that predict file load durations and sample quality control (QC) outcomes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, right, when

from cohortspark.functions.times import timestamp_literal
from cohortspark.operators.file_loads import get_load_durations
from cohortspark.operators.frames import filter_unique_key_rows
from cohortspark.operators.models import DurationModel, VerdictModel
from cohortspark.plans.repository import Repository
from cohortspark.sources.scratch import materialize

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)
QC_MEASUREMENTS = (
    "lc_non_duplicated_aligned_coverage",
    "total_lc_sequence",
    "verifybam_lc_omni_free",
    "lc_indel_ratio",
)
# Samples whose ID ends in one of these suffixes are held out from training for model evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "5")


def learn_load_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a duration model on file loads submitted before ``cutoff``, and score those submitted at or after it."""
    repository = Repository(spark, data_dir, output_dir)
    loads = get_load_durations(repository["file_loads"], repository["file_catalog"])
    is_training = col("submitted_at") < timestamp_literal(cutoff)
    model = DurationModel.fit(loads.filter(is_training))
    return loads.filter(~is_training).select(
        "line_id",
        "size_bytes",
        col("seconds").alias("actual_seconds"),
        model.seconds().alias("predicted_seconds"),
    )


def learn_sample_qc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a low-coverage QC classifier on the QC measurements, and score holdout and unlabelled samples."""
    repository = Repository(spark, data_dir, output_dir)
    qc_data = repository["sample_info"].select(
        "sample_id", "lc_passed_qc", *QC_MEASUREMENTS
    )
    samples = materialize(filter_unique_key_rows(qc_data, "sample_id"))
    is_holdout = right("sample_id", lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
    model = VerdictModel.fit(
        samples.filter(~is_holdout), "lc_passed_qc", QC_MEASUREMENTS
    )
    is_unlabelled = isnull("lc_passed_qc")
    return samples.filter(is_holdout | is_unlabelled).select(
        "sample_id",
        when(is_unlabelled, "unlabelled").otherwise("test").alias("split_name"),
        "lc_passed_qc",
        model.probability().alias("pass_probability"),
    )
