"""Lightweight regression and classification models, fitted on Spark and applied as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    stddev_pop,
    when,
    zeroifnull,
)

SIZE_CLASSES_PER_DOUBLING = 4
# Features are clipped to this many standard deviations from the mean.
MAX_DEVIATIONS = 4.0
# Parameters are rounded to this precision to remove floating-point noise caused by task completion order.
SIGNIFICANT_DIGITS = 7


@dataclass(frozen=True)
class DurationModel:
    """Linear model of load duration: a fixed overhead plus a cost per byte."""

    overhead_seconds: float
    seconds_per_byte: float

    @classmethod
    def fit(cls, loads: DataFrame) -> "DurationModel":
        """Fit the model to ``size_bytes`` and ``seconds``. Durations must be positive.

        Noise is proportional to duration, and stalled loads produce outliers. Spark therefore groups loads into
        at most 256 narrow size buckets and takes the geometric mean duration of each. Of the lines through two
        buckets, the one with the lowest relative error is selected, which is robust to a few extreme sizes or times.
        """
        size = _size()
        size_buckets = loads.groupBy(
            floor(log2(size + 1) * SIZE_CLASSES_PER_DOUBLING)
        ).agg(avg(size), exp(avg(log("seconds"))), count("*"))
        bucket_stats = sorted(
            [_round_significant(value) for value in row[1:]]
            for row in size_buckets.collect()
        )
        if not bucket_stats:
            return cls(0.0, 0.0)
        sizes, seconds, counts = np.array(bucket_stats).T
        # Pairing a bucket with itself gives a line with zero slope.
        low, high = np.triu_indices(len(sizes))
        slopes = (
            (seconds[high] - seconds[low]) / np.maximum(sizes[high] - sizes[low], 1)
        ).clip(min=0)
        intercepts = (seconds[low] - slopes * sizes[low]).clip(min=0)
        errors = np.abs(
            np.log1p(intercepts[:, None] + slopes[:, None] * sizes) - np.log1p(seconds)
        )
        best_index = (errors * counts).sum(axis=1).argmin()
        return cls(float(intercepts[best_index]), float(slopes[best_index]))

    def seconds(self) -> Column:
        return self.overhead_seconds + self.seconds_per_byte * _size()


def _size() -> Column:
    return greatest(col("size_bytes").cast("double"), lit(0.0))


@dataclass(frozen=True)
class LogScaler:
    """Standardizes the logarithm of a positive feature to a z-score. Nulls are imputed with the mean."""

    name: str
    mean: float
    deviation: float

    def feature(self) -> Column:
        z_score = (log(self.name) - self.mean) / self.deviation
        z_score = when(col(self.name) <= 0, -MAX_DEVIATIONS).otherwise(z_score)
        return least(
            greatest(zeroifnull(z_score), lit(-MAX_DEVIATIONS)), lit(MAX_DEVIATIONS)
        )


@dataclass(frozen=True)
class VerdictModel:
    """Logistic regression that predicts a binary verdict from log-scaled features."""

    scales: Sequence[LogScaler]
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls, rows: DataFrame, label_column: str, feature_columns: Sequence[str]
    ) -> "VerdictModel":
        """Fit the model to the labelled rows. If only one class is present, predict the smoothed base rate."""
        labelled_df = rows.dropna(subset=[label_column])
        moments = (
            array(avg(log(name)), stddev_pop(log(name))) for name in feature_columns
        )
        total, positive_count, *feature_stats = labelled_df.agg(
            count("*"), count_if(label_column), *moments
        ).first()
        if positive_count in (0, total):
            return cls(
                [], [], math.log((positive_count + 1) / (total - positive_count + 1))
            )

        scalers = [
            LogScaler(
                name, _round_significant(mean or 0.0), _round_significant(stddev or 1.0)
            )
            for name, (mean, stddev) in zip(feature_columns, feature_stats)
        ]
        features = array_to_vector(array(*(scaler.feature() for scaler in scalers)))
        training_df = labelled_df.select(
            features.alias("features"), col(label_column).cast("double").alias("label")
        )
        # Regularization acts as a fixed prior on the weights, so its effect shrinks as the training set grows.
        model = LogisticRegression(regParam=1 / total, maxIter=50).fit(training_df)
        return cls(
            scalers,
            [_round_significant(weight) for weight in model.coefficients.toArray()],
            _round_significant(model.intercept),
        )

    def probability(self) -> Column:
        logit = sum(
            (
                weight * scaler.feature()
                for scaler, weight in zip(self.scales, self.weights)
            ),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))


def _round_significant(value: float) -> float:
    return float(f"{value:.{SIGNIFICANT_DIGITS}g}")
