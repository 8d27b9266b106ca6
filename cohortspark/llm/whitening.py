"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    posexplode_outer,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from cohortspark.llm.kernels.feast import eigenpairs, slice_spectrum
from cohortspark.llm.support.batches import map_batches
from cohortspark.llm.support.vectors import to_padded_matrix

# Larger values could overflow a sum of squares, so they are treated as infinite.
_MAX_ABS_VALUE = 1e100
_MODEL_SCHEMA = "count long, sums array<string>, variance double, eigenvalues array<double>, components array<double>"


@dataclass(frozen=True)
class Mean:
    """The vector count and per-dimension sums. Sums are exact for integer vectors."""

    count: int
    sums: tuple[Fraction, ...]

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the mean in two parts (rounded value, then residual) to preserve precision for large means."""
        means = [total / self.count for total in self.sums]
        rounded = [float(mean) for mean in means]
        residuals = [
            float(mean - Fraction(approx)) for mean, approx in zip(means, rounded)
        ]
        return (
            to_padded_matrix(vectors.fill_null([]), len(means))[:, : len(means)]
            - np.array(rounded)
            - np.array(residuals)
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A covariance matrix's trace (``variance``), descending ``eigenvalues`` and unit eigenvectors (``components`` rows)."""

    mean: Mean
    variance: float
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(value / self.variance) for value in self.eigenvalues]


def fit_whitening(
    vectors: DataFrame,
    components: int = 32,
    vector_column: str = "embedding",
    max_dimensions: int = 4096,
) -> WhiteningModel:
    """Fit a whitening model from the leading ``components`` of the vectors' population covariance matrix.

    Two passes compute the mean and the centred covariance. Inertia counts split its spectrum into intervals and
    verify that no eigenvalue is missed. Each interval is solved in its own task by FEAST contour integration.
    Only the covariance is collected and sent to tasks. To bound its size, exceeding ``max_dimensions`` raises an error.

    Null vectors and vectors with null or infinite elements are ignored, shorter vectors are zero-padded, and
    duplicates are counted each time. Zero-variance directions cannot be whitened and are dropped, so few or
    identical vectors yield fewer components, and empty input yields none. Repeated eigenvalues get an arbitrary
    orthonormal basis of their eigenspace. Each component's largest-magnitude element is positive.
    """
    if components < 1:
        raise ValueError("whitening needs at least one component")
    mean, covariance = compute_moments(vectors, vector_column, max_dimensions)
    variance = float(np.trace(covariance))
    if variance == 0:
        return WhiteningModel(
            mean, variance, np.empty(0), np.empty((0, len(covariance)))
        )
    variance_ratios, eigenvectors = _leading_eigenpairs(
        vectors.sparkSession, covariance / variance, components
    )
    signs = np.sign(
        eigenvectors[np.arange(len(eigenvectors)), np.abs(eigenvectors).argmax(axis=1)]
    )
    return WhiteningModel(
        mean, variance, variance_ratios * variance, eigenvectors * signs[:, None]
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, vector_column: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column: the centred vector projected onto each component, divided by ``sqrt(eigenvalue)``.

    The result is null for invalid vectors that fitting would ignore. Dimensions beyond those of the model are
    ignored, other columns pass through, and empty input gives empty output.
    """
    mean = model.mean
    weights = model.components.T / np.sqrt(model.eigenvalues)

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        offsets = np.arange(len(column) + 1, dtype=np.int32) * weights.shape[1]
        return pa.ListArray.from_arrays(
            offsets, (mean.centred(column) @ weights).ravel(), mask=column.is_null()
        )

    return vectors.withColumn(
        "whitened", project(_valid_vector_or_null(vector_column).cast("array<double>"))
    )


def unwhiten(
    vectors: DataFrame, model: WhiteningModel, vector_column: str = "whitened"
) -> DataFrame:
    """Add a ``restored`` column: the closest reconstruction of the original vector from the model's components.

    Using all components recovers the original. Invalid vectors and other columns are handled as in :func:`whiten`.
    """
    loadings = model.components * np.sqrt(model.eigenvalues)[:, None]
    mean_vector = np.array(
        [float(total / model.mean.count) for total in model.mean.sums]
    )

    @arrow_udf("array<double>")
    def reconstruct(column: pa.Array) -> pa.Array:
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(mean_vector)
        restored = (
            to_padded_matrix(column.fill_null([]), len(loadings))[:, : len(loadings)]
            @ loadings
            + mean_vector
        )
        return pa.ListArray.from_arrays(
            offsets, restored.ravel(), mask=column.is_null()
        )

    return vectors.withColumn(
        "restored",
        reconstruct(_valid_vector_or_null(vector_column).cast("array<double>")),
    )


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model losslessly to the new folder ``path``, so later jobs can project vectors into the same space."""
    arrays = model.eigenvalues.tolist(), model.components.ravel().tolist()
    row = model.mean.count, list(map(str, model.mean.sums)), model.variance, *arrays
    schema = to_arrow_schema(StructType.fromDDL(_MODEL_SCHEMA))
    spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row))], schema)
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model saved by :func:`save_whitening`."""
    count, sums, variance, eigenvalues, components = (
        spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    )
    eigenvectors = np.reshape(components, (len(eigenvalues), len(sums)))
    return WhiteningModel(
        Mean(count, tuple(map(Fraction, sums))),
        variance,
        np.array(eigenvalues),
        eigenvectors,
    )


def identity_error(whitened: DataFrame, vector_column: str = "whitened") -> float:
    """Return the maximum absolute difference between the vectors' covariance and the identity matrix, or 0 if empty."""
    covariance = compute_moments(whitened, vector_column)[1]
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def squared_deviation(vector: Column, mean: Mean) -> Column:
    """Return the exact sum of squares of ``count * element - sum`` for an integer vector, or null on long overflow."""
    parts = [divmod(int(total), mean.count) for total in mean.sums]
    quotients, remainders = (
        lit([part[i] for part in parts]).cast("array<long>") for i in range(2)
    )

    def square_scaled_delta(delta: Column, remainder: Column) -> Column:
        scaled = try_subtract(try_multiply(delta, lit(mean.count)), remainder)
        return try_multiply(scaled, scaled)

    deltas = zip_with(
        vector,
        quotients,
        lambda element, quotient: try_subtract(coalesce(element, lit(0)), quotient),
    )
    return aggregate(
        zip_with(deltas, remainders, square_scaled_delta), lit(0).cast("long"), try_add
    )


def compute_moments(
    vectors: DataFrame, vector_column: str, max_dimensions: int = 4096
) -> tuple[Mean, np.ndarray]:
    """Compute the mean and covariance of the valid vectors. Each task pre-aggregates its rows before the shuffle."""
    valid_df = vectors.select(col(vector_column).alias("vector")).where(
        isnotnull(_valid_vector_or_null("vector"))
    )
    mean = _compute_mean(valid_df, max_dimensions)
    num_dimensions = len(mean.sums)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((num_dimensions, num_dimensions))
        for centred in (mean.centred(batch["vector"]) for batch in batches):
            scatter += centred.T @ centred
        cells = np.flatnonzero(np.triu(scatter))
        yield pa.record_batch({"cell": cells, "product": scatter.ravel()[cells]})

    covariance = np.zeros((num_dimensions, num_dimensions))
    if num_dimensions:
        doubles_df = valid_df.select(col("vector").cast("array<double>"))
        cells = (
            doubles_df.mapInArrow(compute_scatter, "cell long, product double")
            .groupBy("cell")
            .sum("product")
            .toArrow()
        )
        covariance.flat[cells[0].to_numpy()] = cells[1].to_numpy() / mean.count
    return mean, covariance + np.triu(covariance, 1).T


def _valid_vector_or_null(vector_column: str) -> Column:
    is_valid = forall(
        vector_column, lambda element: F.abs(element.cast("double")) < _MAX_ABS_VALUE
    )
    return when(is_valid, col(vector_column))


def _compute_mean(df: DataFrame, max_dimensions: int) -> Mean:
    is_integer = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    # An empty vector explodes to one null element, so the first dimension's row count includes every vector.
    by_dimension = df.select(posexplode_outer("vector")).groupBy(
        zeroifnull("pos").alias("dimension")
    )
    total = F.sum(col("col").cast("decimal(38, 0)" if is_integer else "double"))
    constant = when(F.min("col") == F.max("col"), F.min("col"))
    stats = (
        by_dimension.agg(F.count("*"), F.count("col"), total, constant)
        .orderBy("dimension")
        .take(max_dimensions + 1)
    )
    if len(stats) > max_dimensions:
        raise ValueError(f"a vector has more than {max_dimensions} dimensions")
    # Use value * count for constant dimensions, since rounding in a sum of doubles would add spurious variance.
    sums = (
        Fraction(dim_sum) if dim_value is None else Fraction(dim_value) * n
        for *_, n, dim_sum, dim_value in stats
        if n
    )
    return Mean(stats[0][1] if stats else 0, tuple(sums))


def _leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    intervals = slice_spectrum(covariance, num_components)

    def solve_intervals(batch: pa.RecordBatch) -> dict:
        pairs = [
            eigenpairs(covariance, intervals[index])
            for index in batch["id"].to_pylist()
        ]
        eigenvalues, eigenvectors = (np.hstack(parts) for parts in zip(*pairs))
        return {"value": eigenvalues, "axis": pa.array(list(eigenvectors.T))}

    tasks = spark.range(len(intervals), numPartitions=len(intervals))
    eigenpair_table = map_batches(
        tasks, solve_intervals, "value double, axis array<double>"
    ).toArrow()
    leading = eigenpair_table.sort_by([("value", "descending")])[:num_components]
    # Re-orthogonalize: eigenvectors across a narrow spectral gap are orthogonal only up to rounding error / gap width.
    return (
        leading["value"].to_numpy(),
        np.linalg.qr(to_padded_matrix(leading["axis"]).T).Q.T,
    )
