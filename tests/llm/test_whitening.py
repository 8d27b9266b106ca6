"""Whitening tests using a dense in-memory eigensolver as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from cohortspark.llm import queries, whitening
from cohortspark.llm.kernels import feast
from cohortspark.llm.whitening import (
    fit_whitening,
    identity_error,
    squared_deviation,
    whiten,
)
from tests.llm.corpus import by_id, with_conflicting_columns
from tests.support import column, collect_dicts, create_df, read_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
SPECTRA = {
    "flat": np.linspace(1, 1.01, 64),
    "falling": 0.6 ** np.arange(100),
    "equal": np.ones(40),
    "tied at the cut": np.repeat([5.0, 3, 2, 1], [10, 20, 10, 24]),
    "nearly tied": 1
    + np.repeat(np.arange(8), 8) * 1e-5
    + np.tile(np.arange(8), 8) * 1e-12,
    "one outlier": np.append(1e9, np.linspace(1, 2, 63)),
    "low rank": np.append([3.0, 2, 1], np.zeros(61)),
    "single": np.ones(1),
}


def make_covariance_matrix(eigenvalues: np.ndarray, rotate: bool = True) -> np.ndarray:
    dim = len(eigenvalues)
    eigenvectors = (
        np.linalg.qr(np.random.default_rng(0).normal(size=(dim, dim))).Q
        if rotate
        else np.eye(dim)
    )
    return (eigenvectors * eigenvalues) @ eigenvectors.T / eigenvalues.sum()


def table(spark, vectors, schema=VECTOR_SCHEMA):
    return with_conflicting_columns(
        create_df(spark, schema, list(enumerate(vectors))),
        "vector",
        "whitened",
        "pos",
        "col",
    )


@pytest.mark.parametrize("is_turned", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_contour_integration_finds_every_leading_eigenpair(name, is_turned):
    matrix = make_covariance_matrix(SPECTRA[name], is_turned)
    expected = np.sort(SPECTRA[name] / SPECTRA[name].sum())[::-1]
    eigenpairs = [
        feast.eigenpairs(matrix, interval)
        for interval in feast.slice_spectrum(matrix, 32)
    ]
    eigenvalues, eigenvectors = (np.hstack(parts) for parts in zip(*eigenpairs))
    assert (
        min(32, np.count_nonzero(expected))
        <= len(eigenvalues)
        <= np.count_nonzero(expected)
    )
    assert np.sort(eigenvalues)[::-1] == pytest.approx(
        expected[: len(eigenvalues)], abs=1e-15
    )
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 2e-14
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-4


def test_inertia_counts_match_dense_solver_and_missing_eigenvalue_raises():
    matrix = make_covariance_matrix(np.arange(1.0, 65))
    shifts = np.linspace(-0.01, 0.04, 50)
    assert (
        feast.EigenvalueCounter(matrix).above(*shifts)
        == (np.linalg.eigvalsh(matrix) > shifts[:, None]).sum(axis=1)
    ).all()
    intervals = feast.slice_spectrum(matrix, 32)
    assert max(interval.nearby for interval in intervals) <= 16
    with pytest.raises(ArithmeticError):
        feast.eigenpairs(matrix, intervals[0]._replace(count=intervals[0].count + 1))


def test_query_matches_dense_solver(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    source_rows = sorted(
        read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantized = (
        np.floor(64 * np.array([row["embedding"] for row in source_rows])).astype(
            np.int64
        )
        + 1_000_000
    )
    scaled = len(source_rows) * quantized - quantized.sum(axis=0)
    centered = scaled / len(source_rows)
    eigenvalues, eigenvectors = np.linalg.eigh(centered.T @ centered / len(source_rows))
    expected = centered @ eigenvectors[:, :-33:-1] / np.sqrt(eigenvalues[:-33:-1])

    result_df = queries.whiten_embeddings(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,"
        "whitened:double,explained:double,identity_error:double>"
    )
    rows = collect_dicts(result_df.orderBy("vec_id", "component"))
    actual = {
        name: np.array([row[name] for row in rows]).reshape(len(source_rows), 32)
        for name in result_df.columns
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(source_rows)
    ).all()
    assert (actual["deviation"].T == (scaled**2).sum(axis=1)).all()
    assert (
        np.abs(
            actual["whitened"] * np.sign((actual["whitened"] * expected).sum(axis=0))
            - expected
        ).max()
        < 1e-10
    )
    assert (
        np.abs(actual["explained"] - eigenvalues[:-33:-1] / eigenvalues.sum()).max()
        < 1e-15
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_model_is_accurate_with_large_mean_and_duplicates_and_applies_to_new_data(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(600, 20)) @ rng.normal(size=(20, 20)) * 64) / 64
    vectors[::3] = vectors[0]
    model = fit_whitening(
        table(spark, (vectors + 1e9).tolist()).repartition(7), components=5
    )
    assert model.eigenvalues == pytest.approx(
        np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:-6:-1], rel=1e-12
    )
    assert identity_error(whiten(table(spark, (vectors + 1e9).tolist()), model)) < 1e-12
    assert identity_error(
        whiten(table(spark, (2 * vectors).tolist()), model)
    ) == pytest.approx(3)


def test_handles_ragged_and_invalid_vectors(spark):
    valid_vectors = [[3.0, 0.0, 0.0], [-3.0], [0.0, 1.0], [0.0, -1.0], [], []]
    df = table(
        spark,
        [
            *valid_vectors,
            None,
            [1.0, None],
            [math.nan, 1.0],
            [1.0, 1.0, 1.0, math.inf],
            [1e200],
        ],
    )
    model = fit_whitening(df)
    assert model.mean.count == 6 and model.explained == pytest.approx([0.9, 0.1])
    whitened = [row["whitened"] for row in by_id(whiten(df, model), "vec_id")]
    assert whitened[6:] == [None] * 5
    assert np.allclose(
        whitened[:6],
        math.sqrt(3) * np.array([[1, 0], [-1, 0], [0, 1], [0, -1], [0, 0], [0, 0]]),
    )
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(df, max_dimensions=2)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]] * 7])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = table(spark, vectors)
    whitened_df = whiten(df, fit_whitening(df))
    assert (
        column(whitened_df, "whitened") == [vector and [] for vector in vectors]
        and identity_error(whitened_df) == 0
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_squared_deviation_is_exact_or_null_on_overflow(spark):
    for offset, expected in [
        (2**29, [2**58, 2**58, 2**60]),
        (2**31, [2**62, 2**62, None]),
    ]:
        df = table(
            spark,
            [[2**62], [2**62], [2**62 + offset]],
            "vec_id long, embedding array<long>",
        )
        deviations_df = df.withColumn(
            "deviation", squared_deviation(col("embedding"), fit_whitening(df).mean)
        )
        assert [row["deviation"] for row in by_id(deviations_df, "vec_id")] == expected


@pytest.mark.parametrize("components", [2, 5])
def test_saved_model_whitens_and_reconstructs_unseen_vectors(
    spark, tmp_path, components
):
    train, holdout = np.split(
        np.random.default_rng(5).normal(size=(60, 5)) * [9, 5, 2, 1, 0.5] + 1e6, [50]
    )
    model = fit_whitening(table(spark, train.tolist()), components)
    path = str(tmp_path / "model")
    whitening.save_whitening(spark, model, path)
    loaded_model = whitening.load_whitening(spark, path)
    assert (loaded_model.mean, loaded_model.explained) == (model.mean, model.explained)
    assert np.array_equal(loaded_model.components, model.components)

    restored_df = whitening.unwhiten(
        whiten(table(spark, [*holdout.tolist(), None, [math.nan]]), loaded_model),
        loaded_model,
    )
    *restored, null_result, nan_result = (
        vector for _, vector in collect_tuples(restored_df, "vec_id", "restored")
    )
    mean = train.mean(axis=0)
    top_eigenvectors = np.linalg.eigh(np.cov(train.T)).eigenvectors[:, -components:]
    assert (
        np.abs(
            (holdout - mean) @ top_eigenvectors @ top_eigenvectors.T + mean - restored
        ).max()
        < 1e-6
    )
    assert null_result is None and nan_result is None


def test_saved_model_fit_on_empty_input_reconstructs_empty_vectors(spark, tmp_path):
    whitening.save_whitening(
        spark, fit_whitening(table(spark, [])), str(tmp_path / "model")
    )
    loaded_model = whitening.load_whitening(spark, str(tmp_path / "model"))
    assert column(
        whitening.unwhiten(whiten(table(spark, [[1.0]]), loaded_model), loaded_model),
        "restored",
    ) == [[]]
