"""The FEAST eigensolver (Polizzi, 2009) for a covariance matrix with unit trace."""

from typing import NamedTuple

import numpy as np

# Eigenvalues below this are indistinguishable from rounding error in the covariance and are treated as zero.
RANK_TOLERANCE = 1e-11
# An interval is bisected until it has at most this many eigenvalues, or its relative radius is below _RESOLUTION.
INTERVAL_EIGENVALUES = 8
_RESOLUTION = 1e-6
# With this many nodes per half circle, one projection damps everything beyond _FILTER_RADIUS_FACTOR radii 400,000-fold.
QUADRATURE_NODES = 16
_FILTER_RADIUS_FACTOR = 1.5
_MAX_PROJECTIONS = 24
_EPSILON = np.finfo(np.float64).eps


class Interval(NamedTuple):
    """An interval with ``count`` eigenvalues between ``low`` and ``high`` and ``nearby`` within its filter radius, by inertia."""

    low: float
    high: float
    count: int
    nearby: int


class EigenvalueCounter:
    """Counts eigenvalues without computing them.

    By Sylvester's law of inertia, the number of eigenvalues above a shift equals the number of positive pivots
    in the LDL' factorization of the shifted matrix. The matrix is tridiagonalized once with Householder
    reflections, so that each factorization is a short, stable recurrence.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix
        self._diagonal = [matrix[0, 0]]
        self._couplings = [0.0]
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            if (norm := np.linalg.norm(reflector)) > _EPSILON**2:
                reflector[0] += np.copysign(norm, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix = submatrix - update - update.T
            self._diagonal.append(submatrix[0, 0])
            self._couplings.append(norm**2)

    def above(self, *shifts: float) -> np.ndarray:
        pivots = np.ones(len(shifts))
        counts = np.zeros(len(shifts), np.int64)
        for entry, coupling in zip(self._diagonal, self._couplings):
            pivots = entry - np.array(shifts) - coupling / pivots
            pivots[np.abs(pivots) < _EPSILON**2] = -(_EPSILON**2)
            counts += pivots > 0
        return counts

    def gap(self, low: float, high: float) -> float:
        """Return a point in a spectral gap between the bounds. With more bins than eigenvalues, one must be empty."""
        above_low, above_high = self.above(low, high)
        edges = np.linspace(low, high, above_low - above_high + 2)
        midpoints = ((edges[:-1] + edges[1:]) / 2)[np.diff(self.above(*edges)) == 0]
        return float(midpoints[np.argmin(np.abs(midpoints - (low + high) / 2))])


def slice_spectrum(matrix: np.ndarray, num_eigenvalues: int) -> list[Interval]:
    """Return descending intervals covering at least the largest ``num_eigenvalues`` eigenvalues, or all nonzero ones.

    Boundaries fall in spectral gaps, so equal eigenvalues stay together and each belongs clearly to one interval.
    """
    counter, intervals = EigenvalueCounter(matrix), []
    stack = [(counter.gap(RANK_TOLERANCE / 2, RANK_TOLERANCE), 1.25)]
    while stack:
        low, high = stack.pop()
        centre = (low + high) / 2
        radius = (high - low) / 2
        filter_radius = _FILTER_RADIUS_FACTOR * radius
        above_filter_low, above_low, above_high, above_filter_high = counter.above(
            centre - filter_radius, low, high, centre + filter_radius
        )
        interval = Interval(
            low,
            high,
            int(above_low - above_high),
            int(above_filter_low - above_filter_high),
        )
        if interval.count == 0 or above_high >= num_eigenvalues:
            continue
        is_sparse = (
            interval.count <= INTERVAL_EIGENVALUES
            and interval.nearby <= 2 * INTERVAL_EIGENVALUES
        )
        if (is_sparse and radius < low) or radius < max(
            _RESOLUTION * high, RANK_TOLERANCE / 8
        ):
            intervals.append(interval)
        else:
            split_point = counter.gap(centre - radius / 2, centre + radius / 2)
            stack += [(low, split_point), (split_point, high)]
    return intervals


def eigenpairs(matrix: np.ndarray, interval: Interval) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in an interval in ascending order, and their unit eigenvectors as columns.

    Projects a random basis onto the interval's eigenspace and extracts eigenpairs with Rayleigh-Ritz, until
    the number that have converged matches the inertia count. Raises ``ArithmeticError`` if any are missing.
    """
    tolerance = 8 * _EPSILON * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    basis = np.random.default_rng(0).standard_normal((len(matrix), interval.nearby))
    for _ in range(_MAX_PROJECTIONS):
        basis = np.linalg.qr(project(matrix, basis, interval.low, interval.high)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged = (
            (values > interval.low)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        if converged.sum() == interval.count:
            return values[converged], basis[:, converged]
    raise ArithmeticError(f"found {converged.sum()} eigenvalues in {interval}")


def project(
    matrix: np.ndarray, basis: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Integrate the resolvent along the circular contour through ``low`` and ``high`` using the trapezoidal rule.

    The matrix is real, so the lower half of the contour contributes the complex conjugate of the upper half.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    node_offsets = radius * np.exp(
        1j * np.pi * (np.arange(QUADRATURE_NODES) + 0.5) / QUADRATURE_NODES
    )
    terms = (
        offset
        * np.linalg.solve((centre + offset) * np.eye(len(matrix)) - matrix, basis)
        for offset in node_offsets
    )
    return sum(terms).real / QUADRATURE_NODES
