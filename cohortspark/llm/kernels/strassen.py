"""Strassen's recursive matrix multiplication (Strassen, 1969) in exact integer arithmetic."""

import numpy as np

# Fall back to naive multiplication when any dimension is at most this size.
LEAF_SIDE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_side: int = LEAF_SIDE
) -> np.ndarray:
    """Compute ``left @ right.T`` from seven half-size products. Odd dimensions are zero-padded.

    The algorithm only adds, subtracts and multiplies, so it is also valid modulo 2**64. The result is
    therefore exact whenever it fits in int64, even if an intermediate sum overflows.
    """
    if min(*left.shape, len(right)) <= leaf_side:
        return np.einsum("ik,jk->ij", left, right)
    a11, a12, a21, a22 = _quadrants(left)
    b11, b21, b12, b22 = _quadrants(right)
    factors = [
        (a11 + a22, b11 + b22),
        (a21 + a22, b11),
        (a11, b12 - b22),
        (a22, b21 - b11),
        (a11 + a12, b22),
        (a21 - a11, b11 + b12),
        (a12 - a22, b21 + b22),
    ]
    m1, m2, m3, m4, m5, m6, m7 = (inner_products(*pair, leaf_side) for pair in factors)
    product = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return product[: len(left), : len(right)]


def _quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    rows, columns = matrix.shape
    if rows % 2 or columns % 2:
        padded = np.zeros((rows + rows % 2, columns + columns % 2), matrix.dtype)
        padded[:rows, :columns] = matrix
        matrix = padded
    return [
        quadrant for half in np.vsplit(matrix, 2) for quadrant in np.hsplit(half, 2)
    ]
