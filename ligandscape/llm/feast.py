"""Leading eigenpairs of a symmetric matrix by contour integration, with counts that show none is missed.

A contour around an interval, integrated by quadrature of complex shifted
solves, projects a few random vectors onto the eigenvectors inside it. A
Rayleigh-Ritz step in the projected space gives the eigenpairs. How many there
must be is known beforehand from the inertia of the shifted matrix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(8)
_MOST_IN_CONTOUR = 12


def inertia_counter(matrix: np.ndarray) -> Callable[[float], int]:
    """A function that gives the number of eigenvalues above a shift.

    The matrix is brought to tridiagonal form once; the signs of the pivots of
    the shifted form are those of the shifted eigenvalues.
    """
    a = matrix.astype(float).copy()
    size = len(a)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v /= norm
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    diagonal, squares = np.diag(a).copy(), np.concatenate([[0.0], np.diag(a, 1) ** 2])
    least = np.finfo(float).eps ** 2 * max(np.abs(a).max(initial=0), np.finfo(float).tiny)

    def above(shift: float) -> int:
        count, pivot = 0, 1.0
        for d, s in zip(diagonal, squares, strict=True):
            pivot = d - shift - s / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    return above


def _clear_cut(above: Callable[[float], int], cut: float, margin: float) -> float:
    """A cut at or below ``cut`` without an eigenvalue within ``margin``, so that no contour runs through one."""
    while above(cut - margin) != above(cut + margin):
        cut -= margin
    return cut


def _intervals(above: Callable[[float], int], low: float, high: float, margin: float) -> list[tuple[float, float]]:
    """Split (low, high) until each part holds few eigenvalues or is too narrow to split; empty parts are left out."""
    inside = above(low) - above(high)
    if inside <= _MOST_IN_CONTOUR or high - low < 64 * margin:
        return [(low, high)] if inside else []
    middle = _clear_cut(above, (low + high) / 2, margin)
    if middle <= low:
        return [(low, high)]
    return _intervals(above, middle, high, margin) + _intervals(above, low, middle, margin)


def _inside(matrix: np.ndarray, low: float, high: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues in (low, high)."""
    size, scale = len(matrix), np.abs(matrix).max()
    width = min(size, 2 * count + 4)
    basis = rng.standard_normal((size, width))
    center, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi / 2 * (_NODES + 1)
    for _ in range(60):
        projected = np.zeros_like(basis)
        for angle, weight in zip(angles, _WEIGHTS, strict=True):
            turn = radius * np.exp(1j * angle)
            solved = np.linalg.solve((center + turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += weight / 2 * (turn * solved).real
        basis, _ = np.linalg.qr(projected)
        values, ritz = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ ritz
        held = (values > low) & (values < high)
        miss = np.linalg.norm(matrix @ basis[:, held] - basis[:, held] * values[held], axis=0)
        if held.sum() == count and miss.max(initial=0) <= 1e-13 * size * scale:
            return basis[:, held]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but not all were found")


def leading_eigenpairs(matrix: np.ndarray, most: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out, so there may be fewer.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(1).max(initial=0))
    if not top:
        return np.zeros(0), np.zeros((size, 0))
    margin = 1e-12 * top
    above = inertia_counter(matrix)
    high, floor = top * (1 + 1e-9), 16 * size * np.finfo(float).eps * top + margin
    wanted = min(most, above(floor))
    low, ceiling = floor, high
    while ceiling - low > 1e-6 * top:
        middle = (low + ceiling) / 2
        if above(middle) >= wanted:
            low = middle
        else:
            ceiling = middle
    low = max(floor, _clear_cut(above, low, margin))
    rng = np.random.default_rng(seed)
    found = [
        _inside(matrix, a, b, above(a) - above(b), rng) for a, b in _intervals(above, low, high, margin)
    ]
    if not found:
        return np.zeros(0), np.zeros((size, 0))
    basis, _ = np.linalg.qr(np.concatenate(found, axis=1))
    values, ritz = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ ritz[:, order]
