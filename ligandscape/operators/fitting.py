"""Least-squares rotation of one set of points onto another."""

from __future__ import annotations

import numpy as np


def kabsch(h: np.ndarray) -> np.ndarray:
    """Proper rotations R (n, 3, 3) maximising trace(R H) for cross-moment matrices H (n, 3, 3).

    ``H = sum m (r - c)(ref - c_ref)^T``; ``R (r - c)`` then best matches ``ref - c_ref``.
    Reflections are removed with the sign of the determinant.
    """
    u, _, vt = np.linalg.svd(h)
    v = np.transpose(vt, (0, 2, 1))
    ut = np.transpose(u, (0, 2, 1))
    d = np.sign(np.linalg.det(v @ ut))
    d[d == 0] = 1.0
    diag = np.zeros_like(h)
    diag[:, 0, 0] = 1.0
    diag[:, 1, 1] = 1.0
    diag[:, 2, 2] = d
    return v @ diag @ ut
