"""Periodic images of many displacements at once, for tasks that hold whole frames as arrays."""

from __future__ import annotations

from itertools import product

import numpy as np

_AROUND = np.array([(0, 0, 0), *[m for m in product((-1, 0, 1), repeat=3) if any(m)]], float)


def nearest_shifts(away: np.ndarray, boxes: np.ndarray, box_of: np.ndarray) -> np.ndarray:
    """How many of each box vector to add to every displacement so that it becomes shortest.

    ``boxes`` are matrices with the box vectors as rows, ``box_of`` numbers the box of each displacement. Rounding the
    fractional coordinates is exact for rectangular boxes; for others the 26 shifts around are tried too.
    """
    shift = -np.rint(np.einsum("ij,ijk->ik", away, np.linalg.inv(boxes)[box_of]))
    skew = np.abs(boxes * (1 - np.eye(3))).max(axis=(1, 2)) > 0
    at = np.flatnonzero(skew[box_of])
    if len(at):
        near, frame = away[at] + np.einsum("ij,ijk->ik", shift[at], boxes[box_of[at]]), boxes[box_of[at]]
        best, choice = np.full(len(at), np.inf), np.zeros(len(at), int)
        for k, around in enumerate(_AROUND):
            length = ((near + around @ frame) ** 2).sum(1)
            closer = length < best
            best[closer], choice[closer] = length[closer], k
        shift[at] += _AROUND[choice]
    return shift


def nearest_images(away: np.ndarray, boxes: np.ndarray, box_of: np.ndarray) -> np.ndarray:
    """Every displacement as its shortest periodic image."""
    return away + np.einsum("ij,ijk->ik", nearest_shifts(away, boxes, box_of), boxes[box_of])
