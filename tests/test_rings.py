"""Ring normals and contacts on flat rings built for the test."""

from __future__ import annotations

from math import cos, pi, sin

import numpy as np

from ligandscape.operators import fingerprint


def test_flat_rings_that_share_a_number_keep_their_own_normals():
    place = []
    for res in (0, 1):
        for k in range(6):
            a, b = 0.14 * cos(k * pi / 3), 0.14 * sin(k * pi / 3)
            place.append((a, b, 0.0) if res == 0 else (a + 2, 0.0, b))
    atom, residue = np.arange(1, 13), np.repeat([0, 1], 6)
    first, centers, normals = fingerprint.ring_geometry(atom, np.array(place), residue, np.zeros(12, int), atom)
    assert first.tolist() == [0, 6]
    assert abs(abs(normals[0, 2]) - 1) < 1e-9 and abs(abs(normals[1, 1]) - 1) < 1e-9
    assert abs(centers[0, 0]) < 1e-9 and abs(centers[1, 0] - 2) < 1e-9


def test_a_ring_on_one_line_has_no_normal_and_missing_atoms_are_left_out():
    atom, place = np.array([2, 3, 4]), np.array([[0.0, 0, 0], [1, 0, 0], [2, 0, 0]])
    first, _, normals = fingerprint.ring_geometry(atom, place, np.zeros(5, int), np.zeros(5, int), np.array([1, 2, 3, 4, 9]))
    assert first.tolist() == [0] and np.isnan(normals).all()
    assert fingerprint.ring_geometry(atom, place, np.zeros(0, int), np.zeros(0, int), np.zeros(0, int))[1].shape == (0, 3)
