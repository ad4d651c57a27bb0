"""Periodic geometry, neighbour search, unwrapping and fitting against brute-force NumPy."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from ligandscape.functions.images import nearest_images
from ligandscape.operators.fitting import kabsch
from ligandscape.operators.snapshots import atom_rows, fitted, snapshots

COORDS = "target string, hit string, frame int, atom_id int, x double, y double, z double"
FRAMES = "target string, hit string, frame int, time_ps double, box array<double>"
ATOMS = "target string, hit string, atom_id int, mol_id int, mass double"
MEMBERS = "target string, hit string, atom_id int, flags int"

CUBE = [3.0, 0.0, 0.0, 0.0, 3.0, 0.0, 0.0, 0.0, 3.0]
# A reduced triclinic box (rhombic dodecahedron, xy-square form), edge 3 nm.
DODECA = [3.0, 0.0, 0.0, 0.0, 3.0, 0.0, 1.5, 1.5, 2.1213203435596424]


def _brute_min(d, box):
    h = np.array(box).reshape(3, 3)
    best = None
    for n in itertools.product(range(-3, 4), repeat=3):
        v = d + np.array(n) @ h
        if best is None or v @ v < best @ best:
            best = v
    return best


@pytest.mark.parametrize("box", [CUBE, DODECA])
def test_nearest_image_matches_brute_force(box):
    rng = np.random.default_rng(7)
    ds = rng.uniform(-6, 6, size=(300, 3))
    got = nearest_images(ds, np.array(box).reshape(1, 3, 3), np.zeros(300, int))
    for v, d in zip(got, ds):
        want = _brute_min(d, box)
        assert abs(np.linalg.norm(v) - np.linalg.norm(want)) < 1e-9


def test_unwrap_makes_molecule_whole_and_compact(spark):
    atoms = spark.createDataFrame([("T", "H", i, 0, 1.0) for i in (1, 2, 3)], ATOMS)
    frames = spark.createDataFrame([("T", "H", 0, 0.0, CUBE)], FRAMES)
    rows = spark.createDataFrame(
        [("T", "H", 0, 1, 2.9, 1.5, 1.5), ("T", "H", 0, 2, 0.1, 1.5, 1.5), ("T", "H", 0, 3, 0.3, 1.5, 1.5)], COORDS
    )
    whole = atom_rows(snapshots(rows, frames, atoms, compact=False)).orderBy("atom_id").collect()
    assert [round(r.x, 9) for r in whole] == [2.9, 3.1, 3.3]
    compact = atom_rows(snapshots(rows, frames, atoms)).orderBy("atom_id").collect()
    xs = [r.x for r in compact]
    assert np.allclose(np.diff(xs), [0.2, 0.2]) and abs(np.mean(xs) - 0.1) < 1e-9


def test_kabsch_recovers_rotation():
    rng = np.random.default_rng(3)
    q, _ = np.linalg.qr(rng.normal(size=(3, 3)))
    if np.linalg.det(q) < 0:
        q[:, 0] = -q[:, 0]
    p = rng.normal(size=(10, 3))
    ref = p @ q.T
    h = (p - p.mean(0)).T @ (ref - ref.mean(0))
    r = kabsch(h[None])[0]
    assert np.allclose(r, q, atol=1e-10)


def test_superpose_maps_moved_copy_back(spark):
    rng = np.random.default_rng(5)
    ref = rng.uniform(1, 4, size=(8, 3))
    theta = np.pi / 2
    rot = np.array([[np.cos(theta), -np.sin(theta), 0], [np.sin(theta), np.cos(theta), 0], [0, 0, 1]])
    moved = ref @ rot.T + np.array([0.3, -0.2, 0.5])
    rows = [("T", "H", f, i + 1, *map(float, place[i])) for f, place in enumerate((ref, moved)) for i in range(8)]
    frames = spark.createDataFrame([("T", "H", f, 1.0 * f, CUBE) for f in (0, 1)], FRAMES)
    atoms = spark.createDataFrame([("T", "H", i + 1, 0, 1.0 + i) for i in range(8)], ATOMS)
    members = spark.createDataFrame([("T", "H", i + 1, 1) for i in range(8)], MEMBERS)
    snaps = snapshots(spark.createDataFrame(rows, COORDS), frames, atoms, members, 1, whole="no")
    out = atom_rows(fitted(snaps, snaps.where("frame = 0"), 0)).filter("frame = 1").orderBy("atom_id").collect()
    assert np.allclose([[r.x, r.y, r.z] for r in out], ref, atol=1e-9)
