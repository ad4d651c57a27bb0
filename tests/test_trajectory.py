"""Trajectory jobs over a small campaign against plain NumPy loops."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

import campaign
from campaign import BOXES, CUT_FRAME, FRAMES, GROUPS, LIGAND, PROTEIN, nearest
from ligandscape.operators import snapshots
from ligandscape.plans import structure

WHOLE = [f for f in range(FRAMES) if f != CUT_FRAME]
CHOICE = {"targets": ("T",), "prefix": "Hit"}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    # Small blocks, so that sums are put together from several.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(snapshots, "BLOCK", 3)
        root = str(tmp_path_factory.mktemp("campaign"))
        yield root, *campaign.build(spark, root)


def chain(places, box, members):
    """Places of the members, each in the image nearest the one before."""
    out = [places[members[0]]]
    for n in members[1:]:
        out.append(out[-1] + nearest(places[n] - out[-1], box))
    return np.array(out)


def fit(place, target, mass):
    """Rotation and shift by Horn's quaternion, and the fitted places."""
    w = mass / mass.sum()
    p, q = place - w @ place, target - w @ target
    s = (p * w[:, None]).T @ q
    a = np.array([s[1, 2] - s[2, 1], s[2, 0] - s[0, 2], s[0, 1] - s[1, 0]])
    k = np.block([[np.array([[np.trace(s)]]), a[None]], [a[:, None], s + s.T - np.trace(s) * np.eye(3)]])
    w0, x, y, z = np.linalg.eigh(k)[1][:, -1]
    r = np.array([[1 - 2 * (y * y + z * z), 2 * (x * y - w0 * z), 2 * (x * z + w0 * y)],
                  [2 * (x * y + w0 * z), 1 - 2 * (x * x + z * z), 2 * (y * z - w0 * x)],
                  [2 * (x * z - w0 * y), 2 * (y * z + w0 * x), 1 - 2 * (x * x + y * y)]])
    return r, w @ place, w @ target


def masses(atoms, hit, members):
    return np.array([atoms[hit, n]["mass"] for n in members])


def motion(built, hit, members, frames=WHOLE):
    """Members of every frame, made whole and fitted onto the first frame."""
    _, atoms, positions = built
    place = [chain(positions[hit][f], BOXES[hit], list(members)) for f in frames]
    mass, out = masses(atoms, hit, members), []
    for p in place:
        r, center, aim = fit(p, place[0], mass)
        out.append((p - center) @ r.T + aim)
    return np.array(out)


def test_fluctuations_of_every_group_equal_numpy(spark, built):
    root = built[0]
    got = defaultdict(dict)
    for r in structure.rmsf_by_group_report(spark, root, **CHOICE).collect():
        got[r.hit, r.group_id][r.atom_id] = r.rmsf
    assert set(got) == {(h, g) for h in ("HitA", "HitB") for g in (1, 3, 4)}
    for (hit, group), values in got.items():
        members = list(GROUPS[group])
        frames = range(FRAMES) if max(members) < 20 else WHOLE
        moved = motion(built, hit, members, frames)
        assert np.allclose([values[n] for n in members], np.sqrt(moved.var(0).sum(1)), atol=1e-9)
    one = structure.rmsf_report(spark, root, **CHOICE).collect()
    assert {(r.hit, r.atom_id): r.rmsf for r in one} == pytest.approx({(h, n): v for (h, g), x in got.items() if g == 3 for n, v in x.items()})
    for r in structure.residue_rmsf(spark, root, **CHOICE).collect():
        members = [n for n in PROTEIN if (n - 1) // 4 == r.res_index]
        mass = masses(built[1], r.hit, members)
        assert r.rmsf == pytest.approx(math.sqrt(mass @ np.square([got[r.hit, 1][n] for n in members]) / mass.sum()))


def test_deviations_after_the_fit_equal_numpy(spark, built):
    root, atoms, positions = built
    backbone = {(r.hit, r.frame): r.rmsd for r in structure.backbone_rmsd(spark, root).collect()}
    ligand = {(r.hit, r.frame): r.rmsd for r in structure.ligand_rmsd(spark, root).collect()}
    whole = {(r.hit, r.frame, r.atom_id): np.array([r.x, r.y, r.z]) for r in structure.unwrap_molecules(spark, root).collect()}
    assert set(backbone) == {(h, f) for h in BOXES for f in WHOLE} == set(ligand)
    for (hit, f), value in backbone.items():
        place = {k: [np.array([whole[hit, g, n] for n in GROUPS[k]]) for g in (0, f)] for k in (4, 13)}
        r, center, aim = fit(place[4][1], place[4][0], masses(atoms, hit, GROUPS[4]))
        for k, found in ((4, value), (13, ligand[hit, f])):
            mass, away = masses(atoms, hit, GROUPS[k]), (place[k][1] - center) @ r.T + aim - place[k][0]
            assert found == pytest.approx(math.sqrt(mass @ (away**2).sum(1) / mass.sum()), abs=1e-7)
    fitted = {(r.hit, r.frame, r.atom_id): (r.x, r.y, r.z) for r in structure.superpose_frames(spark, root).collect()}
    assert len(fitted) == 3 * len(WHOLE) * 32
    assert all(np.allclose(fitted[h, 0, n], whole[h, 0, n]) for h in BOXES for n in range(1, 33))
    for (hit, f, n), place in whole.items():
        shift = np.linalg.solve(BOXES[hit].T, place - positions[hit][f][n])
        assert np.allclose(shift, np.rint(shift), atol=1e-9)


def test_components_equal_a_dense_solver(spark, built):
    root = built[0]
    modes, cells = defaultdict(dict), defaultdict(dict)
    for r in structure.principal_components(spark, root).collect():
        modes[r.hit][r.pc] = r
    for r in structure.backbone_covariance(spark, root).collect():
        cells[r.hit][r.i, r.j] = r.c
    places = {(r.hit, r.frame): (r.pc1, r.pc2) for r in structure.pc_projection(spark, root).collect()}
    for hit in BOXES:
        x = motion(built, hit, GROUPS[4]).reshape(len(WHOLE), -1)
        matrix = np.cov(x.T, bias=True)
        assert all(abs(matrix[i, j] - c) < 1e-10 for (i, j), c in cells[hit].items()) and len(cells[hit]) == 54 * 55 // 2
        values, vectors = np.linalg.eigh(matrix)
        assert np.allclose([modes[hit][k + 1].eigenvalue for k in range(54)], values[::-1], atol=1e-12)
        for k in (1, 2):
            vector = np.array(modes[hit][k].vector)
            assert abs(vector @ vectors[:, -k]) > 1 - 1e-9 and vector[np.abs(vector).argmax()] > 0 and modes[hit][3].vector is None
            assert np.allclose([places[hit, f][k - 1] for f in WHOLE], (x - x.mean(0)) @ vector, atol=1e-8)


def test_average_structure_is_the_mean_of_frames_fitted_onto_it(spark, built):
    root, atoms, positions = built
    found = defaultdict(dict)
    for r in structure.iterative_average_fit(spark, root).collect():
        found[r.hit][r.atom_id] = (r.x, r.y, r.z)
    for hit in BOXES:
        target, mass, fitted = np.array([found[hit][n] for n in GROUPS[4]]), masses(atoms, hit, GROUPS[4]), []
        for f in WHOLE:
            place = chain(positions[hit][f], BOXES[hit], list(GROUPS[4]))
            r, center, aim = fit(place, target, mass)
            fitted.append((place - center) @ r.T + aim)
        assert np.abs(np.mean(fitted, 0) - target).max() < 1e-5


def bonds_of(atoms, hit, places, angle_ok):
    """Hydrogen bonds of one frame by trying every triple. ``angle_ok(to_hydrogen, to_acceptor)`` decides."""
    found = {}
    for d in places:
        if atoms[hit, d]["element"] == "H" or "donor" not in atoms[hit, d]["roles"] or d + 1 not in places or (d + 1) % 4 or d > 32:
            continue
        for a in places:
            if "acceptor" in atoms[hit, a]["roles"] and a < 33 and (a in LIGAND) != (d in LIGAND):
                away, arm = nearest(places[a] - places[d], BOXES[hit]), nearest(places[d + 1] - places[d], BOXES[hit])
                if np.linalg.norm(away) <= 0.35 and angle_ok(arm, away):
                    found[d, d + 1, a] = np.linalg.norm(away)
    return found


def degrees(u, v):
    return math.degrees(math.acos(max(-1, min(1, u @ v / np.linalg.norm(u) / np.linalg.norm(v)))))


def test_interaction_types_equal_every_pair(spark, built):
    root, atoms, positions = built
    got = {(r.hit, r.frame, r.residue, r.interaction) for r in structure.interaction_fingerprint(spark, root).collect()}
    expected = set()
    for hit in BOXES:
        for f, places in positions[hit].items():
            def add(a, b, name):
                n = b if b in PROTEIN else a
                expected.add((hit, f, f"GLY{atoms[hit, n]['resid']}.A", name))
            for a in set(LIGAND) & set(places):
                for b in set(PROTEIN) & set(places):
                    x, y = atoms[hit, a], atoms[hit, b]
                    d = np.linalg.norm(nearest(places[b] - places[a], BOXES[hit]))
                    if d <= x["vdw_radius"] + y["vdw_radius"]:
                        add(a, b, "VdWContact")
                    for name, p, q in (("Hydrophobic", "hydrophobic", "hydrophobic"), ("Cationic", "cation", "anion"), ("Anionic", "anion", "cation")):
                        if d <= 0.45 and p in x["roles"] and q in y["roles"]:
                            add(a, b, name)
            for donor, _, acceptor in bonds_of(atoms, hit, places, lambda arm, away: degrees(-arm, away - arm) >= 130):
                add(donor, acceptor, "HBDonor" if donor in LIGAND else "HBAcceptor")
    assert got == expected and len({k[3] for k in got}) == 6


def test_pocket_distance_equals_numpy(spark, built):
    root, atoms, positions = built
    whole = {(r.hit, r.frame, r.atom_id): np.array([r.x, r.y, r.z]) for r in structure.unwrap_molecules(spark, root).collect()}
    got = {(r.hit, r.frame): r.distance for r in structure.ligand_pocket_distance(spark, root).collect()}
    for hit, box in BOXES.items():
        near = lambda n: min(np.linalg.norm(nearest(positions[hit][0][n] - positions[hit][0][m], box)) for m in LIGAND)
        groups = [n for n in PROTEIN if near(n) <= 0.5], list(LIGAND)
        for f in WHOLE:
            a, b = (masses(atoms, hit, g) @ np.array([whole[hit, f, n] for n in g]) / masses(atoms, hit, g).sum() for g in groups)
            assert got[hit, f] == pytest.approx(np.linalg.norm(nearest(a - b, box)))
    assert not {f for _, f in got} & {CUT_FRAME}


def test_nearest_residue_distances_equal_numpy(spark, built):
    root, _, positions = built
    got = {(r.hit, r.frame, r.res_index): r.min_distance for r in structure.ligand_residue_min_distance(spark, root, cutoff=0.3).collect()}
    expected = defaultdict(lambda: 9.0)
    for hit in BOXES:
        for f in WHOLE:
            for n in PROTEIN:
                key = hit, f, (n - 1) // 4
                expected[key] = min(expected[key], *[np.linalg.norm(nearest(positions[hit][f][n] - positions[hit][f][m], BOXES[hit])) for m in LIGAND])
    assert got == pytest.approx({k: v for k, v in expected.items() if v <= 0.3}) and got


def test_many_frames_in_one_batch_are_worked_on_in_small_parts():
    frames = pa.record_batch({"x": pa.array([np.full(1_000, float(k)) for k in range(2_000)])})
    seen = []

    def sums(batch, rows):
        seen.append(len(batch))
        yield [float(x.sum()) for x, in rows]

    got = [value for part in snapshots.per_row(sums, ("x",))(iter([frames])) for value in part]
    assert got == [1_000.0 * k for k in range(2_000)]
    assert max(seen) * 8_000 <= snapshots.PART_BYTES
