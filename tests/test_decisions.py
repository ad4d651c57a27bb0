"""Poses, structures, entropy and the tables that bring analyses together, against plain loops and their parts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

import campaign
from campaign import BOXES, GROUPS, LIGAND, PROTEIN
from ligandscape.operators import energy
from ligandscape.plans import decisions, sinks, structure
from ligandscape.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("decisions"))
    return root, *campaign.build(spark, root)


def founded(places, cutoff):
    """Poses by a plain loop in frame order."""
    away = lambda f, g: math.sqrt(((places[f] - places[g]) ** 2).sum())
    founders = []
    for f in sorted(places):
        if all(away(f, g) > cutoff for g in founders):
            founders.append(f)
    return Counter(min(founders, key=lambda g: (away(f, g), g)) for f in places)


def test_poses_of_a_trajectory_cover_its_whole_frames(spark, built):
    rows = structure.ligand_poses(spark, built[0], cutoff=0.02).collect()
    used = Counter()
    for r in rows:
        used[r.hit] += r.frames
    assert used == {hit: campaign.FRAMES - 1 for hit in BOXES} and len(rows) > 6


def test_structures_are_whole_box_vectors_away_from_their_frame(spark, built, tmp_path):
    root, atoms, positions = built
    marked = {r.hit: r.frame for r in structure.landscape_minimum_frames(spark, root).where("closest").collect()}
    table = structure.minimum_energy_structures(spark, root)
    rows = table.collect()
    assert Counter(r.hit for r in rows) == {hit: len(PROTEIN) + len(LIGAND) for hit in BOXES}
    for r in rows:
        shift = np.linalg.solve(BOXES[r.hit].T, np.array([r.x, r.y, r.z]) - positions[r.hit][r.frame][r.atom_id])
        assert r.frame == marked[r.hit] and np.allclose(shift, np.rint(shift), atol=1e-9) and r.chain == atoms[r.hit, r.atom_id]["chain"]
    center = lambda hit, group: np.average([(r.x, r.y, r.z) for r in rows if r.hit == hit and r.atom_id in group], axis=0,
                                           weights=[atoms[hit, r.atom_id]["mass"] for r in rows if r.hit == hit and r.atom_id in group])
    for hit, box in BOXES.items():
        away = center(hit, LIGAND) - center(hit, PROTEIN)
        assert np.linalg.norm(away) == pytest.approx(np.linalg.norm(campaign.nearest(away, box)))
    sinks.write_structures(table, str(tmp_path / "pdb"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "pdb" / "target=T" / "hit=HitA")).collect()]
    by_id = {r.atom_id: r for r in rows if r.hit == "HitA"}
    assert [int(x[6:11]) for x in lines] == sorted(by_id) and len({len(x) for x in lines}) == 1
    assert all(abs(float(x[30:38]) - 10 * by_id[int(x[6:11])].x) < 6e-4 and x[17:20] == by_id[int(x[6:11])].resname for x in lines)


def test_groups_are_written_side_by_side(spark, built, tmp_path):
    table = structure.rmsf_by_group_report(spark, built[0], (3, 4), targets=("T",)).cache()
    sinks.write_group_fluctuations(table, str(tmp_path), (3, 4))
    sinks.write_group_fluctuations(table, str(tmp_path), (3,))
    for group in (3, 4):
        back = spark.read.option("header", True).csv(str(tmp_path / f"rmsf_group{group}"))
        assert back.count() == 2 * len(GROUPS[group]) and set(back.columns) == {"atom_id", "rmsf", "target", "hit"}


def test_stiffening_compares_with_ligand_free_simulations(spark, built):
    root = built[0]
    moves = {(r.hit, r.resid): r.rmsf for prefix in ("Hit", "Apo") for r in structure.rmsf_report(spark, root, targets=("T",), prefix=prefix).collect()}
    rows = structure.ligand_stiffening_report(spark, root, targets=("T",)).collect()
    assert len(rows) == 12
    for r in rows:
        assert (r.free_systems, r.rmsf_bound) == (1, pytest.approx(moves[r.hit, r.resid]))
        assert r.change == pytest.approx(moves[r.hit, r.resid] - moves["ApoA", r.resid])


def test_agreement_of_a_fingerprint_with_itself_is_one(spark, built, tmp_path):
    root = built[0]
    cells = structure.interaction_fingerprint(spark, root)
    for name in ("atoms", "bonds", "frames", "coords", "text_files"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    outside = cells.where("interaction <> 'Anionic'").selectExpr("target", "hit", "frame", "'other' AS ligand", "residue", "interaction")
    outside.union(outside).write.parquet(f"{tmp_path}/contacts.parquet")
    rows = structure.interaction_fingerprint_agreement(spark, str(tmp_path)).collect()
    assert len(rows) == 3 * 8
    for r in rows:
        expected = None if not r.outside + r.computed else 0 if r.interaction == "Anionic" else 1
        assert r.agreement == expected and r.common == (0 if r.interaction == "Anionic" else r.outside)


def test_entropy_stays_finite_and_ignores_a_constant(spark):
    rng = np.random.default_rng(2)
    def table(values):
        rows = [("T", hit, f, s, None, t, float(v) if (s, t) == ("complex", "EEL") else 1.0) for hit, x in values.items() for f, v in enumerate(x)
                for s in ("complex", "receptor", "ligand") for t in ("VDWAALS", "EEL", "EGB", "ESURF")]
        return {r.hit: r for r in energy.binding_entropy(spark.createDataFrame(rows + rows[:5], SCHEMAS["energies"])).collect()}
    values = {"small": rng.normal(0, 0.5, 30), "huge": rng.normal(0, 10_000, 30), "one": [3.0]}
    got, moved = table(values), table({k: np.add(v, 500) for k, v in values.items()})
    heat = 300 * 0.001987204
    small = values["small"] - values["small"].mean()
    assert got["small"].entropy_term == pytest.approx(heat * math.log(np.exp(small / heat).mean()))
    assert got["one"].entropy_term == pytest.approx(0, abs=1e-9) and math.isfinite(got["huge"].free_energy) and got["huge"].entropy_term > 0
    assert all(moved[k].entropy_term == pytest.approx(got[k].entropy_term, abs=1e-6) for k in values)
