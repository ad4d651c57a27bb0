"""A small made-up campaign with split molecules, repeated rows, a cut frame and a skew box, written as tables."""

from __future__ import annotations

import itertools

import numpy as np

from ligandscape import config
from ligandscape.sources.tables import SCHEMAS

CUBE = np.eye(3) * 3.0
# A reduced triclinic box (rhombic dodecahedron, xy-square form), edge 3 nm.
DODECA = np.array([[3.0, 0, 0], [0, 3.0, 0], [1.5, 1.5, 2.1213203435596424]])
BOXES = {"HitA": CUBE, "HitB": DODECA, "ApoA": CUBE}
FRAMES, CUT_FRAME = 9, 7
PROTEIN, LIGAND = range(1, 25), range(25, 33)
GROUPS = {
    config.GROUP_PROTEIN: PROTEIN, config.GROUP_CALPHA: range(2, 25, 4), config.GROUP_BACKBONE: [a for a in PROTEIN if a % 4 != 0],
    config.GROUP_LIGAND: LIGAND, config.GROUP_COMPLEX: range(1, 33),
}
ROLES = ["acceptor", "donor", "hydrophobic", "cation", "anion"]


def nearest(away, box):
    """Shortest periodic image, by trying many."""
    images = [away + np.array(n) @ box for n in itertools.product(range(-3, 4), repeat=3)]
    return min(images, key=lambda v: v @ v)


def build(spark, root: str) -> tuple[dict, dict]:
    """Write the tables under ``root``; returns atoms and positions as dicts. ``positions[hit][frame]`` maps atoms to places."""
    rng = np.random.default_rng(13)
    atoms, positions, rows = {}, {}, {name: [] for name in SCHEMAS}
    for hit, box in BOXES.items():
        for n in range(1, 34):
            ligand, hydrogen = n in LIGAND, n % 4 == 0
            residue = 0 if ligand else (n - 1) // 4
            roles = [] if hydrogen else [r for r in ROLES if rng.random() < 0.6]
            row = ("T", hit, n, f"A{n}", "H" if hydrogen else "C", "MOL" if ligand else "NA" if n == 33 else "GLY", "A" if n in PROTEIN else None,
                   residue + 1, 6 if ligand else 7 if n == 33 else residue, int(n > 24) + int(n > 32), float(rng.uniform(1, 16)),
                   None if n == 33 else float(rng.uniform(0.1, 0.2)), roles, [])
            atoms[hit, n] = dict(zip(SCHEMAS["atoms"].names, row, strict=True))
            rows["atoms"].append(row)
            if hydrogen and n < 33:
                rows["bonds"] += [("T", hit, n - 1, n), ("T", hit, n, n - 1)][: 1 + n % 8 // 4]
        shape = np.cumsum(rng.normal(0, 0.12, (33, 3)), axis=0)
        shape[24:32] += shape[10] + 0.25 - shape[24]
        positions[hit] = {}
        for f in range(FRAMES):
            turn, _ = np.linalg.qr(np.eye(3) + rng.normal(0, 0.2, (3, 3)))
            place = (shape + rng.normal(0, 0.03, shape.shape)) @ (turn * np.sign(np.linalg.det(turn))) + rng.uniform(0, 6, 3)
            place = (np.linalg.solve(box.T, place.T).T % 1) @ box
            held = range(1, 20 if f == CUT_FRAME else 34)
            positions[hit][f] = {n: place[n - 1] for n in held}
            coords = [("T", hit, f, n, *map(float, place[n - 1])) for n in held]
            rows["coords"] += coords * (2 if f == 3 else 1)
            rows["frames"] += [("T", hit, f, 10.0 * f, box.ravel().tolist())] * (2 if f == 3 else 1)
        text = "".join(f"[ g{g} ]\n{' '.join(map(str, GROUPS.get(g, [33])))}\n" for g in range(21))
        rows["text_files"].append(("T", hit, f"/data/MD Campaign/T/{hit}/index.ndx", text))
    for name, table in rows.items():
        spark.createDataFrame(table, SCHEMAS[name]).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return atoms, positions
