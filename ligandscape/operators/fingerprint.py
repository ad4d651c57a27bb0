"""Ligand-protein interaction fingerprints from coordinates.

Each (frame, ligand residue, protein residue, interaction type) that holds is
one row, in the same shape as an outside fingerprint table, so the occupancy
operators run on either. Types are named from the ligand's side:

- ``VdWContact``: distance at most the sum of the two van der Waals radii;
- ``Hydrophobic``: two hydrophobic atoms within 0.45 nm;
- ``HBDonor`` / ``HBAcceptor``: the ligand donates / accepts a hydrogen bond,
  donor-acceptor within 0.35 nm and the donor-hydrogen-acceptor angle at least 130 degrees;
- ``Cationic`` / ``Anionic``: a ligand cation / anion within 0.45 nm of an opposite charge;
- ``CationPi``: a ligand cation within 0.45 nm of a protein ring centroid and
  within 30 degrees of the ring normal (the protein-cation case is also named ``CationPi``);
- ``PiStacking``: ring centroids within 0.55 nm with planes within 35 degrees,
  or within 0.65 nm with planes at 50-90 degrees.

All types of a frame come from one search for near atoms and one for near
rings in its snapshot. Molecules must be whole there, so that a ring split by the
box edge keeps its shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.operators.contacts import (
    LIGAND,
    PROTEIN,
    ROLES,
    bonded_hydrogens,
    close_pairs,
    degrees_between,
    donor_hydrogens,
    donor_lists,
    has_flag,
    joined_results,
    result_rows,
)
from ligandscape.operators.snapshots import FRAME, SYS, XYZ, per_row
from ligandscape.session import ship_package, stored

HBOND_DISTANCE = 0.35
HBOND_MIN_ANGLE = 130.0
IONIC_DISTANCE = 0.45
HYDROPHOBIC_DISTANCE = 0.45
CATION_PI_DISTANCE = 0.45
CATION_PI_ANGLE = 30.0
STACK_PARALLEL = (0.55, 35.0)
STACK_T_SHAPED = (0.65, 50.0, 90.0)
TYPES = ("VdWContact", "Hydrophobic", "Cationic", "Anionic", "HBDonor", "HBAcceptor", "PiStacking", "CationPi")


def topology_lists(atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """What a search needs to know of each system, as arrays: radii by atom, hydrogens by donor, and the atoms of every aromatic ring.

    Ring numbers start anew in every residue, so a ring is told by both.
    """
    atoms = atoms.dropDuplicates([*SYS, "atom_id"])
    radii = atoms.groupBy(*SYS).agg(F.sort_array(F.collect_list(F.struct("atom_id", F.coalesce("vdw_radius", F.lit(float("-inf"))).alias("r")))).alias("_r"))
    rings = atoms.select(*SYS, "res_index", "atom_id", F.explode("ring_ids").alias("ring")).groupBy(*SYS).agg(
        F.sort_array(F.collect_list(F.struct("res_index", "ring", "atom_id"))).alias("_g"))
    nothing = F.array().cast("array<int>")
    return radii.join(rings, SYS, "left").join(donor_lists(donor_hydrogens(atoms, bonds)), SYS, "left").select(
        *SYS, F.col("_r.atom_id").alias("known"), F.col("_r.r").alias("radii"),
        F.coalesce("_g.res_index", nothing).alias("ring_residues"), F.coalesce("_g.ring", nothing).alias("rings"),
        F.coalesce("_g.atom_id", nothing).alias("ring_atoms"), F.coalesce("donors", nothing).alias("donors"), F.coalesce("hydrogens", nothing).alias("hydrogens"))


def ring_geometry(atom: np.ndarray, place: np.ndarray, residue: np.ndarray, ring: np.ndarray, ring_atoms: np.ndarray) -> tuple:
    """First atom, centroid and normal of every ring with atoms in the frame.

    ``atom`` (sorted) and ``place`` are the frame's atoms, the rest lists the members of the rings, ring by ring. The normal is the
    longest cross product of the first atom's vector from the centroid with that of another atom, since
    opposite atoms lie on one line. A ring whose atoms all lie on one line has no normal.
    """
    at = np.searchsorted(atom, ring_atoms)
    there = at < len(atom)
    there[there] = atom[at[there]] == ring_atoms[there]
    at, residue, ring = at[there], residue[there], ring[there]
    starts = np.flatnonzero(np.concatenate([[True], (residue[1:] != residue[:-1]) | (ring[1:] != ring[:-1])])) if len(at) else at
    centers, normals = np.zeros((len(starts), 3)), np.full((len(starts), 3), np.nan)
    for k, members in enumerate(np.split(at, starts[1:]) if len(at) else ()):
        centers[k] = place[members].mean(0)
        away = place[members] - centers[k]
        cross = np.cross(away[0], away)
        length = np.sqrt((cross**2).sum(1))
        if length.max() > 0:
            normals[k] = cross[length.argmax()] / length.max()
    return at[starts], centers, normals


def _plane_angle(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Angle between two lines, 0 to 90 degrees; NaN where a ring has no normal."""
    angle = degrees_between(u, v)
    return np.minimum(angle, 180 - angle)


def _atom_contacts(atom, flags, box, place, radii, donors, hydrogens) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Type, ligand atoms and protein atoms (as places in the frame) of all contacts between single atoms."""
    lig, prot = (np.flatnonzero(has_flag(flags, g)) for g in (LIGAND, PROTEIN))
    if not len(lig) or not len(prot):
        return
    widest = max(HYDROPHOBIC_DISTANCE, IONIC_DISTANCE, HBOND_DISTANCE, radii[lig].max() + radii[prot].max())
    i, j, away = close_pairs(place[lig], place[prot], box, widest)
    i, j, distance = lig[i], prot[j], np.sqrt((away**2).sum(1))
    role = lambda name, at: has_flag(flags[at], ROLES[name])
    for name, held in {
        "VdWContact": distance <= radii[i] + radii[j],
        "Hydrophobic": role("hydrophobic", i) & role("hydrophobic", j) & (distance <= HYDROPHOBIC_DISTANCE),
        "Cationic": role("cation", i) & role("anion", j) & (distance <= IONIC_DISTANCE),
        "Anionic": role("anion", i) & role("cation", j) & (distance <= IONIC_DISTANCE),
    }.items():
        yield name, i[held], j[held]
    near = distance <= HBOND_DISTANCE
    for name, donor, acceptor, vector in (("HBDonor", i, j, away), ("HBAcceptor", j, i, -away)):
        held = near & role("acceptor", acceptor)
        pair, _, to_hydrogen = bonded_hydrogens(atom, place, box, donor[held], acceptor[held], vector[held], donors, hydrogens)
        straight = degrees_between(-to_hydrogen, vector[held][pair] - to_hydrogen) >= HBOND_MIN_ANGLE
        yield name, i[held][pair[straight]], j[held][pair[straight]]


def _ring_contacts(flags, box, place, first, centers, normals) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The same for contacts of aromatic rings; a ring is named by its first atom."""
    lig, prot = (np.flatnonzero(has_flag(flags[first], g)) for g in (LIGAND, PROTEIN))
    i, j, away = close_pairs(centers[lig], centers[prot], box, max(STACK_PARALLEL[0], STACK_T_SHAPED[0]))
    distance, plane = np.sqrt((away**2).sum(1)), _plane_angle(normals[lig[i]], normals[prot[j]])
    stacked = (distance <= STACK_PARALLEL[0]) & (plane <= STACK_PARALLEL[1])
    stacked |= (distance <= STACK_T_SHAPED[0]) & (plane >= STACK_T_SHAPED[1]) & (plane <= STACK_T_SHAPED[2])
    yield "PiStacking", first[lig[i[stacked]]], first[prot[j[stacked]]]
    for side, rings in ((LIGAND, prot), (PROTEIN, lig)):
        cations = np.flatnonzero(has_flag(flags, side) & has_flag(flags, ROLES["cation"]))
        i, j, away = close_pairs(place[cations], centers[rings], box, CATION_PI_DISTANCE)
        above = _plane_angle(away, normals[rings[j]]) <= CATION_PI_ANGLE
        cation, ring = cations[i[above]], first[rings[j[above]]]
        yield "CationPi", *((cation, ring) if side == LIGAND else (ring, cation))


def interaction_fingerprint(snaps: DataFrame, atoms: DataFrame, bonds: DataFrame) -> DataFrame:
    """All interaction types per frame: ``target, hit, frame, ligand, residue, interaction`` (distinct).

    ``snaps`` hold whole molecules, with the ligand as group 0, the protein as group 1 and roles among the flags.
    """
    ship_package(snaps.sparkSession)

    def search(batch: pa.RecordBatch, rows: Iterator) -> Iterator[pa.RecordBatch]:
        found = []
        for k, (atom, flags, box, known, radii, residue, ring, ring_atoms, donors, hydrogens, *place) in enumerate(rows):
            place = np.stack(place, axis=1)
            rings = ring_geometry(atom, place, residue, ring, ring_atoms)
            contacts = [
                *_atom_contacts(atom, flags, box, place, radii[np.searchsorted(known, atom)], donors, hydrogens),
                *_ring_contacts(flags, box, place, *rings),
            ]
            for name, i, j in contacts:
                found.append((np.full(len(i), k), atom[i], atom[j], np.full(len(i), TYPES.index(name), np.int32)))
        row, a, b, kind = joined_results(found, (int, np.int32, np.int32, np.int32))
        yield result_rows(batch, row, atom_a=a, atom_b=b, kind=kind)

    names = ("atom_id", "flags", "box", "known", "radii", "ring_residues", "rings", "ring_atoms", "donors", "hydrogens", *XYZ)
    contacts = snaps.join(stored(topology_lists(atoms, bonds)), SYS).mapInArrow(
        per_row(search, names), "target string, hit string, frame int, atom_a int, atom_b int, kind int")
    label = F.concat("resname", F.col("resid").cast("string"))
    labels = atoms.dropDuplicates([*SYS, "atom_id"]).select(*SYS, "atom_id", label.alias("ligand"), F.concat_ws(".", label, "chain").alias("residue"))
    return (
        contacts.join(labels.select(*SYS, F.col("atom_id").alias("atom_a"), "ligand"), [*SYS, "atom_a"])
        .join(labels.select(*SYS, F.col("atom_id").alias("atom_b"), "residue"), [*SYS, "atom_b"])
        .select(*FRAME, "ligand", "residue", F.array(*map(F.lit, TYPES))[F.col("kind")].alias("interaction")).distinct()
    )
