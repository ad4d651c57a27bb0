"""The pocket a ligand starts in, and how far the ligand is from it in every frame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ligandscape.functions.images import nearest_images
from ligandscape.operators.snapshots import FRAME, SYS, XYZ, has_group, per_row
from ligandscape.session import ship_package

LIGAND, PROTEIN = 0, 1


def starting_pockets(reference: DataFrame, cutoff: float) -> DataFrame:
    """``target, hit, ligand, pocket``: ids of the ligand's atoms and of the protein atoms within ``cutoff`` of any of them.

    ``reference`` has one snapshot for each system, with the ligand as group 0 and the protein as group 1. Systems with an empty pocket have no row.
    """
    ship_package(reference.sparkSession)

    def find(batch: pa.RecordBatch, rows: Iterator) -> Iterator[pa.RecordBatch]:
        found = []
        for k, (atom, flags, box, *place) in enumerate(rows):
            place = np.stack(place, axis=1)
            ligand, protein = (np.flatnonzero(flags >> g & 1) for g in (LIGAND, PROTEIN))
            near = np.zeros(len(protein), bool)
            for i in ligand:
                away = nearest_images(place[protein] - place[i], box.reshape(1, 3, 3), np.zeros(len(protein), int))
                near |= (away**2).sum(1) <= cutoff**2
            if near.any():
                found.append((batch["target"][k].as_py(), batch["hit"][k].as_py(), atom[ligand], atom[protein[near]]))
        if found:
            target, hit, ligand, pocket = zip(*found, strict=True)
            yield pa.record_batch({"target": pa.array(target), "hit": pa.array(hit), "ligand": pa.array(ligand), "pocket": pa.array(pocket)})

    return reference.mapInArrow(
        per_row(find, ("atom_id", "flags", "box", *XYZ)), "target string, hit string, ligand array<int>, pocket array<int>")


def pocket_distances(snaps: DataFrame, pockets: DataFrame) -> DataFrame:
    """Shortest distance between the centres of mass of ligand and pocket: ``target, hit, frame, time_ps, distance``.

    Frames that lack an atom of either are left out.
    """
    ship_package(snaps.sparkSession)

    def measure(batch: pa.RecordBatch, rows: Iterator) -> Iterator[pa.RecordBatch]:
        kept, distance = [], []
        for k, (atom, mass, box, ligand, pocket, *place) in enumerate(rows):
            place = np.stack(place, axis=1)
            at = [np.flatnonzero(np.isin(atom, ids)) for ids in (ligand, pocket)]
            if len(at[0]) == len(ligand) and len(at[1]) == len(pocket):
                a, b = (mass[i] @ place[i] / mass[i].sum() for i in at)
                kept.append(k)
                distance.append(float(np.linalg.norm(nearest_images((a - b)[None], box.reshape(1, 3, 3), np.zeros(1, int)))))
        row = pa.array(kept, pa.int64())
        yield pa.record_batch({name: batch[name].take(row) for name in (*FRAME, "time_ps")} | {"distance": pa.array(distance, pa.float64())})

    return snaps.where(has_group(LIGAND)).join(pockets, SYS).mapInArrow(
        per_row(measure, ("atom_id", "mass", "box", "ligand", "pocket", *XYZ)),
        "target string, hit string, frame int, time_ps double, distance double")
