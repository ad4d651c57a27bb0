"""Protein-ligand hydrogen bonds of a trajectory: the bonds of every frame, their counts, lifetimes and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.operators.contacts import ROLES, donor_hydrogens, donor_lists, hydrogen_bonds, with_roles
from ligandscape.operators.runs import consecutive_runs
from ligandscape.operators.snapshots import FRAME, SYS, group_flags, snapshots
from ligandscape.session import stored


def trajectory_hbonds(coords: DataFrame, frames: DataFrame, atoms: DataFrame, bonds: DataFrame, docs: DataFrame) -> DataFrame:
    """Hydrogen bonds between ligand and protein in every frame of ``coords``, see ``contacts.hydrogen_bonds``.

    Only atoms that can take part are read into the frames: acceptors, donors with a hydrogen, and these hydrogens.
    """
    links = donor_hydrogens(atoms, bonds)
    hydrogens = links.select(*SYS, F.col("hydrogen").alias("atom_id"), F.lit(True).alias("_hydrogen")).distinct()
    members = with_roles(group_flags(docs, (config.GROUP_LIGAND, config.GROUP_PROTEIN)), atoms).join(hydrogens, [*SYS, "atom_id"], "left")
    polar = F.col("flags").bitwiseAND((1 << ROLES["acceptor"]) | (1 << ROLES["donor"])) > 0
    members = stored(members.where(polar | F.col("_hydrogen")).drop("_hydrogen"))
    return hydrogen_bonds(snapshots(coords, frames, atoms, members, 2, whole="no"), stored(donor_lists(links)))


def hbond_counts(bonds_per_frame: DataFrame, frame_list: DataFrame) -> DataFrame:
    """Bonds per frame, 0 for frames without any: ``target, hit, frame, time_ns, hbonds``."""
    counts = bonds_per_frame.groupBy(*FRAME).agg(
        F.countDistinct("donor", "hydrogen", "acceptor").alias("hbonds")
    )
    return frame_list.join(counts, FRAME, "left").select(
        *FRAME,
        (F.col("time_ps") / 1000.0).alias("time_ns"),
        F.coalesce("hbonds", F.lit(0)).cast("long").alias("hbonds"),
    )


def hbond_lifetimes(bonds_per_frame: DataFrame) -> DataFrame:
    """Per system and run length (frames): how many uninterrupted bond runs have that length."""
    runs = consecutive_runs(bonds_per_frame, [*SYS, "donor", "hydrogen", "acceptor"])
    return runs.groupBy(*SYS, "length").agg(F.count("*").alias("runs")).select(
        *SYS, F.col("length").cast("int"), F.col("runs").cast("long")
    )


def hbond_pair_occupancy(bonds_per_frame: DataFrame, frame_list: DataFrame, atoms: DataFrame) -> DataFrame:
    """Per bond (D, H, A): frames holding it and the fraction of the system's frames, with residue labels."""
    per = bonds_per_frame.groupBy(*SYS, "donor", "hydrogen", "acceptor").agg(
        F.countDistinct("frame").alias("frames_with")
    )
    n = frame_list.groupBy(*SYS).agg(F.count("*").alias("_frames"))
    info = atoms.dropDuplicates([*SYS, "atom_id"]).select(
        *SYS, "atom_id", F.concat(F.col("resname"), F.col("resid").cast("string")).alias("res"), "atom_name"
    )
    d = info.withColumnsRenamed({"atom_id": "donor", "res": "donor_residue", "atom_name": "donor_atom"})
    a = info.withColumnsRenamed({"atom_id": "acceptor", "res": "acceptor_residue", "atom_name": "acceptor_atom"})
    out = per.join(n, SYS).join(d, [*SYS, "donor"], "left").join(a, [*SYS, "acceptor"], "left")
    return out.select(
        *SYS, "donor", "hydrogen", "acceptor", "donor_residue", "donor_atom", "acceptor_residue", "acceptor_atom",
        F.col("frames_with").cast("long"), (F.col("frames_with") / F.col("_frames")).alias("occupancy"),
    )


def xvg_agreement(file_rows: DataFrame, counts: DataFrame, tolerance_ps: float = 0.5) -> DataFrame:
    """Compare count-file rows with recomputed counts at the frame whose time matches within ``tolerance_ps``.

    ``file_rows`` hold ``target, hit, line_no, time_ns, hbonds``; ``counts``
    hold ``target, hit, frame, time_ps, hbonds`` recomputed from coordinates.

    The match is a range join done as an equi-join on 1 ps time buckets.
    """
    frames = counts.select(*SYS, "frame", "time_ps", F.col("hbonds").alias("recomputed"))
    frames = frames.withColumn("_bucket", F.floor("time_ps"))
    t = F.col("time_ns") * 1000.0
    rows = file_rows.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor(t - tolerance_ps), F.floor(t + tolerance_ps))),
    )
    cand = rows.join(frames, [*SYS, "_bucket"]).filter(F.abs(F.col("time_ps") - F.col("time_ns") * 1000.0) <= tolerance_ps)
    best = cand.groupBy(*SYS, "line_no").agg(
        F.min_by(F.struct("recomputed", "hbonds"), "frame").alias("m")
    )
    per_row = file_rows.join(best, [*SYS, "line_no"], "left")
    diff = F.abs(F.col("m.hbonds") - F.col("m.recomputed"))
    return per_row.groupBy(*SYS).agg(
        F.count("*").alias("rows"),
        F.count("m").alias("compared"),
        F.count_if(F.col("m").isNotNull() & (F.col("m.hbonds") == F.col("m.recomputed"))).alias("equal"),
        F.max(diff).cast("double").alias("max_diff"),
    ).select(*SYS, F.col("rows").cast("long"), F.col("compared").cast("long"), F.col("equal").cast("long"), "max_diff")

