"""Trajectory jobs: contacts and hydrogen bonds from coordinates, fitting, fluctuations and landscapes.

Coordinates are cut to the atoms a job needs, shuffled once into blocks of
frames and packed into one row per frame (``operators.snapshots``). All later
steps work on these rows, so a long lead system stays spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.operators import contacts, fingerprint, hbonds, landscape, pca, poses
from ligandscape.operators import occupancy as occ
from ligandscape.operators.selection import (
    clean_coords,
    frame_table,
    group_members,
    reference_frames,
)
from ligandscape.operators.poses import beside
from ligandscape.operators.pockets import pocket_distances, starting_pockets
from ligandscape.operators.snapshots import (
    at_frames,
    atom_rows,
    fitted,
    fluctuations,
    frame_sums,
    group_flags,
    has_group,
    reference_snapshots,
    snapshots,
)
from ligandscape.plans.common import SYS, configured
from ligandscape.plans.files import hbond_xvg_report
from ligandscape.plans.occupancy import eligible_systems
from ligandscape.session import stored
from ligandscape.sources import catalog
from ligandscape.sources.tables import Campaign

FRAME = ["target", "hit", "frame"]
XYZ = ["x", "y", "z"]


def _rows(c: Campaign, members: DataFrame | None = None) -> DataFrame:
    coords = c.coords
    if members is not None:
        coords = coords.join(members, [*SYS, "atom_id"], "left_semi")
    return clean_coords(coords)


def _frame_times(c: Campaign) -> DataFrame:
    return frame_table(c.frames).select(*FRAME, "time_ps")


# ---------------------------------------------------------------- selection


def group_trajectory(spark: SparkSession, root: str, group: int = config.GROUP_COMPLEX) -> DataFrame:
    """Distinct trajectory rows of the atoms in one numbered index group."""
    c = Campaign(spark, root)
    return _rows(c, group_members(c.text_files, group)).select(*FRAME, "atom_id", *XYZ)


def trajectory_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Per (system, frame) seen in coords or frames: atoms present, atoms expected and a status.

    ``ok`` frames are complete and timed, ``incomplete`` frames miss atoms and
    ``no_time`` frames are absent from the frame table.
    """
    c = Campaign(spark, root)
    present = c.coords.groupBy(*FRAME).agg(F.countDistinct("atom_id").alias("atoms"))
    expected = c.atoms.groupBy(*SYS).agg(F.countDistinct("atom_id").alias("expected"))
    times = _frame_times(c).withColumn("_timed", F.lit(True))
    out = present.join(times, FRAME, "full").join(expected, SYS, "left")
    atoms = F.coalesce("atoms", F.lit(0)).cast("long")
    exp = F.coalesce("expected", F.lit(0)).cast("long")
    status = (
        F.when(F.col("_timed").isNull(), "no_time")
        .when(atoms < exp, "incomplete")
        .otherwise("ok")
    )
    return out.select(*FRAME, "time_ps", atoms.alias("atoms"), exp.alias("expected"), status.alias("status"))


# ---------------------------------------------------------------- distances


def _raw_snapshots(c: Campaign, group_a: int, group_b: int) -> DataFrame:
    """Snapshots of two index groups with positions as they were saved."""
    return snapshots(c.coords, c.frames, c.atoms, group_flags(c.text_files, (group_a, group_b)), 2, whole="no")


def neighbor_pairs(
    spark: SparkSession,
    root: str,
    group_a: int = config.GROUP_LIGAND,
    group_b: int = config.GROUP_PROTEIN,
    cutoff: float = config.CONTACT_CUTOFF,
) -> DataFrame:
    """Per frame, every (group_a atom, group_b atom) pair within ``cutoff`` under periodic boundaries."""
    c = Campaign(spark, root)
    return contacts.neighbor_pairs(_raw_snapshots(c, group_a, group_b), cutoff)


def ligand_residue_min_distance(
    spark: SparkSession,
    root: str,
    cutoff: float = config.RESIDUE_DISTANCE_CUTOFF,
) -> DataFrame:
    """Per frame and protein residue near the ligand: the shortest ligand-residue atom distance."""
    c = Campaign(spark, root)
    pairs = contacts.neighbor_pairs(_raw_snapshots(c, config.GROUP_LIGAND, config.GROUP_PROTEIN), cutoff)
    info = c.atoms.dropDuplicates([*SYS, "atom_id"]).select(
        *SYS, F.col("atom_id").alias("atom_b"), "res_index", "resname", "resid", "chain"
    )
    per = pairs.join(info, [*SYS, "atom_b"]).groupBy(*FRAME, "res_index").agg(
        F.min("distance").alias("min_distance"),
        F.min("resname").alias("resname"),
        F.min("resid").alias("resid"),
        F.min("chain").alias("chain"),
    )
    return per.select(*FRAME, "res_index", "resname", "resid", "chain", "min_distance")


# ---------------------------------------------------------------- hydrogen bonds


def _hbond_rows(c: Campaign, systems: DataFrame | None = None) -> DataFrame:
    """Hydrogen bonds of every frame, of the given systems alone if there are any."""
    coords = c.coords if systems is None else c.coords.join(systems, SYS, "left_semi")
    return hbonds.trajectory_hbonds(coords, c.frames, c.atoms, c.bonds, c.text_files)


def hydrogen_bonds(spark: SparkSession, root: str) -> DataFrame:
    """Every protein-ligand hydrogen bond in every frame as donor, hydrogen and acceptor atoms."""
    return _hbond_rows(Campaign(spark, root))


def hbond_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Per frame of each system without an H-bond result: number of protein-ligand H-bonds, time in ns."""
    return pending_hbonds(spark, root, targets, prefix, campaign_root)[0]


def pending_hbonds(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> tuple[DataFrame, DataFrame]:
    """Counts per frame and bond lifetimes of the systems without an H-bond result, from one search."""
    c = Campaign(spark, root)
    done = catalog.result_markers(c.system_files, "hbonds", campaign_root)
    frames = configured(_frame_times(c), targets, prefix).join(done, SYS, "left_anti")
    found = stored(_hbond_rows(c, frames.select(*SYS).distinct()))
    return hbonds.hbond_counts(found, frames), hbonds.hbond_lifetimes(found)


def hbond_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """Per system: how many uninterrupted H-bond runs last each number of frames."""
    return hbonds.hbond_lifetimes(_hbond_rows(Campaign(spark, root)))


def hbond_pair_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Per H-bond (donor, hydrogen, acceptor): fraction of frames in which it exists, with residues."""
    c = Campaign(spark, root)
    return hbonds.hbond_pair_occupancy(_hbond_rows(c), _frame_times(c), c.atoms)


def hbond_xvg_agreement(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Compare existing H-bond count files with counts recomputed from the trajectory."""
    c = Campaign(spark, root)
    file_rows = hbond_xvg_report(spark, root, targets, prefix)
    systems = file_rows.select(*SYS).distinct()
    frames = _frame_times(c).join(systems, SYS, "left_semi")
    counts = hbonds.hbond_counts(_hbond_rows(c, systems), frames).join(frames, FRAME).select(
        *FRAME, "time_ps", "hbonds"
    )
    return hbonds.xvg_agreement(file_rows, counts)


# ---------------------------------------------------------------- unwrapping and fitting


def _snapshots(
    c: Campaign, groups: Sequence[int], systems: DataFrame | None = None, whole: str = "molecules", compact: bool = True
) -> DataFrame:
    """Snapshots of the atoms in numbered index groups, stored for the steps that read them: the only pass over the coordinates."""
    members = group_flags(c.text_files, groups)
    if systems is not None:
        members = members.join(systems, SYS, "left_semi")
    return stored(snapshots(c.coords, c.frames, c.atoms, members, len(groups), whole, compact))


def _at_start(c: Campaign, snaps: DataFrame) -> DataFrame:
    """Each system's snapshot nearest t = 0, the reference of the fits."""
    return stored(at_frames(snaps, reference_frames(frame_table(c.frames), 0.0)))


def unwrap_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Every molecule made whole in each frame and placed in the image nearest the box centre."""
    c = Campaign(spark, root)
    return atom_rows(snapshots(c.coords, c.frames, c.atoms))


def superpose_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every frame of the complex fitted by its backbone onto the frame nearest t = 0."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_BACKBONE, config.GROUP_COMPLEX))
    return atom_rows(fitted(snaps, _at_start(c, snaps), 0, keep=1))


def backbone_rmsd(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: backbone RMSD from the reference frame after fitting."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_BACKBONE,))
    return fitted(snaps, _at_start(c, snaps), 0, measure=0).select(*FRAME, "time_ps", "rmsd")


def ligand_rmsd(spark: SparkSession, root: str) -> DataFrame:
    """Per frame: ligand RMSD from its reference pose once the backbone is superposed."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_BACKBONE, config.GROUP_LIGAND))
    return fitted(snaps, _at_start(c, snaps), 0, measure=1).where("rmsd IS NOT NULL").select(*FRAME, "time_ps", "rmsd")


def _group_fluctuations(
    c: Campaign, groups: Sequence[int], targets: Sequence[str], prefix: str
) -> DataFrame:
    """``group_id, atom_id, msf``: each group made whole and fitted by itself onto its first whole frame, over its whole frames."""
    systems = configured(c.atoms.select(*SYS).distinct(), targets, prefix)
    snaps = _snapshots(c, groups, systems, whole="groups", compact=False)
    parts = [
        fluctuations(fitted(snaps, reference_snapshots(snaps, k), k, keep=k, relative=True)).withColumn("group_id", F.lit(group))
        for k, group in enumerate(groups)
    ]
    return reduce(DataFrame.unionByName, parts)


def rmsf_by_group_report(
    spark: SparkSession,
    root: str,
    groups: Sequence[int] = (config.GROUP_PROTEIN, config.GROUP_CALPHA, config.GROUP_BACKBONE),
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Per atom of several index groups: RMS fluctuation over the trajectory fitted by that group, from one pass over the coordinates."""
    c = Campaign(spark, root)
    info = c.atoms.dropDuplicates([*SYS, "atom_id"]).select(*SYS, "atom_id", "resname", "resid")
    return _group_fluctuations(c, groups, targets, prefix).join(info, [*SYS, "atom_id"]).select(
        *SYS, "group_id", "atom_id", "resname", "resid", F.sqrt("msf").alias("rmsf")
    )


def rmsf_report(
    spark: SparkSession,
    root: str,
    group: int = config.GROUP_CALPHA,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Per atom of a group (C-alpha by default): RMS fluctuation over the fitted trajectory."""
    return rmsf_by_group_report(spark, root, (group,), targets, prefix).drop("group_id")


def residue_rmsf(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Per protein residue: mass-weighted RMS fluctuation over the fitted protein trajectory."""
    c = Campaign(spark, root)
    info = c.atoms.dropDuplicates([*SYS, "atom_id"]).select(
        *SYS, "atom_id", "mass", "res_index", "resname", "resid", "chain"
    )
    per_atom = _group_fluctuations(c, (config.GROUP_PROTEIN,), targets, prefix).join(info, [*SYS, "atom_id"])
    per = per_atom.groupBy(*SYS, "res_index").agg(
        F.sqrt(F.sum(F.col("mass") * F.col("msf")) / F.sum("mass")).alias("rmsf"),
        F.min("resname").alias("resname"),
        F.min("resid").alias("resid"),
        F.min("chain").alias("chain"),
    )
    return per.select(*SYS, "res_index", "resname", "resid", "chain", "rmsf")


# ---------------------------------------------------------------- principal components and landscapes


def _backbone_motion(c: Campaign, systems: DataFrame | None = None) -> DataFrame:
    """Fitted backbone of every whole frame, relative to the reference frame."""
    snaps = _snapshots(c, (config.GROUP_BACKBONE,), systems)
    return fitted(snaps, _at_start(c, snaps), 0, relative=True)


def backbone_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Covariance matrix (upper triangle) of fitted backbone coordinates over frames, per system."""
    return pca.covariance(pca.coordinate_sums(_backbone_motion(Campaign(spark, root))))


def principal_components(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues of the backbone covariance in descending order, with the first two eigenvectors."""
    return pca.principal_components(pca.coordinate_sums(_backbone_motion(Campaign(spark, root))))


def _projections(c: Campaign, systems: DataFrame | None = None) -> DataFrame:
    motion = _backbone_motion(c, systems)
    return stored(pca.project(motion, pca.coordinate_sums(motion)))


def pc_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each fitted frame projected onto the first two principal components."""
    motion = _backbone_motion(Campaign(spark, root))
    return pca.project(motion, pca.coordinate_sums(motion))


def free_energy_landscape(spark: SparkSession, root: str) -> DataFrame:
    """Gibbs free energy of each occupied cell of the PC1-PC2 plane at 300 K."""
    return landscape.free_energy(_projections(Campaign(spark, root)))


def landscape_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dense free-energy grid at cell centres with energies quantised to 100 levels."""
    return landscape.landscape_grid(_projections(Campaign(spark, root)))


def landscape_basins(spark: SparkSession, root: str) -> DataFrame:
    """Steepest-descent basins of each landscape with their cells and frames."""
    return landscape.basins(landscape.free_energy(_projections(Campaign(spark, root))))


def landscape_minimum_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames in the lowest free-energy cells, with the one closest to its cell's centre marked."""
    places = _projections(Campaign(spark, root))
    return landscape.minimum_frames(places.drop("time_ps"), places.select(*FRAME, "time_ps"))


def landscape_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Dense landscape grids of the configured systems that have no landscape result yet; others are not read."""
    c = Campaign(spark, root)
    pending = catalog.pending_systems(c.system_files, "fel", targets, prefix, campaign_root)
    return landscape.landscape_grid(_projections(c, pending.select(*SYS)))


# ---------------------------------------------------------------- pocket


def ligand_pocket_distance(
    spark: SparkSession, root: str, cutoff: float = config.POCKET_CUTOFF
) -> DataFrame:
    """Per frame: distance between the ligand's centre of mass and the centre of its starting pocket."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_LIGAND, config.GROUP_PROTEIN))
    return pocket_distances(snaps, starting_pockets(_at_start(c, snaps), cutoff))


def iterative_average_fit(
    spark: SparkSession,
    root: str,
    tolerance: float = 1e-6,
    max_rounds: int = 50,
    group: int = config.GROUP_BACKBONE,
) -> DataFrame:
    """Converge each system's average structure by refitting all frames onto the current average.

    Each round fits every frame onto the reference (frame nearest t = 0 at the
    start) and takes the mean of the fitted frames as the new reference, in one pass over the stored snapshots. A
    system stops when successive references differ by less than ``tolerance``
    nm (mass-weighted RMSD) or after ``max_rounds``, and is not read again.
    Only the references are written in each round, and one row reaches the driver.
    """
    c = Campaign(spark, root)
    snaps = _snapshots(c, (group,))
    state = stored(_at_start(c, snaps).where(has_group(0)).withColumns({"rounds": F.lit(0), "delta": F.lit(float("inf"))}))
    for number in range(1, max_rounds + 1):
        moving = state.where(F.col("delta") >= tolerance)
        sums = frame_sums(fitted(snaps, moving, 0), lambda x: x.sum(0)).drop("atom_id")
        mean = lambda k: F.transform("x", lambda _, i: F.get("sums", i * 3 + k) / F.col("frames"))
        new = moving.join(sums, SYS).withColumns({f"new_{a}": mean(k) for k, a in enumerate(XYZ)})
        moved = F.aggregate(
            F.arrays_zip("mass", *XYZ, *[f"new_{a}" for a in XYZ]), F.lit(0.0),
            lambda total, p: total + p["mass"] * sum((p[a] - p[f"new_{a}"]) ** 2 for a in XYZ),
        ) / F.aggregate("mass", F.lit(0.0), lambda total, m: total + m)
        new = new.withColumns({"delta": F.sqrt(moved), "rounds": F.lit(number)}).select(
            *[F.col(f"new_{n}").alias(n) if n in XYZ else F.col(n) for n in state.columns])
        state = stored(state.where(F.col("delta") < tolerance).unionByName(new))
        if state.where(F.col("delta") >= tolerance).isEmpty():
            break
    return state.select(*SYS, F.inline(F.arrays_zip("atom_id", *XYZ)), "rounds")


def ligand_poses(spark: SparkSession, root: str, cutoff: float = config.POSE_CUTOFF) -> DataFrame:
    """Distinct binding poses of each ligand: the frame that founds each, and how much of the simulation it lasts."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_BACKBONE, config.GROUP_LIGAND, config.GROUP_PROTEIN))
    placed = beside(snaps.where(has_group(0) & has_group(1) & has_group(2)), 1, 2)
    return poses.ligand_poses(fitted(placed, _at_start(c, placed), 0, keep=1), cutoff)


def minimum_energy_structures(spark: SparkSession, root: str) -> DataFrame:
    """Protein and ligand of each system in the frame that best stands for the minimum of its free-energy landscape."""
    c = Campaign(spark, root)
    snaps = _snapshots(c, (config.GROUP_BACKBONE, config.GROUP_LIGAND, config.GROUP_PROTEIN))
    motion = fitted(snaps, _at_start(c, snaps), 0, keep=0, relative=True)
    places = stored(pca.project(motion, pca.coordinate_sums(motion)))
    best = landscape.minimum_frames(places.drop("time_ps"), places.select(*FRAME, "time_ps")).where("closest")
    chosen = at_frames(snaps, best).where((F.col("missing")[1] >= 0) & (F.col("missing")[2] >= 0))
    rows = beside(chosen, 1, 2).select(*FRAME, "time_ps", F.inline(F.arrays_zip("atom_id", "flags", *XYZ))).where("flags > 1")
    info = c.atoms.dropDuplicates([*SYS, "atom_id"]).select(*SYS, "atom_id", "atom_name", "element", "resname", "chain", "resid")
    return rows.join(info, [*SYS, "atom_id"]).select(
        *FRAME, "time_ps", "atom_id", "atom_name", "element", "resname", "chain", "resid", *XYZ)


def ligand_stiffening_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    free_prefix: str = config.FREE_PREFIX,
) -> DataFrame:
    """Per residue of each hit: how much less or more its C-alpha atom moves than in the ligand-free simulations of the target."""
    c = Campaign(spark, root)
    info = c.atoms.dropDuplicates([*SYS, "atom_id"]).select(*SYS, "atom_id", "res_index", "resname", "chain", "resid")
    moves = _group_fluctuations(c, (config.GROUP_CALPHA,), targets, "").where(
        F.col("hit").startswith(prefix) | F.col("hit").startswith(free_prefix))
    moves = stored(moves.join(info, [*SYS, "atom_id"]).withColumn("rmsf", F.sqrt("msf")))
    each = moves.where(F.col("hit").startswith(free_prefix)).groupBy(*SYS, "chain", "resid").agg(F.avg("rmsf").alias("_rmsf"))
    free = each.groupBy("target", F.col("chain").alias("_chain"), F.col("resid").alias("_resid")).agg(
        F.count("*").alias("free_systems"), F.avg("_rmsf").alias("rmsf_free")).withColumnRenamed("target", "_target")
    bound = moves.where(F.col("hit").startswith(prefix))
    same = (F.col("target") == F.col("_target")) & (F.col("resid") == F.col("_resid")) & F.col("chain").eqNullSafe(F.col("_chain"))
    return bound.join(free, same).select(
        *SYS, "res_index", "resname", "chain", "resid", F.col("rmsf").alias("rmsf_bound"), "free_systems", "rmsf_free",
        (F.col("rmsf") - F.col("rmsf_free")).alias("change"))


def _fingerprint(c: Campaign, systems: DataFrame | None = None) -> DataFrame:
    members = group_flags(c.text_files, (config.GROUP_LIGAND, config.GROUP_PROTEIN))
    if systems is not None:
        members = members.join(systems, SYS, "left_semi")
    snaps = snapshots(c.coords, c.frames, c.atoms, contacts.with_roles(members, c.atoms), 2, compact=False)
    return fingerprint.interaction_fingerprint(snaps, c.atoms, c.bonds)


def interaction_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Each (frame, ligand, residue, interaction type) present in the trajectory, from coordinates."""
    return _fingerprint(Campaign(spark, root))


def fingerprint_occupancy_report(
    spark: SparkSession,
    root: str,
    threshold: float = config.OCCUPANCY_THRESHOLD,
    k: int = config.OCCUPANCY_TOP_K,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """The occupancy report with interactions detected from raw coordinates instead of a fingerprint table."""
    c = Campaign(spark, root)
    systems = eligible_systems(c, targets, prefix, campaign_root)
    cells = _fingerprint(c, systems)
    frames = c.frames.join(systems, SYS, "left_semi")
    mapping = occ.residue_label_map(c.atoms.join(systems, SYS, "left_semi"), c.text_files)
    return occ.occupancy_report(cells, frames, mapping, threshold, k)


def interaction_fingerprint_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the fingerprint computed from coordinates and that of the outside tool agree, per system and interaction type.

    Only whole frames count. A low agreement of one type says that its thresholds differ from those of the tool.
    """
    c = Campaign(spark, root)
    whole = stored(trajectory_ingest(spark, root).where("status = 'ok'").select(*FRAME))
    systems = c.contacts.select(*SYS).distinct().join(whole, SYS, "left_semi")
    types = F.array(*map(F.lit, config.INTERACTION_TYPES))
    cell = [*FRAME, "residue", "interaction"]
    both = c.contacts.select(*cell, F.lit(1).alias("side")).unionByName(
        _fingerprint(c, systems).select(*cell, F.lit(2).alias("side"))).join(whole, FRAME, "left_semi")
    cells = both.groupBy(*cell).agg(F.bit_or("side").alias("side"))
    counts = cells.groupBy(*SYS, "interaction").agg(
        F.count_if(F.col("side") != 2).alias("outside"), F.count_if(F.col("side") != 1).alias("computed"), F.count_if(F.col("side") == 3).alias("common"))
    full = systems.select(*SYS, F.explode(types).alias("interaction")).join(counts, [*SYS, "interaction"], "left").fillna(0, ["outside", "computed", "common"])
    return full.withColumn("agreement", F.try_divide("common", F.col("outside") + F.col("computed") - F.col("common")))
