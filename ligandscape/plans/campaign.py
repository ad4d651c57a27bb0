"""Campaign bookkeeping jobs: which systems exist, are complete, are done, and what they hold."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.functions.labels import is_amino_acid
from ligandscape.plans.common import SYS, ligand_resnames
from ligandscape.sources import catalog
from ligandscape.sources.tables import Campaign


def discover_systems(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Systems of the configured targets whose hit directory starts with the prefix."""
    return catalog.discover_systems(Campaign(spark, root).system_files, targets, prefix, campaign_root).select(
        *SYS, F.col("files").cast("long")
    )


def complete_systems(
    spark: SparkSession,
    root: str,
    required: Iterable[str] = config.OCCUPANCY_REQUIRED,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Discovered systems with whether they hold every required input, and what is missing."""
    return catalog.complete_systems(
        Campaign(spark, root).system_files, required, targets, prefix, campaign_root
    )


def pending_systems(
    spark: SparkSession,
    root: str,
    analysis: str = "mmpbsa",
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Discovered systems without a finished-run marker for the analysis."""
    return catalog.pending_systems(
        Campaign(spark, root).system_files, analysis, targets, prefix, campaign_root
    )


def campaign_run_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Per analysis and target: systems found, done, pending and pending-but-incomplete."""
    return catalog.campaign_run_report(
        spark, Campaign(spark, root).system_files, targets, prefix, campaign_root
    )


def campaign_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One overview row per system of the topology table: model size, trajectory length, results present."""
    c = Campaign(spark, root)
    atoms = c.atoms.dropDuplicates([*SYS, "atom_id"])
    size = atoms.groupBy(*SYS).agg(
        F.count("*").alias("atoms"),
        F.countDistinct(F.when(is_amino_acid(F.col("resname")), F.col("res_index"))).alias("residues"),
    )
    frames = c.frames.groupBy(*SYS).agg(
        F.countDistinct("frame").alias("frames"),
        ((F.max("time_ps") - F.min("time_ps")) / 1000.0).alias("simulated_ns"),
    )
    coord_rows = c.coords.groupBy(*SYS).agg(F.count("*").alias("coord_rows"))
    files = c.system_files.groupBy(*SYS).agg(
        F.max((F.col("name") == "FINAL_DECOMP_MMPBSA.dat").cast("int")).alias("_d"),
        F.max((F.col("name") == "total_hbonds.xvg").cast("int")).alias("_h"),
        F.max((F.col("name") == "pc12_gibbs.png").cast("int")).alias("_l"),
    )
    out = (
        size.join(ligand_resnames(atoms), SYS, "left")
        .join(frames, SYS, "left")
        .join(coord_rows, SYS, "left")
        .join(files, SYS, "left")
    )
    return out.select(
        *SYS,
        F.col("atoms").cast("long"),
        F.col("residues").cast("long"),
        "ligand",
        F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
        "simulated_ns",
        F.coalesce("coord_rows", F.lit(0)).cast("long").alias("coord_rows"),
        (F.coalesce("_d", F.lit(0)) == 1).alias("has_decomp"),
        (F.coalesce("_h", F.lit(0)) == 1).alias("has_hbonds"),
        (F.coalesce("_l", F.lit(0)) == 1).alias("has_landscape"),
    )
