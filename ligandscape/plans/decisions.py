"""Tables that bring several analyses together, to compare hits and choose among them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.operators import energy as en
from ligandscape.operators import occupancy as occ
from ligandscape.plans.campaign import discover_systems
from ligandscape.plans.common import SYS, configured
from ligandscape.plans.energy import decomposition_report, strongest_residue_summary
from ligandscape.plans.files import hbond_summary
from ligandscape.plans.occupancy import occupancy_report, relabelled_totals
from ligandscape.sources.tables import Campaign


def hit_scorecard(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """One row per discovered system: binding energy and its rank, hydrogen bonds, ligand stay and key residues.

    A system keeps its row whatever is missing; a measure without data is null.
    """
    c = Campaign(spark, root)
    systems = discover_systems(spark, root, targets, prefix).select(*SYS)
    energy = en.binding_energy(configured(c.energies, targets, prefix)).where("term = 'TOTAL'").select(
        *SYS, F.col("mean").alias("binding_energy"), F.col("sem").alias("energy_sem"))
    stay = occ.ligand_residence(c.contacts, c.frames).select(*SYS, "bound_fraction")
    contact = occupancy_report(spark, root, targets=targets, prefix=prefix).where("rank = 1").select(
        *SYS, F.col("residue").alias("contact_residue")).distinct()
    strongest = strongest_residue_summary(spark, root, targets, prefix).select(
        *SYS, F.col("residue").alias("strongest_residue"), F.col("energy").alias("residue_energy"))
    card = systems.join(energy, SYS, "left")
    for part in (hbond_summary(spark, root, targets, prefix).select(*SYS, "mean_hbonds"), stay, contact, strongest):
        card = card.join(part, SYS, "left")
    place = F.row_number().over(Window.partitionBy("target").orderBy(F.asc_nulls_last("binding_energy"), "hit"))
    return card.select(
        *SYS, "binding_energy", "energy_sem", F.when(F.col("binding_energy").isNotNull(), place).alias("energy_rank"),
        "mean_hbonds", "bound_fraction", "contact_residue", "strongest_residue", "residue_energy")


def key_residue_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Residues that are among the most frequent contacts or the most favourable energies of a system, side by side.

    Only systems with both reports have rows. Labels meet where both reports number a residue alike.
    """
    contact = occupancy_report(spark, root, targets=targets, prefix=prefix).select(
        *SYS, "residue", F.col("rank").alias("occupancy_rank")).distinct()
    rows = decomposition_report(spark, root, targets, prefix)
    energy = rows.groupBy(*SYS, "residue").agg(F.min(F.struct("total_energy", "line_no", "rank")).alias("_e")).select(
        *SYS, "residue", F.col("_e.total_energy").alias("energy"), F.col("_e.rank").alias("energy_rank"))
    totals = relabelled_totals(spark, root, targets, prefix).select(*SYS, "residue", F.col("total").alias("occupancy"))
    joined = energy.join(contact, [*SYS, "residue"], "full").where("occupancy_rank IS NOT NULL OR energy_rank IS NOT NULL")
    joined = joined.join(contact.select(*SYS).distinct(), SYS, "left_semi").join(rows.select(*SYS).distinct(), SYS, "left_semi")
    return joined.join(totals, [*SYS, "residue"], "left").select(
        *SYS, "residue", "occupancy", "occupancy_rank", "energy", "energy_rank",
        (F.col("occupancy_rank").isNotNull() & F.col("energy_rank").isNotNull()).alias("in_both"))
