"""Binding-energy jobs: statistics from solver energies and rankings from decomposition reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.operators import energy as en
from ligandscape.plans.common import SYS, configured, result_docs
from ligandscape.sources import catalog
from ligandscape.sources import text
from ligandscape.sources.tables import Campaign


def _unfinished(c: Campaign, targets, prefix, campaign_root) -> DataFrame:
    energies = configured(c.energies, targets, prefix)
    done = catalog.result_markers(c.system_files, "mmpbsa", campaign_root)
    return energies.join(done, SYS, "left_anti")


def binding_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Per system without a finished result: binding energy per term and in total, with sd and sem."""
    c = Campaign(spark, root)
    return en.binding_energy(_unfinished(c, targets, prefix, campaign_root))


def binding_run_counts(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    campaign_root: str = config.CAMPAIGN_ROOT,
) -> DataFrame:
    """Per target: systems found in the campaign folder or the energies, skipped as finished, done now and failed (no result)."""
    c = Campaign(spark, root)
    listed = catalog.discover_systems(c.system_files, targets, prefix, campaign_root).select(*SYS)
    found = listed.union(configured(c.energies, targets, prefix).select(*SYS)).distinct()
    done_before = catalog.result_markers(c.system_files, "mmpbsa", campaign_root).withColumn("_skip", F.lit(True))
    produced = (
        en.binding_energy(_unfinished(c, targets, prefix, campaign_root))
        .filter(F.col("term") == "TOTAL")
        .select(*SYS)
        .withColumn("_done", F.lit(True))
    )
    flags = found.join(done_before, SYS, "left").join(produced, SYS, "left")
    return flags.groupBy("target").agg(
        F.count("*").alias("found"),
        F.count_if(F.col("_skip").isNotNull()).alias("skipped"),
        F.count_if(F.col("_done").isNotNull()).alias("done"),
        F.count_if(F.col("_skip").isNull() & F.col("_done").isNull()).alias("failed"),
    )


def binding_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Per system: mean binding energy, the entropy lost on binding, and their sum."""
    return en.binding_entropy(Campaign(spark, root).energies)


def residue_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Per system and residue: mean, sd and sem of its binding-energy contribution."""
    return en.residue_decomposition(Campaign(spark, root).energies)


def hit_ranking_by_target(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """Hits of each configured target ranked by mean binding energy, most favourable first."""
    totals = en.frame_totals(configured(Campaign(spark, root).energies, targets, prefix))
    return en.hit_ranking(totals)


def binding_energy_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Running mean of each system's total binding energy in frame order."""
    return en.convergence(en.frame_totals(Campaign(spark, root).energies))


def block_averaged_error(spark: SparkSession, root: str, block: int = 10) -> DataFrame:
    """Block-averaged standard error of each system's mean binding energy."""
    return en.block_averaged_error(en.frame_totals(Campaign(spark, root).energies), block)


def energy_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each system's per-frame total energy."""
    return en.energy_quantiles(en.frame_totals(Campaign(spark, root).energies))


def energy_cells_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per system: missing, all-null and repeated cells of the solver output."""
    return en.energy_cells_audit(Campaign(spark, root).energies)


def read_decomp(spark: SparkSession, root: str) -> DataFrame:
    """Mean total energy and standard error per residue from every decomposition report."""
    docs = Campaign(spark, root).text_files.filter(F.col("path").endswith("FINAL_DECOMP_MMPBSA.dat"))
    return text.read_decomp(docs).select(
        *SYS, "line_no", "raw_residue", "total_energy", "total_error"
    )


def _ranked(c: Campaign, targets, prefix, k: int = config.ENERGY_TOP_K) -> DataFrame:
    docs = configured(result_docs(c.text_files, "MMPBSACal", "FINAL_DECOMP_MMPBSA.dat"), targets, prefix)
    return en.decomposition_ranking(text.read_decomp(docs), "mol", k)


def decomposition_report(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    k: int = config.ENERGY_TOP_K,
) -> DataFrame:
    """Every residue's binding contribution per system, with the ``k`` most favourable ranked."""
    return _ranked(Campaign(spark, root), targets, prefix, k)


def strongest_residue_summary(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
) -> DataFrame:
    """One row per system naming its most favourable protein residue, with energy and error."""
    return en.strongest_residue(_ranked(Campaign(spark, root), targets, prefix))


def hotspot_residues_by_target(
    spark: SparkSession,
    root: str,
    targets: Sequence[str] = config.TARGETS,
    prefix: str = config.HIT_PREFIX,
    k: int = config.ENERGY_TOP_K,
) -> DataFrame:
    """Residues recurring among the top-``k`` residues of the hits of each target."""
    return en.hotspot_residues(_ranked(Campaign(spark, root), targets, prefix, k))
