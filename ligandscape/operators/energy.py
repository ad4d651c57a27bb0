"""Binding free-energy statistics from per-frame end-state energies.

For each frame and term, the binding energy is complex - receptor - ligand
(whole species) or complex - own species (per residue). Repeated solver rows
of a cell collapse in the same aggregation that pivots the species, so the
raw table is shuffled once on ``(system, frame, term)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.functions.labels import format_residue
from ligandscape.operators.runs import running_totals

SYS = ["target", "hit"]


def _stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    sd = F.stddev_pop(value)
    return df.groupBy(*keys).agg(
        F.count(value).alias("frames"),
        F.avg(value).alias("mean"),
        sd.alias("sd"),
    ).withColumn("sem", F.col("sd") / F.sqrt(F.col("frames")))


def frame_deltas(energies: DataFrame, terms: Sequence[str] = config.ENERGY_TERMS) -> DataFrame:
    """Whole-species binding energy per frame: one column per term plus ``TOTAL``.

    A term's delta needs all three species; ``TOTAL`` needs every term.
    Returns ``target, hit, frame, <term>..., TOTAL``.
    """
    whole = energies.filter(F.col("residue").isNull() & F.col("term").isin(*terms))

    def species(name: str) -> Column:
        return F.max(F.when(F.col("species") == name, F.col("energy")))

    cells = whole.groupBy(*SYS, "frame", "term").agg(
        (species("complex") - species("receptor") - species("ligand")).alias("delta")
    )
    wide = cells.groupBy(*SYS, "frame").pivot("term", list(terms)).agg(F.first("delta"))
    complete = F.lit(True)
    total = F.lit(0.0)
    for t in terms:
        complete = complete & F.col(t).isNotNull()
        total = total + F.col(t)
    return wide.withColumn("TOTAL", F.when(complete, total))


def _long(deltas: DataFrame, terms: Sequence[str]) -> DataFrame:
    cols = [*terms, "TOTAL"]
    cell = F.explode(
        F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).alias("delta")) for c in cols])
    ).alias("cell")
    return deltas.select(*SYS, "frame", cell).select(*SYS, "frame", "cell.term", "cell.delta").filter(
        F.col("delta").isNotNull()
    )


def binding_energy(energies: DataFrame, terms: Sequence[str] = config.ENERGY_TERMS) -> DataFrame:
    """Per system and term (and ``TOTAL``): frames, mean, population sd and standard error."""
    per_frame = _long(frame_deltas(energies, terms), terms)
    return _stats(per_frame, [*SYS, "term"], "delta").select(
        *SYS, "term", F.col("frames").cast("long"), "mean", "sd", "sem"
    )


def binding_entropy(
    energies: DataFrame, temperature: float = config.TEMPERATURE, gas_constant: float = config.GAS_CONSTANT_KCAL
) -> DataFrame:
    """Mean binding energy with the entropy lost on binding, from fluctuations of the interaction energy.

    ``entropy_term`` is R T ln(mean(exp((e - mean e) / R T))) over frames with a total, e being van der Waals plus electrostatic energy. The largest
    exponent is taken out before the exponentials are added up, so they can't overflow.
    """
    heat = gas_constant * temperature
    frames = frame_deltas(energies).where("TOTAL IS NOT NULL").select(*SYS, "TOTAL", (F.col("VDWAALS") + F.col("EEL")).alias("e"))
    means = frames.groupBy(*SYS).agg(
        F.count("*").alias("frames"), F.avg("TOTAL").alias("energy"), F.avg("e").alias("_mean"), F.max("e").alias("_top"))
    mean_exp = frames.join(means.select(*SYS, "_top"), SYS).groupBy(*SYS).agg(F.avg(F.exp((F.col("e") - F.col("_top")) / heat)).alias("_exp"))
    term = F.col("_top") - F.col("_mean") + heat * F.ln("_exp")
    return means.join(mean_exp, SYS).select(*SYS, "frames", "energy", term.alias("entropy_term"), (F.col("energy") + term).alias("free_energy"))


def frame_totals(energies: DataFrame, terms: Sequence[str] = config.ENERGY_TERMS) -> DataFrame:
    """Per-frame ``TOTAL`` binding energy: ``target, hit, frame, total`` (complete frames only)."""
    return frame_deltas(energies, terms).filter(F.col("TOTAL").isNotNull()).select(
        *SYS, "frame", F.col("TOTAL").alias("total")
    )


def residue_decomposition(energies: DataFrame, terms: Sequence[str] = config.ENERGY_TERMS) -> DataFrame:
    """Per system and residue: frames, mean, sd and sem of its per-frame total contribution.

    A residue's own species is the receptor for ``R:`` labels and the ligand for ``L:`` labels.
    """
    per = energies.filter(F.col("residue").isNotNull() & F.col("term").isin(*terms))
    own = F.when(F.col("residue").startswith("R:"), "receptor").when(
        F.col("residue").startswith("L:"), "ligand"
    )
    cells = per.groupBy(*SYS, "frame", "residue", "term").agg(
        (
            F.max(F.when(F.col("species") == "complex", F.col("energy")))
            - F.max(F.when(F.col("species") == own, F.col("energy")))
        ).alias("delta")
    )
    frames = cells.groupBy(*SYS, "frame", "residue").agg(
        F.sum("delta").alias("total"),
        F.count("delta").alias("_terms"),
    ).filter(F.col("_terms") == len(terms))
    return _stats(frames, [*SYS, "residue"], "total").select(
        *SYS, "residue", F.col("frames").cast("long"), "mean", "sd", "sem"
    )


def hit_ranking(totals: DataFrame) -> DataFrame:
    """Rank hits within each target by mean total energy (lowest first, ties by hit)."""
    stats = _stats(totals, SYS, "total")
    w = Window.partitionBy("target").orderBy("mean", "hit")
    return stats.select(
        *SYS, F.col("frames").cast("long"), "mean", "sem",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def convergence(totals: DataFrame) -> DataFrame:
    """Running mean of the per-frame total energy in frame order, per system."""
    out = running_totals(totals, SYS, "frame", "total")
    return out.select(
        *SYS, "frame", "total", "n", (F.col("running_sum") / F.col("n")).alias("running_mean")
    )


def block_averaged_error(totals: DataFrame, block: int = 10) -> DataFrame:
    """Standard error of the mean from means of consecutive ``block``-frame blocks.

    Frames are numbered in frame order; an incomplete last block is dropped and a
    system needs at least two full blocks.
    """
    ranked = running_totals(totals.withColumn("_one", F.lit(1)), SYS, "frame", "_one")
    ranked = ranked.withColumn("_b", F.floor((F.col("n") - 1) / block))
    means = ranked.groupBy(*SYS, "_b").agg(F.count("*").alias("_k"), F.avg("total").alias("_m")).filter(
        F.col("_k") == block
    )
    per = means.groupBy(*SYS).agg(
        F.count("*").alias("blocks"),
        F.avg("_m").alias("mean"),
        F.stddev_samp("_m").alias("_sd"),
    ).filter(F.col("blocks") >= 2)
    return per.select(
        *SYS, F.col("blocks").cast("long"), "mean", (F.col("_sd") / F.sqrt("blocks")).alias("sem")
    )


def energy_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each system's per-frame total energy.

    Uses Spark's mergeable quantile sketch, so one system with most of the
    frames still aggregates map-side; the rank error is at most ``1/accuracy``.
    """
    q = F.percentile_approx("total", [0.05, 0.5, 0.95], accuracy)
    per = totals.groupBy(*SYS).agg(F.count("total").alias("frames"), q.alias("_q"))
    return per.select(
        *SYS, F.col("frames").cast("long"),
        F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"),
    )


def energy_cells_audit(energies: DataFrame) -> DataFrame:
    """Per system: expected, present, missing, all-null and repeated energy cells."""
    cells = energies.groupBy(*SYS, "frame", "species", "residue", "term").agg(
        F.count("*").alias("_rows"), F.count("energy").alias("_values")
    )
    per = cells.groupBy(*SYS).agg(
        F.countDistinct("frame").alias("frames"),
        F.countDistinct("residue").alias("labels"),
        F.count("*").alias("present"),
        F.count_if(F.col("_values") == 0).alias("null_cells"),
        F.sum("_rows").alias("_rows"),
    )
    expected = F.col("frames") * (F.lit(12) + F.lit(8) * F.col("labels"))
    return per.select(
        *SYS,
        F.col("frames").cast("long"),
        F.col("labels").cast("long"),
        expected.cast("long").alias("expected"),
        F.col("present").cast("long"),
        (expected - F.col("present")).cast("long").alias("missing"),
        F.col("null_cells").cast("long"),
        (F.col("_rows") - F.col("present")).cast("long").alias("repeated_rows"),
    )


def decomposition_ranking(decomp: DataFrame, pattern: str = "mol", k: int = config.ENERGY_TOP_K) -> DataFrame:
    """Drop ligand rows, format residue labels and rank the ``k`` lowest energies per system.

    Labels matching ``pattern`` (a case-insensitive regex, anywhere in the raw
    label) are dropped. Ties go to the earlier line. ``rank`` is null beyond ``k``.
    """
    kept = decomp.filter(~F.col("raw_residue").rlike("(?i)" + pattern))
    w = Window.partitionBy(*SYS).orderBy("total_energy", "line_no")
    rn = F.row_number().over(w)
    return kept.select(
        *SYS, F.col("line_no").cast("int"), "raw_residue",
        format_residue(F.col("raw_residue")).alias("residue"),
        "total_energy", "total_error",
        F.when(rn <= k, rn).cast("int").alias("rank"),
    )


def strongest_residue(ranked: DataFrame) -> DataFrame:
    """Each system's rank-1 residue: ``target, hit, residue, energy, error``."""
    return ranked.filter(F.col("rank") == 1).select(
        *SYS, "residue", F.col("total_energy").alias("energy"), F.col("total_error").alias("error")
    )


def hotspot_residues(ranked: DataFrame) -> DataFrame:
    """Residues recurring in the per-system top lists of one target."""
    top = ranked.filter(F.col("rank").isNotNull())
    return top.groupBy("target", "residue").agg(
        F.countDistinct("hit").alias("hits"),
        F.avg("total_energy").alias("mean_energy"),
        F.min("rank").cast("int").alias("best_rank"),
    ).select("target", "residue", F.col("hits").cast("long"), "mean_energy", "best_rank")
