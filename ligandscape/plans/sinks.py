"""Report writers: one ordered CSV per system, one cross-system summary, XYZ grids, topologies.

Spark writes a folder per system (``target=<t>/hit=<h>/``) instead of one
named file; within it the rows are in report order. Writes overwrite only the
systems present in the written DataFrame (dynamic partition overwrite), so a
rerun after a stop rewrites just the affected systems.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape import config

SYS = ["target", "hit"]


def write_system_tables(df: DataFrame, path: str, order: Sequence[str], header: bool = True) -> None:
    """One CSV per system under ``path``.

    ``df`` holds the system key, the ``order`` columns that sort the rows and
    the report columns; every column that is neither key nor order is written,
    in ``df``'s column order.
    """
    cols = [c for c in df.columns if c not in SYS and c not in order]
    (
        df.repartition(*SYS)
        .sortWithinPartitions(*SYS, *order)
        .select(*SYS, *cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", str(header).lower())
        .partitionBy(*SYS)
        .csv(path)
    )


def write_summary(df: DataFrame, path: str, order: Sequence[str]) -> bool:
    """Write a small cross-system table as a single ordered CSV; write nothing when it is empty."""
    if df.isEmpty():
        return False
    df.orderBy(*order).coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
    return True


def write_occupancy_report(report: DataFrame, path: str, types: Sequence[str] = config.INTERACTION_TYPES) -> None:
    """Per system: ``Residue`` then one column per interaction type, by total descending.

    Systems with no residue above the threshold have no rows and get no file.
    """
    wide = report.groupBy(*SYS, "residue", "rank").pivot("interaction", list(types)).agg(F.first("occupancy"))
    write_system_tables(wide.select(*SYS, "rank", F.col("residue").alias("Residue"), *types), path, ["rank"])


def write_hbond_series(series: DataFrame, path: str, order: str) -> None:
    """Per system: ``Time (ns)`` and ``Hydrogen Bonds`` in ``order`` (frame or file line)."""
    out = series.select(*SYS, order, F.col("time_ns").alias("Time (ns)"), F.col("hbonds").alias("Hydrogen Bonds"))
    write_system_tables(out, path, [order])


def write_decomposition(ranked: DataFrame, path: str) -> None:
    """All residues in file order, the top residues by energy, and the rank-1 summary."""
    all_rows = ranked.select(
        *SYS, "line_no",
        F.col("residue").alias("Formatted_Residue"),
        F.col("total_energy").alias("TOTAL_Energy"),
        F.col("total_error").alias("TOTAL_Error"),
    )
    write_system_tables(all_rows, f"{path}/all_residues", ["line_no"])
    top = ranked.filter(F.col("rank").isNotNull()).select(
        *SYS, "rank",
        F.col("raw_residue").alias("Raw_Residue"),
        F.col("total_energy").alias("TOTAL_Energy"),
        F.col("total_error").alias("TOTAL_Error"),
        F.col("residue").alias("Formatted_Residue"),
    )
    write_system_tables(top, f"{path}/top_residues", ["rank"])
    summary = ranked.filter(F.col("rank") == 1).select(
        F.col("target").alias("Target"), F.col("hit").alias("Hit"),
        F.col("residue").alias("Strongest_Residue"),
        F.col("total_energy").alias("Energy"), F.col("total_error").alias("Error"),
    )
    write_summary(summary, f"{path}/strongest_residue_summary", ["Target", "Hit"])


def write_xyz(grid: DataFrame, path: str) -> None:
    """Per system: a three-column ``pc1 pc2 g`` file of the dense landscape grid (no header)."""
    out = grid.select(*SYS, "ix", "iy", "pc1", "pc2", "g")
    (
        out.repartition(*SYS).sortWithinPartitions(*SYS, "ix", "iy")
        .select(*SYS, F.concat_ws(" ", *[F.col(c).cast("string") for c in ("pc1", "pc2", "g")]).alias("line"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SYS).text(path)
    )


def write_topologies(lines: DataFrame, path: str) -> None:
    """Per system: the patched topology text, lines in order, next to the original."""
    (
        lines.repartition(*SYS).sortWithinPartitions(*SYS, "line_no")
        .select(*SYS, "line")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SYS).text(path)
    )


def write_fluctuations(rmsf: DataFrame, path: str, group: int = config.GROUP_CALPHA) -> None:
    """Per system: the fluctuation of every atom of an index group, in a folder named by the group."""
    write_system_tables(rmsf.withColumn("_place", F.col("atom_id")), f"{path}/rmsf_group{group}", ["_place"])


def write_group_fluctuations(rmsf: DataFrame, path: str, groups: Sequence[int]) -> None:
    """The same for several groups in one table, which has ``group_id``; files of other groups stay in place."""
    for group in groups:
        chosen = rmsf.where(F.col("group_id") == group).select(*SYS, "atom_id", "rmsf")
        write_fluctuations(chosen, path, group)


def write_structures(atoms: DataFrame, path: str) -> None:
    """Per system: one structure in fixed-width PDB lines, atoms in ``atom_id`` order, positions in Angstrom.

    Atom and residue numbers that need more than their columns start again from 0, as is usual for large systems.
    """
    name = F.when(F.length("atom_name") < 4, F.concat(F.lit(" "), "atom_name")).otherwise(F.col("atom_name"))
    line = F.format_string(
        "ATOM  %5d %-4.4s %3.3s %1.1s%4d    %8.3f%8.3f%8.3f  1.00  0.00          %2.2s",
        F.col("atom_id") % 100_000, name, "resname", F.coalesce("chain", F.lit(" ")), F.col("resid") % 10_000,
        *[F.col(a) * 10 for a in "xyz"], "element",
    )
    (
        atoms.repartition(*SYS).sortWithinPartitions(*SYS, "atom_id").select(*SYS, line.alias("line"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SYS).text(path)
    )


def write_lifetimes(lifetimes: DataFrame, path: str) -> None:
    """Per system: how many hydrogen-bond runs last each number of frames."""
    first = next(c for c in lifetimes.columns if c not in SYS)
    write_system_tables(lifetimes.withColumn("_place", F.col(first)), f"{path}/lifetimes", ["_place"])


def write_ingested(coords: DataFrame, frames: DataFrame, status: DataFrame, path: str) -> None:
    """Deduplicated frames with time and box; ``quarantined`` marks the rows of frames that aren't ``ok``.

    ``status`` is the per-frame table of the ingest job. Whole and quarantined
    frames of a system lie in one partition, so a rerun replaces both and a frame that has become whole leaves the quarantine.
    """
    rows = coords.dropDuplicates(["target", "hit", "frame", "atom_id"])
    state = status.select(*SYS, "frame", (F.col("status") != "ok").alias("quarantined"))
    timed = frames.dropDuplicates(["target", "hit", "frame"]).select(*SYS, "frame", "time_ps", "box")
    (
        rows.join(state, [*SYS, "frame"]).join(timed, [*SYS, "frame"], "left")
        .repartition(*SYS, F.floor(F.col("frame") / 1_000))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*SYS).parquet(f"{path}/frames")
    )
