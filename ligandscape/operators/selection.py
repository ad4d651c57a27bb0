"""Atom and frame selection: index groups, reference frames and clean trajectory rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.sources.text import read_index_groups

SYS = ["target", "hit"]
COORD_KEY = ["target", "hit", "frame", "atom_id"]


def group_members(docs: DataFrame, group_id: int) -> DataFrame:
    """Atom ids of one numbered index group per system: ``target, hit, atom_id``."""
    return read_index_groups(docs).filter(F.col("group_id") == group_id).select(*SYS, "atom_id").distinct()


def frame_table(frames: DataFrame) -> DataFrame:
    """One row per (system, frame) with its time and box; repeated frame rows are copies."""
    return frames.dropDuplicates([*SYS, "frame"])


def clean_coords(coords: DataFrame) -> DataFrame:
    """Trajectory rows with repeats removed, hash-partitioned by ``(target, hit, frame)``.

    Partitioning by frame (not by system) keeps a long lead system spread over
    many tasks, and every later per-frame window or aggregation reuses it
    without another shuffle.
    """
    return coords.repartition(*SYS, "frame").dropDuplicates(COORD_KEY)


def reference_frames(frames: DataFrame, time_ps: float = 0.0) -> DataFrame:
    """The frame nearest ``time_ps`` per system, ties to the lower frame: ``target, hit, frame, time_ps``."""
    key = F.struct(F.abs(F.col("time_ps") - F.lit(float(time_ps))).alias("d"), F.col("frame").alias("f"))
    best = frames.groupBy(*SYS).agg(F.min_by(F.struct("frame", "time_ps"), key).alias("r"))
    return best.select(*SYS, F.col("r.frame").alias("frame"), F.col("r.time_ps").alias("time_ps"))
