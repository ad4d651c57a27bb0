"""Ordered scans that stay parallel when one key holds most of the rows.

A window partitioned by a key alone puts every row of that key into one task.
These helpers split the ordering column into fixed-size blocks, do the ordered
work inside ``(key, block)`` partitions, and combine the per-block results with
a second, much smaller window over blocks (``rows / block`` rows per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], pos: str = "frame", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Maximal runs of consecutive integers of ``pos`` per key.

    Returns ``keys + [start, end, length]`` (length as int). Repeated positions count once.
    """
    keys = list(keys)
    d = df.select(*keys, pos).distinct().withColumn("_blk", F.floor(F.col(pos) / block).cast("long"))
    w = Window.partitionBy(*keys, "_blk").orderBy(pos)
    local = (
        d.withColumn("_g", F.col(pos) - F.row_number().over(w))
        .groupBy(*keys, "_blk", "_g")
        .agg(F.min(pos).alias("start"), F.max(pos).alias("end"))
    )
    lo = F.col("_blk") * block
    local = local.withColumn("_lo", F.col("start") == lo).withColumn(
        "_hi", F.col("end") == lo + (block - 1)
    )
    inner = local.filter(~F.col("_lo") & ~F.col("_hi")).select(*keys, "start", "end")
    edge = local.filter(F.col("_lo") | F.col("_hi"))
    we = Window.partitionBy(*keys).orderBy("start")
    joins_prev = (
        F.col("_lo")
        & F.coalesce(F.lag("_hi").over(we), F.lit(False))
        & (F.lag("_blk").over(we) == F.col("_blk") - 1)
    )
    chained = edge.withColumn("_new", F.when(joins_prev, 0).otherwise(1)).withColumn(
        "_chain",
        F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    merged = chained.groupBy(*keys, "_chain").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).select(*keys, "start", "end")
    runs = inner.unionByName(merged)
    return runs.withColumn("length", (F.col("end") - F.col("start") + 1).cast("int"))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``n`` (rows up to and including this one) and ``running_sum`` of ``value`` per key.

    ``order`` must be unique within a key and integral.
    """
    keys = list(keys)
    d = df.withColumn("_blk", F.floor(F.col(order) / block).cast("long"))
    w = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    d = d.withColumn("_n", F.count(F.lit(1)).over(w)).withColumn("_s", F.sum(value).over(w))
    per_block = d.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_bn"), F.sum(value).alias("_bs"))
    wb = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys, "_blk",
        F.coalesce(F.sum("_bn").over(wb), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_bs").over(wb), F.lit(0.0)).alias("_os"),
    )
    out = d.join(offsets, [*keys, "_blk"])
    return out.withColumn("n", (F.col("_n") + F.col("_on")).cast("long")).withColumn(
        "running_sum", F.col("_s") + F.col("_os")
    ).drop("_blk", "_n", "_s", "_on", "_os")
