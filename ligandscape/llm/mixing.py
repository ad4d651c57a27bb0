"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served again from
the start when it runs out. A queue with target ``t`` is served at rate ``t``,
so a document leaves at virtual time (words queued up to its end) / ``t``.
Sorting all documents by that finish time interleaves the sources in
proportion to their targets, and the budget, the sum of all targets, is used up
exactly at virtual time 1: the mix is what has been served by then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ligandscape.llm.text import SPACES, word_count, written
from ligandscape.session import work_dir

#: Rows of one source whose running total is computed in one task.
ROWS_PER_SLICE = 20_000


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (3.0, 1.0, 2.0), budget: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """``totals`` (source, source_size, ...) with the ``target`` words of each source.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``budget`` times all words. A share above ``most_repeats`` times the
    source's size stops there and the excess goes to the others by weight. In
    order of size per weight the sources that stop come first, so the rate of
    the rest follows from running sums. Empty sources get 0.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(everywhere) - 1) % len(weights)
    table = F.array(*[F.lit(float(w)) for w in weights])
    by_room = Window.orderBy("_room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    cap = F.col("source_size") * float(most_repeats)
    left = F.sum("source_size").over(whole) * budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    heavy = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    return (
        totals.withColumn("_weight", F.get(table, place))
        .withColumn("_room", cap / F.col("_weight"))
        .withColumn("_rate", left / heavy)
        .withColumn("_rate", F.max(F.when(F.col("_rate") <= F.col("_room"), F.col("_rate"))).over(whole))
        .withColumn("target", F.least(cap, F.coalesce(F.col("_rate") * F.col("_weight"), cap)))
        .drop("_weight", "_room", "_rate")
    )


def fair_schedule(
    docs: DataFrame,
    id_column: str = "doc_id",
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    most_repeats: int = 2,
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document with the share of it that the mix takes.

    Needs ``id_column``, ``source`` and ``text``. Returns the id, ``source``,
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words taken,
    repeats counted) and ``finish_time`` (virtual time at which its first copy
    has been served; null for an empty source), and the columns named in ``keep``. Null and empty texts have size
    0. Repeated rows and ids are separate documents. Order depends on the id
    and the seed alone, so reruns agree.

    Running totals are taken per slice of a source and shifted by the totals of
    earlier slices, so a source with most of the corpus spreads over many tasks.
    """
    work_dir(docs.sparkSession)
    at = F.shiftrightunsigned(F.xxhash64(F.col(id_column).cast("string"), F.lit(seed)), 11) / F.lit(float(1 << 53))
    sizes = docs.select(
        F.col(id_column), *keep, F.col("source"), word_count(F.col("text")).alias("size"), at.alias("_at")
    ).checkpoint()
    totals = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows")),
        weights, budget, most_repeats,
    ).withColumn("_slices", F.ceil(F.col("_rows") / ROWS_PER_SLICE)).drop("_rows")
    same_source = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    placed = (
        sizes.alias("d").join(totals.alias("t"), same_source("d", "t"))
        .select("d.*", "source_size", "target", F.floor(F.col("_at") * F.col("_slices")).alias("_slice"))
    )
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("source", "_slice").agg(F.sum("size").alias("_sum"))
        .select("source", "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    )
    inside = Window.partitionBy("source", "_slice").orderBy("_at", F.col(id_column), "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.col("_base") + F.col("_inside")
    served = lambda copy: F.greatest(
        F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - copy * F.col("source_size") - F.col("_start"))
    )
    return (
        placed.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("p")
        .join(slices.alias("s"), same_source("p", "s") & (F.col("p._slice") == F.col("s._slice")))
        .select("p.*", start.alias("_start"))
        .select(
            id_column, *keep, "source", "size", "source_size", "target",
            sum((served(copy) for copy in range(1, most_repeats)), served(0)).alias("taken"),
            F.try_divide(F.col("_start") + F.col("size"), F.col("target")).alias("finish_time"),
        )
    )


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """The schedule of a corpus, globally sorted into the order in which documents are served."""
    return fair_schedule(docs).orderBy("finish_time", "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish_time"
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself, in training order: the columns of ``docs``, ``copy`` and ``finish_time``.

    A document taken twice gives two rows. The document during which a source
    reaches its target is cut after the words still due. Rows are written out
    by finish time over the whole mix. Documents without words are left out.
    Every row counts as a document of its own, also where ids are null or repeated:
    the rows are numbered and written first, and the numbers tell them apart.
    """
    docs = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    served = fair_schedule(docs, keep=("_row",), **options).where("taken > 0").withColumn("copy", F.explode(copies)).select(
        "_row", "copy",
        F.struct("size", F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).alias("due")).alias("_mix"),
        (F.col("finish_time") + (F.col("copy") - 1) * F.col("source_size") / F.col("target")).alias("finish_time"),
    )
    pieces = F.regexp_extract_all("text", F.lit(SPACES.replace("+", "*") + SPACES.replace("[", "[^")), F.lit(0))
    cut = F.array_join(F.slice(pieces, 1, F.col("_mix.due").cast("int")), "")
    return (
        docs.drop("copy", "finish_time").join(served, "_row")
        .withColumn("text", F.when(F.col("_mix.due") >= F.col("_mix.size"), F.col("text")).otherwise(cut))
        .drop("_row", "_mix").orderBy("finish_time", "doc_id", "copy")
    )
