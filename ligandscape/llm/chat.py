"""Render multi-party dialogues once from the perspective of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Speakers that give instructions and take no perspective of their own.
INSTRUCTORS = ("system",)
#: Bytes of a dialogue that one text may hold.
PART_BYTES = 8 << 20
#: Bytes of the marks around a turn, at most.
_MARKS = 48
#: Turns whose places are added up together, so that the work doesn't grow with the square of their number.
_RUN = 256


def _in_parts(clean: DataFrame, part_bytes: int) -> DataFrame:
    """The turns with their ``part``; system turns also in every later part of their dialogue.

    Only dialogues over ``part_bytes`` have cuts, so there is at most about one for each ``part_bytes`` of all text.
    """
    size = F.sum(F.octet_length("said").cast("long") + F.octet_length("speaker") + _MARKS)
    before = F.sum("size").over(Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cuts = (
        clean.groupBy("conv_id", "turn").agg(size.alias("size"))
        .select("conv_id", "turn", F.floor(before / part_bytes).alias("stretch")).where("stretch > 0")
        .groupBy("conv_id", "stretch").agg(F.min("turn").alias("turn")).groupBy("conv_id").agg(F.collect_list("turn").alias("cuts"))
    )
    count = lambda of: F.when(F.col("cuts").isNull(), 0).otherwise(F.size(of))
    part, last = count(F.filter("cuts", lambda cut: cut <= F.col("t.turn"))), count(F.col("cuts"))
    return (
        clean.alias("t").join(F.broadcast(cuts).alias("c"), F.col("t.conv_id").eqNullSafe(F.col("c.conv_id")), "left")
        .select("t.*", F.explode(F.sequence(part, F.when(F.col("speaker").isin(*INSTRUCTORS), last).otherwise(part))).alias("part"))
    )


def rotate_perspectives(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One training text for each participant of each dialogue, with the characters to learn from.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    In the text of a participant, their own turns carry the role ``assistant``,
    turns of others the role ``user`` and the speaker's name, and system turns
    the role ``system``. ``train_spans`` lists the character ranges (from 0, end
    exclusive) of what the participant says, the closing tag included.

    Returns conv_id, participant, part, n_turns, text, train_spans. A dialogue
    is one text, part 0. Only one of more than ``part_bytes`` is split between turn numbers, into parts of
    about that size, so that it doesn't have to fit into one task; every later part begins with all
    system turns before it, which ``n_turns`` counts too. Null texts count
    as empty, a null speaker as ``unknown``, turns without a number come last.
    Turns that share a number are ordered by speaker and text; repeated rows stay. Opening marks inside a text are
    broken up so that it can't forge a turn.
    """
    clean = turns.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("late"), "turn").alias("turn"),
        F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\r\n<>|]", "_").alias("speaker"),
        F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    )
    speakers = (
        clean.where(~F.col("speaker").isin(*INSTRUCTORS)).select("conv_id", F.col("speaker").alias("participant")).distinct()
    )
    parts = _in_parts(clean, part_bytes).groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "said"))).alias("turns")
    )
    own = lambda t: t["speaker"] == F.col("participant")
    head = lambda t: F.when(own(t), F.lit("assistant")).when(t["speaker"].isin(*INSTRUCTORS), t["speaker"]).otherwise(
        F.concat(F.lit("user name="), t["speaker"])
    )
    message = lambda t: F.struct(
        own(t).alias("own"),
        F.concat(F.lit("<|im_start|>"), head(t), F.lit("\n")).alias("head"),
        F.concat(t["said"], F.lit("<|im_end|>\n")).alias("body"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def advance(done, m):
        start = done["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(m["own"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def shifted(done, run):
        moved = F.transform(run["spans"], lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end")))
        return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["runs"], F.array(moved)).alias("runs"))

    first = F.sequence(F.lit(1), F.size("messages"), F.lit(_RUN))
    runs = F.transform(first, lambda k: F.aggregate(F.slice("messages", k, _RUN), empty, advance))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("runs"))
    return (
        parts.alias("p").join(speakers.alias("s"), F.col("p.conv_id").eqNullSafe(F.col("s.conv_id")))
        .select("p.conv_id", "participant", "part", F.transform("turns", message).alias("messages"))
        .select(
            "conv_id", "participant", "part", F.size("messages").alias("n_turns"),
            F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
            F.flatten(F.aggregate(runs, none, shifted)["runs"]).alias("train_spans"),
        )
    )
