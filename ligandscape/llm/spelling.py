"""Find spelling variants among the words of a corpus: words that differ by one inserted, deleted or replaced letter.

The letters of a word are a multiset, so a binary vector over pairs of letter
and occurrence. One replaced letter changes two of its bits, one inserted or
deleted letter changes one. The bits are partitioned into ``PARTS`` parts; as
changes touch few parts, two near words agree on all bits of the other parts
for some choice of these, and that choice is an exact signature. Since the change
is at one place, near words also share the letters of one half, which
is part of the signature. Words with an equal signature are joined, and their edit distance decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.text import written
from ligandscape.session import ship_package

PARTS = 3
_RUN = re.compile("[a-zÀ-ÿ]+")
_END = re.compile("[^a-zÀ-ÿ]")
_PIECE = 1 << 20
_MOST_HELD = 400_000


def _pieces(text: str) -> Iterator[list[str]]:
    """All letter runs of a text, in lists of about ``_PIECE`` characters together."""
    at = 0
    while at < len(text):
        stop = _END.search(text, at + _PIECE)
        end = stop.end() if stop else len(text)
        yield _RUN.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word, n`` for the words of all whole texts: runs of letters, with A-Z in lower case.

    Only words of at least ``least_length`` letters found at least
    ``least_count`` times in all are returned. Null texts have no words. Tasks
    add up what they read before the shuffle.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= least_length]
            counts.clear()
            return pa.record_batch([pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                for runs in _pieces((text.as_py() or "").encode().lower().decode()):
                    counts.update(runs)
                    if len(counts) > _MOST_HELD:
                        yield found()
        yield found()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


@lru_cache(maxsize=1 << 16)
def _bit(letter: str, occurrence: int) -> tuple[int, int]:
    """The part that one bit of the letter vector belongs to, and a hash of the bit."""
    value = (crc32(f"{letter}{occurrence}".encode()) + 1) * 0x9E3779B97F4A7C15 % (1 << 61)
    return (value >> 32) % PARTS, value


#: For each side the parts that stay the same: all but two where a letter is replaced, all but one where it is inserted.
_SAME = tuple(tuple(combinations(range(PARTS), PARTS - changed)) for changed in (2, 1, 1))


def _signatures(word: str) -> Iterator[tuple[int, int]]:
    """(signature, side) of a word: side 0 meets 0, words of equal length; 1 meets 2, the shorter and the longer of two words.

    Python hashes tuples of numbers alike in every process.
    """
    parts, length = [0] * PARTS, len(word)
    for i, letter in enumerate(word):
        part, value = _bit(letter, word.count(letter, 0, i))
        parts[part] += value
    for side, same in enumerate(_SAME):
        shorter = length - (side == 2)
        half = shorter // 2
        for k, letters in enumerate((word[:half], word[length - shorter + half :])):
            start = (side > 0, shorter, k, crc32(letters.encode()))
            for i, chosen in enumerate(same):
                yield hash((*start, i, *[parts[j] for j in chosen])), side


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of words, in both directions, that one inserted, deleted or replaced letter tells apart: ``word, other, n_other``.

    ``counts`` has different words and their ``n``.
    """
    ship_package(counts.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 4096):
                part = batch.slice(first, 4096)
                rows = [(i, *s) for i, word in enumerate(part["word"].to_pylist()) for s in _signatures(word)]
                at, value, side = (list(x) for x in zip(*rows, strict=True)) if rows else ([], [], [])
                taken = part.take(pa.array(at, pa.int64()))
                yield pa.record_batch(
                    [taken["word"], taken["n"], pa.array(value, pa.int64()), pa.array(side, pa.int8())], ["word", "n", "signature", "side"])

    signed = written(counts.mapInArrow(sign, "word string, n long, signature long, side byte"))
    left = signed.where("side < 2").selectExpr("signature", "side AS side_a", "word AS a", "n AS n_a")
    right = signed.where("side <> 1").selectExpr("signature", "side AS side_b", "word AS b", "n AS n_b")
    found = left.join(right, "signature").where(
        ((F.col("side_b") == 2) & (F.col("side_a") == 1) | (F.col("side_b") == 0) & (F.col("side_a") == 0) & (F.col("a") < F.col("b")))
        & (F.levenshtein("a", "b", 1) == 1)
    )
    pairs = found.groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("n_b").alias("n_other")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("n_a").alias("n_other")))
    return pairs.select(F.inline(both))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each chain of forms. A chain has no ring, since its counts grow.

    Every round joins the table with itself and doubles how far it sees.
    """
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = written(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")))
        roots = longer.drop("_moved")
        if longer.where("_moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """The frequent words of ``docs`` with their usual spelling: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (of equally frequent ones the first
    by code points) where it is at least ``times`` times as frequent as the
    word, else null. ``root`` follows the forms to the last one and is the word itself without
    any. ``n_near`` counts all near words. Only ``text`` is read, whole;
    repeated rows count each time, null texts and empty tables have no words.
    """
    counts = written(word_counts(docs, least_length, least_count))
    best = F.min(F.struct((-F.col("n_other")).alias("n"), F.col("other").alias("word")))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    usual = -F.col("_best.n") >= times * F.col("n")
    judged = written(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("_best.word")).alias("form"), F.when(usual, -F.col("_best.n")).alias("form_n"),
    ))
    roots = _last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
