"""Keep or drop documents by a learned, readable list of threshold rules on text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.text import SPACES, let, words

#: What the rules may look at, as expressions over the columns of ``text_statistics``.
FEATURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "line_words": "try_divide(n_words, n_lines)",
    "bare_words": "try_divide(n_bare_words, n_words)",
    "n_words": "n_words",
}


def _covered_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more; all occurrences count."""
    windows = F.slice(
        F.transform(tokens, lambda w, i: F.struct(
            F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0)),
    )
    near = lambda ranked, j: F.coalesce(F.get(ranked, j)["h"], F.lit(None).cast("long"))
    repeated = let(F.sort_array(windows), lambda ranked: F.sort_array(F.transform(
        F.filter(ranked, lambda g, j: g["h"].eqNullSafe(near(ranked, j - 1)) | g["h"].eqNullSafe(near(ranked, j + 1))),
        lambda g: g["i"])))
    reach = let(repeated, lambda at: F.transform(at, lambda i, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1) - i, F.lit(3)))))
    return F.aggregate(reach, F.lit(0), lambda a, b: a + b).cast("long")


def text_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts of every whole text; null and empty texts have zeros.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that repeat an earlier
    line), ``n_repeat_words`` (words in three-word windows found twice or more),
    ``n_lines`` (lines with a word) and ``n_bare_words`` (words without a letter or digit).
    """
    text = F.coalesce("text", F.lit(""))
    only = lambda kept: F.length(F.regexp_replace(text, kept, "")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACES.replace("[", "[^")))
    counts = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _covered_words(w).alias("n_repeat_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    bare = F.size(F.split(text, r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}\p{N}]++(?![^\x20\x09-\x0D])")) - 1
    return docs.select(
        id_column, counts.alias("_w"), by_line.alias("_l"), only(SPACES).alias("word_chars"),
        only(r"[^#*$%&|<>]+").alias("n_symbols"), bare.cast("long").alias("n_bare_words"),
    ).select(
        id_column, "_w.n_words", "word_chars", "n_symbols", "_l.n_dup_lines", "_w.n_repeat_words", "_l.n_lines", "n_bare_words"
    )


@dataclass(frozen=True)
class Rule:
    """A conjunction of (feature, is_upper_bound, threshold); all must hold."""

    tests: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        held = F.lit(True)
        for name, upper, value in self.tests:
            feature = F.coalesce(F.expr(FEATURES[name]), F.lit(0.0))
            held = held & ((feature <= value) if upper else (feature > value))
        return held

    def holds(self, x: np.ndarray) -> np.ndarray:
        names = list(FEATURES)
        held = np.ones(len(x), bool)
        for name, upper, value in self.tests:
            held &= (x[:, names.index(name)] <= value) == upper
        return held


def _grow(x: np.ndarray, bad: np.ndarray, cuts: list[np.ndarray]) -> Rule:
    """Add the test with the best information gain until the rule covers bad rows only."""
    tests: list[tuple[str, bool, float]] = []
    held = np.ones(len(x), bool)
    while (held & ~bad).any() and len(tests) < 5:
        p, n = (held & bad).sum(), (held & ~bad).sum()
        best, choice = 1e-9, None
        for k, name in enumerate(FEATURES):
            for cut in cuts[k]:
                for upper in (True, False):
                    now = held & ((x[:, k] <= cut) == upper)
                    pos = (now & bad).sum()
                    if pos:
                        gain = pos * (np.log2(pos / now.sum()) - np.log2(p / (p + n)))
                        if gain > best:
                            best, choice = gain, (name, upper, float(cut))
        if choice is None:
            break
        tests.append(choice)
        held = Rule(tuple(tests)).holds(x)
    return Rule(tuple(tests))


def learn_rules(
    x: np.ndarray, bad: np.ndarray, precision: float = 0.9, least_rows: int = 5, most_rules: int = 16, seed: int = 3
) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the rest, remove what it covers, repeat.

    Stops when a rule is right on fewer than ``precision`` of the rows it
    covers in either part, or covers fewer than ``least_rows`` bad rows.
    """
    rules: list[Rule] = []
    part = np.random.default_rng(seed).random(len(x)) < 2 / 3
    left = np.ones(len(x), bool)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) if len(x) else column for column in x.T]
    while len(rules) < most_rules and (left & bad & part).sum() >= least_rows:
        rule = _grow(x[left & part], bad[left & part], cuts)
        test_x, test_bad = x[left & ~part], bad[left & ~part]

        def worth(r: Rule) -> float:
            held = r.holds(test_x)
            return ((held & test_bad).sum() - (held & ~test_bad).sum()) / max(1, held.sum())

        shorter = [Rule(rule.tests[:k]) for k in range(len(rule.tests), 0, -1)]
        rule = max(shorter, key=worth, default=rule)
        held = rule.holds(x) & left
        right = min((held & bad & p).sum() / max(1, (held & p).sum()) for p in (part, ~part))
        if not rule.tests or right < precision or (held & bad).sum() < least_rows:
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = 8_000, precision: float = 0.9) -> list[Rule]:
    """Rules for low quality from at most ``most_labelled`` labelled documents, chosen by hash of the id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    left out). Without labels of both kinds there are no rules and every document stays.
    """
    chosen = (
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    rows = (
        text_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", *[F.coalesce(F.expr(e), F.lit(0.0)).cast("double") for e in FEATURES.values()])
        .collect()
    )
    data = np.array([tuple(r) for r in rows], float).reshape(len(rows), 1 + len(FEATURES))
    return learn_rules(data[:, 1:], data[:, 0] == 0, precision)


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``rule``, the number of the first rule that holds (null: none), and ``kept``."""
    first = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        first = F.when(rule.column(), F.lit(k)).otherwise(first)
    return statistics.withColumn("rule", first).withColumn("kept", F.col("rule").isNull())


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict per document; short and highly repetitive texts fail before any learned rule."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_rules(text_statistics(docs), fit_rules(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rule",
    )
