"""Allow or block web addresses: by listed rules where one fits, else by boosted trees that learn from the listed ones.

All work on the addresses is done in SQL expressions; only the trees are fitted outside Spark, on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.boosting import BoostedTrees, fit_trees
from ligandscape.llm.text import let, written

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ("length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_rate", "section_rate")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def with_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host``, its A-Z in lower case, and ``path`` of ``url``; both are empty for null and where ``://`` is missing."""
    part = lambda k: F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` (host and path) and ``verdict``; null if none does.

    Of equally long rules the one with the longer host wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a text; 0 for an empty one."""
    bits = lambda run: F.when(run > 0, run * F.log2(run)).otherwise(0.0)
    start = F.struct(F.lit("").alias("last"), F.lit(0.0).alias("run"), F.lit(0.0).alias("sum"))
    step = lambda s, c: F.when(s["last"] == c, F.struct(c.alias("last"), (s["run"] + 1).alias("run"), s["sum"].alias("sum"))).otherwise(
        F.struct(c.alias("last"), F.lit(1.0).alias("run"), (s["sum"] + bits(s["run"])).alias("sum")))
    size = F.length(text)
    runs = F.aggregate(F.array_sort(F.split(text, "")), start, step, lambda s: s["sum"] + bits(s["run"]))
    return F.when(size > 0, F.log2(size) - runs / size).otherwise(0.0)


def _lexical(parts: DataFrame) -> DataFrame:
    """``parts`` with the features that one address shows by itself, and the keys of its suffix statistics."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(F.regexp_replace(url, "[^0-9]+", ""))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    suffix = F.substring_index("host", ".", -1)
    return parts.withColumns({
        "length": F.length(url).cast("double"),
        "depth": (F.size(F.split(F.regexp_replace("path", "/+", "/"), "/")) - 1).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(digits, F.length(url)), F.lit(0.0)),
        "entropy": let(url, _entropy),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "suffix": suffix,
        "section": F.concat(suffix, F.regexp_extract("path", "^/[^/]*", 0)),
    })


def suffix_statistics(listed: DataFrame, least: int = 20) -> DataFrame:
    """How often addresses with one host suffix, or suffix and first directory, are blocked: ``key, listed, blocked``.

    All ``listed`` rows count. Keys with fewer than ``least`` rows say too little and are left out.
    """
    keys = listed.select(F.explode(F.array_distinct(F.array("suffix", "section"))).alias("key"), (F.col("verdict") == "block").alias("_b"))
    return keys.groupBy("key").agg(F.count("*").alias("listed"), F.count_if("_b").alias("blocked")).where(F.col("listed") >= least)


def _with_rates(lexical: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the block rates of suffix and section, 0.5 where nothing is known; a section without its own has its suffix's."""
    for name, unknown in (("suffix", F.lit(0.5)), ("section", F.col("suffix_rate"))):
        rate = statistics.select(F.col("key").alias(name), ((F.col("blocked") + 1) / (F.col("listed") + 2)).alias("_rate"))
        lexical = lexical.join(rate, name, "left").withColumn(f"{name}_rate", F.coalesce("_rate", unknown)).drop("_rate")
    return lexical


def fit_url_model(listed: DataFrame, statistics: DataFrame, most_listed: int = 20_000) -> BoostedTrees:
    """Trees from at most ``most_listed`` different listed addresses, chosen by hash. Without any, everything is allowed."""
    sample = listed.groupBy("url").agg(*[F.first(c).alias(c) for c in listed.columns if c != "url"])
    sample = sample.orderBy(F.xxhash64("url"), "url").limit(most_listed)
    rows = _with_rates(sample, statistics).select((F.col("verdict") == "block").cast("double"), *FEATURES).collect()
    if not rows:
        return BoostedTrees(FEATURES, -1.0)
    data = np.array([tuple(r) for r in rows])
    data = data[np.lexsort(data.T)]
    return fit_trees(data[:, 1:], data[:, 0] == 1, FEATURES)


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row: the verdict of the longest fitting ``rules``, else that of the trees.

    ``pages`` has ``page_id`` and ``url``; further columns are not read. Null
    and repeated ids and addresses each keep their row. A null address is judged
    as an empty one. Where no address fits a rule, all are allowed; where all
    fitting rules say the same, so do the trees. ``rules`` becomes one
    expression, so it is meant for hundreds of rules, not for millions.
    """
    parts = _lexical(with_parts(pages.select("page_id", "url"))).withColumn("_rule", fitting_rule(rules))
    listed = parts.where("_rule IS NOT NULL").withColumn("verdict", F.col("_rule.verdict")).drop("_rule", "page_id", "host", "path")
    statistics = written(suffix_statistics(listed))
    model = fit_url_model(listed, statistics)
    learned = F.when(F.expr(model.sql()) > 0, "block").otherwise("allow")
    return _with_rates(parts, statistics).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learned).alias("verdict"))
