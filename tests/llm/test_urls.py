"""Rules against a plain loop, features against plain counts, and held-out accuracy of the learned verdicts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from ligandscape.llm import boosting, urls
from ligandscape.llm.urls import Rule

RULES = [Rule("allow", "test", "/"), Rule("block", "ads.test", "/"), Rule("allow", "good.ads.test", "/a"), Rule("block", "org", "")]
ODD = [None, "", "no scheme", "http://", "HTTP://Ads.Test", "http://ads.test/", "http://xads.test/", "x://GOOD.ads.test/ab?c#d", "://org",
       "http://é.org?x=http://ads.test/", "http://test?/a", "http://a\nb.test/c\nd", "http://ads.test//" + "a" * 100_000]


def judged(url):
    """Host, path and rule by string search."""
    _, found, rest = (url or "").partition("://")
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, tail = rest[:end], rest[end:]
    host = "".join(c.lower() if c < "\x7f" else c for c in host)
    path = tail[: min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [r for r in RULES if found and (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_equal_a_plain_loop(spark):
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(ODD)], "page_id long, url string, host string, suffix string")
    got = urls.judge_urls(pages, RULES).collect()
    expected = []
    for i, url in enumerate(ODD):
        host, path, rule = judged(url)
        expected.append((i // 2, host, path, rule and rule.host + rule.path))
        assert rule is None or (*expected[-1], rule.verdict) in map(tuple, got)
    key = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r[:4]) for r in got), key=key) == sorted(expected, key=key)
    assert urls.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, []).collect()} == {"allow"}


def test_features_equal_plain_counts(spark):
    texts = ["http://a.b.test/x//y/1?p=1&q=22#&z", "aabbb", "", "é://é/%20", "http://h.test?a"]
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, url string")
    for row in urls._lexical(urls.with_parts(pages)).collect():
        text = texts[row.page_id]
        shares = [n / len(text) for n in Counter(text).values()]
        assert math.isclose(row.entropy, -sum(p * math.log2(p) for p in shares), abs_tol=1e-9)
        assert row.length == len(text) and row.digit_ratio == (sum(c in "0123456789" for c in text) / len(text) if text else 0)
    first = urls._lexical(urls.with_parts(pages)).where("page_id = 0").first()
    assert (first.depth, first.parameters, first.host_labels, first.suffix, first.section) == (3, 2, 3, "test", "test/x")


def test_verdicts_of_unlisted_addresses_follow_the_listed_ones(spark):
    """Addresses made up for the test: long ones with many digits are bad everywhere, but only those of two hosts are listed."""
    rng = random.Random(5)
    word = lambda n, letters="abcdefgh": "".join(rng.choice(letters) for _ in range(n))
    rows, bad = [], {}
    for i in range(3000):
        bad[i] = rng.random() < 0.4
        host = rng.choice(["bad.listed.test" if bad[i] else "good.listed.test", f"{word(6)}.other.test"])
        rows.append((i, f"http://{host}/" + (word(30, "0123456789ab") + "?a=1&b=2" if bad[i] else word(12))))
    rules = [Rule("block", "bad.listed.test", "/"), Rule("allow", "good.listed.test", "/")]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule IS NULL").collect()
    assert len(got) > 1000 and np.mean([(r.verdict == "block") == bad[r.page_id] for r in got]) > 0.98


def test_trees_learn_and_equal_their_expression(spark):
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2)).round(3)
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)
    model = boosting.fit_trees(x[:1500], y[:1500], ("a", "b"))
    odds = model.log_odds(x[1500:])
    assert ((odds > 0) == y[1500:]).mean() > 0.97
    table = spark.createDataFrame([tuple(map(float, r)) for r in x[1500:]], "a double, b double")
    assert np.allclose([r[0] for r in table.selectExpr(model.sql()).collect()], odds)
    assert boosting.fit_trees(x[:5], np.ones(5, bool), ("a", "b")).trees == []
