"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from ligandscape.llm import minhash
from ligandscape.llm.components import connected_components


def exact_groups(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in texts}
    for _ in texts:
        before = dict(group)
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            return {i: (len(sets[i]), group[i]) for i in texts}


def corpus(seed=1):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aAbcdé") for _ in range(rng.randrange(1, 6)))
    texts = {}
    for g in range(12):
        base = [word() for _ in range(rng.choice([1, 2, 3, 30, 90]))]
        for _ in range(rng.choice([1, 2, 14])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts[len(texts) * 7 % 997] = rng.choice([" ", "\n", "\x0b "]).join(copy)
    return texts | {500: None, 501: "", 502: " \n", 503: "A b", 504: "a\tB"}


def test_groups_equal_brute_force(spark, monkeypatch):
    texts = corpus()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 AS id", "'k' AS kept")
    for block in (3,):
        monkeypatch.setattr(minhash, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, 3, 85).collect()}
        assert got == exact_groups(texts, 3, 85)


def test_one_of_each_group_stays(spark):
    rows = [(3, "x y z"), (1, "X y  z"), (1, "X y  z"), (2, "other"), (None, "x y z"), (4, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(minhash.deduplicate(docs).collect(), key=str) == sorted([rows[i] for i in (1, 3, 4, 5, 6)], key=str)
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_keep_their_own_links(spark):
    one, two = [" ".join(f"{c}{k}" for k in range(60)) for c in "pq"]
    rows = [(5, one), (5, two), (2, one + " x"), (7, two + " x"), (8, one + " y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [(2, 2, True), (5, 2, False), (5, 5, True), (7, 5, False), (8, 2, False)]
    assert sorted(minhash.deduplicate(docs).collect()) == [rows[2], rows[1]]


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(70)] + [(90, 80), (80, 80)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == {i: 0 for i in range(71)} | {80: 80, 90: 80}


def test_texts_are_shuffled_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (2, "d e f", "y")], "doc_id long, text string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = minhash.deduplicate(docs)
        kept.explain()
        plan = capsys.readouterr().out
        assert sorted(map(tuple, kept.collect())) == [(1, "a b c", "x"), (2, "d e f", "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" in plan
    assert not re.search(r"hashpartitioning\([^)]*text#", plan)
