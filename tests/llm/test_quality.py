"""Text statistics against a plain-Python count, and learned rules on separable rows."""

from __future__ import annotations

import random
import re

import numpy as np

from ligandscape.llm import quality


def counted(text):
    text = text or ""
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(tokens), sum(map(len, tokens)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered),
        len(lines), sum(not any(c.isalnum() for c in t) for t in tokens),
    )


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "a", "a a", "a a a a", "x\n x\nx\n\nx", "  \x1f|| é # 1", "\x0ba b\x0c c a b c "]
    texts += ["".join(rng.choice(["a", "b", "É", " ", " ", "\n", "|", "*"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS n_words")
    for row in quality.text_statistics(docs).collect():
        assert tuple(row[1:]) == counted(texts[row.doc_id]), texts[row.doc_id]


def test_rules_separate_bad_rows_and_read_as_expressions(spark):
    rng = np.random.default_rng(0)
    x = rng.random((900, len(quality.FEATURES)))
    bad = ((x[:, 1] > 0.8) & (x[:, 3] <= 0.5)) | (x[:, 5] > 0.95)
    rules = quality.learn_rules(x, bad)
    caught = np.any([r.holds(x) for r in rules], axis=0)
    assert (caught & bad).sum() > 0.8 * bad.sum() and (caught & ~bad).sum() < 0.03 * len(x)
    assert quality.learn_rules(x, np.zeros(900, bool)) == [] == quality.learn_rules(x[:0], bad[:0])


def test_symbol_junk_is_dropped_and_prose_kept(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    texts = [" ".join(word() + ("###" if i % 5 == 0 else "") for _ in range(80)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(400, None), (None, texts[1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(3, None), (None, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judged_documents(docs, labels).collect()}
    assert all(got[i].kept == (i % 5 > 0) for i in range(400))
    assert got[400].base_failed and not got[400].kept and got[None].kept
    assert quality.judged_documents(docs, labels.limit(0)).where("kept").count() == 401
