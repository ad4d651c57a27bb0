"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from ligandscape.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced letter apart, by trying every place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    rows = {}
    for word, n in counts.items():
        others = sorted((-counts[w], w) for w in counts if near(word, w))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows[word] = (form, n, len(others), form and counts[form])
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return sorted((w, f or "", root(w), n, k, m or 0) for w, (f, n, k, m) in rows.items())


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abÀ") for _ in range(rng.randrange(5, 7))) for _ in range(120)] + ["colour", "color", "colours", "Colour"]
    weights = [2 ** rng.uniform(0, 8) for _ in words]
    texts = [" ".join(rng.choices(words, weights, k=60)) + rng.choice([".", "1-", "\n"]) for _ in range(200)]
    texts += [None, "", " 12 ", texts[0], "colour-COLOUR;" * 20, "aaaaa aaaaaa aaaaa aaaaaa aaaaa aaaaaa"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling.spelling_variants(docs).collect())
    assert got == expected(texts) and sum(bool(r[1]) for r in got) > 20 and any(r[1] and r[1] != r[2] for r in got)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 7)
    text = "abcdefghijklm nop,q  rst" * 5
    assert [w for piece in spelling._pieces(text) for w in piece] == re.findall("[a-z]+", text)
