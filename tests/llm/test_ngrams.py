"""Model scores against counts and probabilities worked out by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import isclose, log10

from ligandscape.llm import ngrams


def test_scores_equal_brute_force_however_blocks_are_cut(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "A a\ta"] + [" ".join(rng.choices(["a", "B", "b", "é", "of the", "x\x0by"], k=rng.randrange(30))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, i % 5 == 2) for i, t in enumerate(texts)] + [(3, texts[3], False), (None, "a", True)],
                                 "doc_id long, text string, held_out boolean")
    rows = docs.collect()
    tokens = lambda t: re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    one, two, context = Counter(), Counter(), Counter()
    for r in rows:
        if not r.held_out:
            t = tokens(r.text)
            one.update(t)
            two.update(zip(["<s>", *t], t))
            context.update(["<s>", *t[:-1]])
    n, v = sum(one.values()), len(one)
    want = []
    for r in rows:
        t = tokens(r.text)
        root = [(one[w] + 1) / (n + v + 1) for w in t]
        full = [(two[h, w] + 4 * p) / (context[h] + 4) for h, w, p in zip(["<s>", *t], t, root)]
        want.append((str(r.doc_id), r.held_out, len(t), sum(one[w] > 0 for w in t), n, sum(map(log10, root)), sum(map(log10, full))))
    for size in (8 << 20, 300):
        got = sorted((str(r[0]), *r[1:]) for r in ngrams.score_texts(docs, block_bytes=size).collect())
        assert len(got) == len(want)
        for a, b in zip(got, sorted(want)):
            assert a[:5] == b[:5] and isclose(a[5], b[5], rel_tol=1e-9) and isclose(a[6], b[6], rel_tol=1e-9)
    assert ngrams.document_scores(docs.limit(0)).count() == 0
