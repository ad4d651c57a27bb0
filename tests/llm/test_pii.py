"""Pattern spans against the plain regular expressions, and the tagger on held-out text. All personal data is made up."""

from __future__ import annotations

import random
import re

from ligandscape.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_spans_equal_the_plain_patterns():
    rng = random.Random(6)
    parts = ["a", "b.c", "@", ".", "-", " ", "4111 1111 1111 1111", "1.2.3.4", "256", "+1 (212) 555-0100", "é", "_", "x@y.z", "0"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if pii.valid(k, m[0])]
        assert pii.pattern_spans(text) == want, text


def sample(rng, plus="+"):
    words = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(5)) for _ in range(4))
    number = f"{plus}{rng.randrange(1, 9)} ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    return f"{words()} {number} {words()}", number


def test_the_tagger_adds_what_patterns_miss_and_masks_it(spark):
    rng = random.Random(7)
    rows = [(i, sample(rng)[0] if i % 2 else f"item {rng.randrange(10, 99)} of {sample(rng)[0][:20]}") for i in range(400)]
    held = {1000 + i: sample(rng, "") for i in range(60)}
    odd = [(2000, None), (2001, ""), (2002, "no " * 300_000 + "a.b@c.de"), (2003, "7" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = pii.fit_tagger(docs)
    new = spark.createDataFrame([(i, t) for i, (t, _) in held.items()] + odd, "doc_id long, text string").selectExpr("*", "1 AS spans")
    got = {r.doc_id: r for r in pii.find_personal_data(new, tagger).collect()}
    right = sum(f"phone:{t.index(n)}:{t.index(n) + len(n)}" == got[i].spans for i, (t, n) in held.items())
    assert right > 0.8 * len(held)
    assert got[2000].spans == got[2001].spans == "" and got[2002].base_spans == "email:900000:900008"
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(new, tagger).collect()}
    assert masked[2000] is None and masked[2002].endswith("no <email>")
    assert pii.document_personal_data(docs.limit(0)).count() == 0


def test_addresses_written_past_the_patterns_are_found_away_from_digits(spark):
    rng = random.Random(9)
    word = lambda n=5: "".join(rng.choice("aeinrst") for _ in range(n))
    prose = lambda n: " ".join(word() for _ in range(n))
    address = lambda at, dot=".": f"{word()}.{word(rng.randrange(4, 15))}{at}{word(7)}{dot}{rng.choice(['com', 'org', 'net'])}"
    rows = [(i, f"{prose(6)} {address('@')} {prose(6)}" if i % 2 else f"{prose(6)} {rng.randrange(10, 99)} {prose(6)}") for i in range(800)]
    tagger = pii.fit_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    for at, dot in (("(at)", "."), ("@", "")):
        held = [address(at, dot) for _ in range(60)]
        texts = [f"{prose(30)} {a} {prose(30)}" for a in held]
        _, every = pii.personal_spans(texts, tagger)
        right = sum([("email", t.index(a), t.index(a) + len(a))] == found for t, a, found in zip(texts, held, every, strict=True))
        assert right > 0.8 * len(held), (at, right)
    assert not any(pii.personal_spans([prose(20) + " (at) " + prose(20) for _ in range(20)], tagger)[1])


def test_an_address_cut_by_a_window_is_completed():
    text = "to maria.example(at)institute-of-tests.example.org. Thanks"
    whole = (3, text.index(". Thanks"))
    assert pii.trimmed("email", text, 9, 30) == pii.trimmed("email", text, *whole) == [whole]
