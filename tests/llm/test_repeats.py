"""Suffix arrays against sorting, and removed passages against a plain search."""

from __future__ import annotations

import random

import pytest

from ligandscape.llm import repeats
from ligandscape.llm.suffixes import suffix_array


def test_suffix_array_equals_sorting():
    rng = random.Random(4)
    texts = [bytes(rng.choices(b"abc"[: rng.randrange(1, 4)], k=rng.randrange(40))) for _ in range(2_000)]
    for text in [b"", b"banana", *texts]:
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plainly_removed(rows, length=50):
    """(id, spans, kept bytes) of every row."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            passage = data[at : at + length]
            first[passage] = min(first.get(passage, order(i)), order(i))
    result = []
    for i, text in rows:
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - length + 1):
            if first[data[at : at + length]] < order(i):
                gone.update(range(at, at + length))
        spans = [(b, min(e for e in range(b, len(data) + 1) if e not in gone)) for b in sorted(gone) if b - 1 not in gone]
        result.append((i, spans, bytes(c for at, c in enumerate(data) if at not in gone)))
    return sorted(result, key=str)


def corpus():
    """Made-up texts with shared passages, edited copies, runs of one letter, repeated ids and nulls."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé漢", k=rng.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    line, rows = prose(20), []
    for i in range(60):
        text = prose(rng.randrange(60))
        if i % 3 == 0:
            text = f"{text}{line}{prose(3)}"
        if i % 4 == 0 and rows:
            base = list(rng.choice(rows)[1])
            for _ in range(2):
                base.insert(rng.randrange(len(base) + 1), "x")
            text = "".join(base) + text
        rows.append((i * 37 % 101 - 20, text))
    rows += [rows[5], (rows[7][0], rows[8][1]), (300, None), (301, ""), (302, "a" * 300), (303, "a" * 49), (304, "b" + "a" * 50), (None, rows[3][1]), (None, None)]
    return rows


@pytest.mark.parametrize(("group_bytes", "few"), [(1 << 17, 64), (600, 3), (0, 64)])
def test_removed_bytes_equal_plain_search(spark, monkeypatch, group_bytes, few):
    monkeypatch.setattr(repeats, "FEW", few)
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "'v' AS kept", "2 AS hub")
    got = [(r.doc_id, [tuple(s) for s in r.removed], bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == plainly_removed(rows)


def test_large_group_is_split_where_passages_differ(spark):
    """A made-up line in many documents, with other words around it, is compared in groups of bounded size, not once for each passage."""
    rng = random.Random(3)
    around = lambda: bytes(rng.choices(range(97, 123), k=30))
    line = b"a line that all of them have in common"
    pieces = [(1, bytes([k]), k, around() + line + around()) for k in range(40)]
    parts = repeats._cut_again(spark.createDataFrame(pieces, "hub long, mark binary, doc long, piece binary"), 50, 20).collect()
    passages = sum(len(piece) - 49 for *_, piece in pieces)
    assert len(parts) < passages / 5
    covered = {(r.doc, bytes(r.piece)[k : k + 50]) for r in parts for k in range(len(r.piece) - 49)}
    assert covered == {(doc, piece[k : k + 50]) for *_, doc, piece in pieces for k in range(len(piece) - 49)}


def test_empty_table(spark):
    assert repeats.repeat_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
