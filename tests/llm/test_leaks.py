"""The leak search on invented items, planted with edits."""

from __future__ import annotations

import random

import pytest

from ligandscape.llm import leaks


def test_edited_items_are_found_and_prose_is_not(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 8))) for _ in range(n))
    items = [prose(rng.randrange(10, 70)) for _ in range(30)]
    rows, truth = [], {}
    for i in range(300):
        text = prose(rng.randrange(0, 80))
        if i % 3 == 0:
            k = rng.randrange(len(items))
            item = list(items[k])
            for _ in range(leaks.edit_budget(len(item))):
                place = rng.randrange(1, len(item) - 1)
                item[place : place + rng.randrange(2)] = rng.choice(["", "x"])
            text, truth[i] = f"{text}.\n{''.join(item).upper()} -- {prose(5)}", str(k)
        rows.append((i, text, "old"))
    rows += [(900, None, ""), (901, "", ""), (902, "é " * 300_000 + items[0], ""), (903, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "ab"), (0, items[0])], "item_id long, text string")
    for size in (4 << 20, 2_000):
        with pytest.warns(UserWarning, match="under 8 bytes are not searched: 99$"):
            found = leaks.find_leaks(docs, benchmark, size, least_bytes=8)
        got = {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect()}
        assert all(k in got[i] for i, k in truth.items())
        assert got[902] == {"0"} and not any(got[i] for i in got if i not in truth and i != 902)
    assert leaks.document_leaks(docs, benchmark.limit(0)).where("kept").count() == len(rows)
    assert leaks.document_leaks(docs.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = [(1, "Who wrote Emma?"), (2, "Jane Austen"), (3, "In which year did it appear?"), (4, "1815"), (5, "who wrote: EMMA"), (6, "?!")]
    texts = [
        "Quiz. Who  wrote 'Emma'", "jane austen", "Mary-Jane Austenite", "in which year did it apear", "Since 1815.", "who wrote", "Emma", "", None,
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    with pytest.warns(UserWarning, match="2 benchmark items under 8 bytes are not searched: [46], [46]$"):
        found = leaks.find_leaks(docs, benchmark, least_bytes=8)
    got = {r.doc_id: {(x.item_id, x.edits) for x in r.leaks} for r in found.collect()}
    assert {k: v for k, v in got.items() if v} == {0: {("1", 0), ("5", 0)}, 1: {("2", 0)}, 3: {("3", 1)}}
    with pytest.warns(UserWarning, match="1 benchmark items"):
        found = leaks.find_leaks(docs, benchmark)
    assert [r.doc_id for r in found.where("leaks.item_id = array('4')").collect()] == [4]
