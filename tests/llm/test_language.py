"""Language identification by held-out accuracy on made-up languages, and on odd texts."""

from __future__ import annotations

import random

from ligandscape.llm import language

SOUNDS = {"aa": ["ka", "to", "mi", "ru"], "bb": ["schl", "ung", "eit", "ver"], "cc": ["é", "oux", "ça", "ment"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_are_recognised_and_odd_ones_defined(spark):
    rng = random.Random(2)
    truth = {i: "aabbcc"[2 * (i % 3) :][:2] for i in range(600)}
    rows = [(i, sentence(rng, lang, rng.choice([3, 40])), lang) for i, lang in truth.items()]
    odd = [(900, None, "aa"), (901, "", "bb"), (902, "12 !?\n", "aa"), (903, "ñ", None), (904, sentence(rng, "bb", 400_000), None), (None, "kato", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string").withColumnRenamed("score", "lang")
    got = {r.doc_id: r for r in language.document_languages(docs).collect()}
    held = [i for i in truth if got[i].held_out]
    assert 100 < len(held) < 200
    assert sum(got[i].lang_pred == truth[i] for i in held) > 0.98 * len(held)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert not got[901].accepted and got[901].score == 0
    assert got[903].lang_pred in SOUNDS and got[904].lang_pred == "bb" and got[None].lang_pred == "aa"


def test_a_text_scores_the_same_alone_and_among_others(spark):
    import pyarrow as pa

    from ligandscape.llm.buffers import text_bytes

    rng = random.Random(3)
    texts = [sentence(rng, lang, 5) for lang in SOUNDS for _ in range(40)]
    model = language.train(texts, [lang for lang in SOUNDS for _ in range(40)])
    together = model.logits(*text_bytes(pa.array(texts)))
    alone = [model.logits(*text_bytes(pa.array([t])))[0] for t in texts]
    assert abs(together - alone).max() < 1e-9


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.document_languages(docs).count() == 1
    assert language.document_languages(docs.limit(0)).count() == 0
