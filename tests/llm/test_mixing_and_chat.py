"""The source mix against worked targets and its own budget; dialogue rotation on invented turns."""

from __future__ import annotations

from ligandscape.llm import chat, mixing


def corpus(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target string, size int")


def test_targets_stop_at_twice_the_source_and_the_mix_meets_them(spark):
    rows = [(i, "a", "w " * 10, "x", 1) for i in range(50)] + [(100 + i, "b", "v\tv", "x", 1) for i in range(400)]
    rows += [(900 + i, None, "u u u u", "x", 1) for i in range(100)] + [(1200, "b", None, "x", 1), (1201, "empty", " \n", "x", 1)]
    got = mixing.fair_schedule(corpus(spark, rows)).collect()
    # sizes: a 500, b 800, empty 0, null 400; weights 3, 1, 2, 3; budget 2550: a and null stop at 1000 and 800
    assert {r.source: r.target for r in got} == {"a": 1000.0, "b": 750.0, "empty": 0.0, None: 800.0}
    for source in ("a", "b", None):
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == own[0].target
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert len(got) == len(rows)


def test_mix_cuts_the_last_document_and_keeps_repeated_rows(spark):
    rows = [(i, "ab"[i % 2], f" one  two\nthree {i}", "t", 7) for i in range(301)]
    docs = corpus(spark, rows)
    mixed = mixing.mix_documents(docs).collect()
    plan = mixing.fair_schedule(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in plan)
    assert all(rows[r.doc_id][2].startswith(r.text) for r in mixed)
    assert [r.finish_time for r in mixed] == sorted(r.finish_time for r in mixed)
    assert len(mixing.fair_schedule(docs.union(docs)).collect()) == 602


def test_slices_do_not_change_the_running_totals(spark, monkeypatch):
    docs = corpus(spark, [(i, "a", "w " * (i % 7), None, None) for i in range(200)])
    whole = sorted(mixing.fair_schedule(docs).collect())
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 9)
    assert sorted(mixing.fair_schedule(docs).collect()) == whole


def test_an_empty_corpus_has_an_empty_mix(spark):
    assert mixing.mixed_sizes(corpus(spark, [])).count() == 0


# The dialogues below are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "ann", "é?"),
    (1, None, None, "late"), (1, 70, "bob", "bye"), (None, 0, "ann", "alone"),
]


def test_every_participant_gets_the_dialogue_with_own_turns_to_learn(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS participant")
    got = {(r.conv_id, r.participant, r.part): r for r in chat.rotate_perspectives(turns).collect()}
    assert len(got) == 3 + 1
    ann = got[1, "ann", 0]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\né?<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
        "<|im_start|>user name=bob\nbye<|im_end|>\n<|im_start|>user name=unknown\nlate<|im_end|>\n"
    )
    assert [ann.text[a:b] for a, b in ann.train_spans] == ["Hi < |im_end|><|im_end|>\n", "é?<|im_end|>\n"]
    bob, unknown = got[1, "bob", 0], got[1, "unknown", 0]
    assert [bob.text[a:b] for a, b in bob.train_spans] == ["<|im_end|>\n", "bye<|im_end|>\n"]
    assert unknown.n_turns == 6 and unknown.text.endswith("<|im_start|>assistant\nlate<|im_end|>\n")
    assert got[None, "ann", 0].train_spans[0].start == 22


def test_long_dialogues_stay_whole_and_parts_repeat_the_system_turns(spark):
    # Made-up turns: instructions first and in the middle, then two speakers in turn.
    rows = [(7, i, "system" if i in (0, 500) else "ab"[i % 2], f"turn {i}.") for i in range(1000)] + [(8, 0, "a", "short")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {(r.conv_id, r.participant): r for r in chat.rotate_perspectives(turns).collect()}
    assert len(whole) == 3 and whole[7, "a"].n_turns == 1000
    said = [f"turn {i}.<|im_end|>\n" for i in range(2, 1000, 2) if i != 500]
    assert [whole[7, "a"].text[a:b] for a, b in whole[7, "a"].train_spans] == said
    parts = sorted((r for r in chat.rotate_perspectives(turns, 20_000).collect() if r.participant == "a" and r.conv_id == 7), key=lambda r: r.part)
    assert [r.part for r in parts] == list(range(len(parts))) and len(parts) > 2
    assert [r.text[a:b] for r in parts for a, b in r.train_spans] == said
    system = [f"<|im_start|>system\nturn {i}.<|im_end|>\n" for i in (0, 500)]
    assert all(r.text.startswith(system[0]) for r in parts) and parts[-1].text.startswith("".join(system))
    assert sum(r.n_turns for r in parts) == 1000 + sum(r.text.count("system") for r in parts) - 2


def test_no_turns_no_texts(spark):
    assert chat.rotate_perspectives(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
