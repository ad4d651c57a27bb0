"""The chain of corpus stages, on invented documents."""

from __future__ import annotations

import corpus_pipeline


def test_a_stage_reads_what_the_one_before_it_wrote(spark, tmp_path, monkeypatch):
    spark.range(9).selectExpr("id AS doc_id", "'made up' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    read = []

    def halved(spark, docs, folder):
        read.append(docs.inputFiles())
        return docs.where("doc_id % 2 = 0").selectExpr("doc_id div 2 AS doc_id", "text")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("one", halved), ("two", halved), ("three", halved)])
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == [0, 1]
    assert all(str(tmp_path) in f for f in read[0]) and not set(read[0]) & set(read[1]) and not set(read[1]) & set(read[2])


def test_the_stages_keep_columns_and_odd_rows(spark, tmp_path, data_dir):
    """Real stages on a small corpus with columns named like those the stages add, and made-up rows with null and repeated ids."""
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    words = [f"the old house number {k} stands by the river and people walk there with their dogs every day" for k in range(8)]
    odd = [(None, f"{w} while {k} birds sing {k * 7} songs about the weather of the year {k * k}", "en", "odd", 1) for k, w in enumerate(words[:6])]
    odd += [(10**6, f"{words[7]} because it was {t} in that town long ago", "en", "odd", 1) for t in ("cold and grey for all of us", "warm, which nobody there had hoped")]
    own = {"score": "0.123", "lang_pred": "'mine'", "accepted": "false", "leaks": "crc32(text)"}
    table = docs.union(spark.createDataFrame(odd, docs.schema)).selectExpr("*", *[f"{v} AS {k}" for k, v in own.items()])
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert set(table.columns) <= set(mix.columns)
    rows = mix.where("source = 'odd'").collect()
    assert len({r.leaks for r in rows}) >= 6 and all(r.copy <= 2 for r in rows) and len({(r.leaks, r.copy) for r in rows}) == len(rows)
    assert {(r.score, r.lang_pred, r.accepted) for r in mix.selectExpr("double(score) AS score", "lang_pred", "accepted").distinct().collect()} == {(0.123, "mine", False)}
