"""Prepare a text corpus for training: five stages, each working on what the one before it kept.

Every stage takes (session, documents, folder of the corpus tables). All but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape.llm import language, leaks, minhash, mixing, pii
from ligandscape.llm.text import read_corpus, written


def _passed(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """The rows of ``docs`` for which ``verdict`` holds, as they were.

    ``judge`` adds the columns that the verdict reads. The columns of ``docs`` are set aside meanwhile, so that none of the same name is lost.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c not in ("doc_id", "text")}
    judged = judge(docs.withColumnsRenamed(aside)).where(verdict)
    return judged.select([F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told, null and empty texts among them. Each row is judged by itself."""
    model = language.fit_languages(docs)
    return _passed(docs, lambda rows: language.identify(rows, model), "accepted")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: that with the smallest id. Rows without an id all stay."""
    return minhash.deduplicate(docs).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark. Each row is judged by itself; null texts hold none."""
    benchmark = read_corpus(spark, folder, "benchmark")
    return _passed(docs, lambda rows: leaks.find_leaks(rows, benchmark), "size(leaks) = 0")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind. Every row stays."""
    return pii.mask_personal_data(docs, pii.fit_tagger(docs))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights, in training order. Rows with null or repeated ids are documents of their own."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``; each result is written before the next stage, so that no stage runs twice."""
    docs = read_corpus(spark, folder)
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, written(docs) if k else docs, folder)
    return docs
