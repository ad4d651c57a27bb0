"""Corpus jobs: functions of (session, folder holding the corpus tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ligandscape.llm import chat, language, leaks, minhash, mixing, ngrams, pii, quality, repeats, warc
from ligandscape.llm.text import read_corpus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; the model learns outside the held-out quarter of the ids."""
    return language.document_languages(read_corpus(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict of every document, by rules learned from the quality labels."""
    return quality.judged_documents(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a weighted mix of the sources takes, in the order of the mix."""
    return mixing.mixed_sizes(read_corpus(spark, folder))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once for each participant."""
    return chat.rotate_perspectives(read_corpus(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages without repeated payloads and report what the archive gives back."""
    return warc.archived_pages(read_corpus(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold items of the benchmark, and which."""
    return leaks.document_leaks(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds e-mail and network addresses, card and phone numbers."""
    return pii.document_personal_data(read_corpus(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles are 85 percent alike."""
    return minhash.near_duplicates(read_corpus(spark, folder), size=3, percent=85)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a bigram model of the corpus."""
    return ngrams.document_scores(read_corpus(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte passages that documents with smaller ids have too."""
    return repeats.repeat_digests(read_corpus(spark, folder))
