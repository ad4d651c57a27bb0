"""Language identification by averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ligandscape.llm.buffers import map_batches, slices, text_bytes, with_columns
from ligandscape.llm.text import hash_part
from ligandscape.session import ship_package

UNKNOWN = "und"
_GRAMS = (2, 3, 4)
_BUCKETS = 1 << 16
#: Letters of ASCII in lower case and all bytes of other characters stay; everything else is a word end.
_FOLD = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 else 32 for c in range(256)], np.uint8)


def subwords(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and start of every byte n-gram inside a word, word ends counted as one space on either side."""
    folded = _FOLD[data]
    space = folded == 32
    wide = folded.astype(np.uint32)
    for n in _GRAMS:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        code = wide[:count] * np.uint32(n)
        inner = np.zeros(count, bool)
        for k in range(1, n):
            code = code * np.uint32(0x01000193) ^ wide[k : k + count]
            if k < n - 1:
                inner |= space[k : k + count]
        if n == 2:
            inner = space[:count] & space[1 : count + 1]
        at = np.flatnonzero(~inner)
        code = code[at]
        yield ((code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.int64), at


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` holds each bucket's embedding times the softmax layer; ``least_score`` is the rejection limit on calibrated scores."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row of class scores for each text; n-grams over the end of a text are left out."""
        n = len(offsets) - 1
        total, count = np.zeros((n, len(self.languages))), np.zeros(n)
        for first, end in slices(offsets):
            low, high = int(offsets[first]), int(offsets[end])
            for at in range(low, high, 1 << 20):
                part = data[at : min(high, at + (1 << 20) + _GRAMS[-1] - 1)]
                stops = offsets[first + 1 : end + 1] - at
                for size, (bucket, start) in zip(_GRAMS, subwords(part), strict=False):
                    text = np.searchsorted(stops, start, "right")
                    inside = (text < end - first) & (start < 1 << 20)
                    inside[inside] = start[inside] + size <= stops[text[inside]]
                    bucket, text = bucket[inside], text[inside]
                    count[first:end] += np.bincount(text, minlength=end - first)
                    for k in range(len(self.languages)):
                        total[first:end, k] += np.bincount(text, self.weights[k][bucket], end - first)
        return total / np.maximum(count, 1)[:, None] + self.bias

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best class and its calibrated probability for each text."""
        z = self.logits(data, offsets) / self.temperature
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        return p.argmax(1), p.max(1)


def train(
    texts: list[str], languages: list[str], size: int = 16, epochs: int = 6, rate: float = 2.0,
    least_score: float = 0.5, seed: int = 11,
) -> LanguageModel:
    """Fit by stochastic gradient descent on four fifths of the texts; calibrate on the rest.

    Calibration picks the temperature with the least log loss, so that a score
    is the chance of being right; answers under ``least_score`` are rejected.
    """
    names = tuple(sorted(set(languages)))
    rng = np.random.default_rng(seed)
    grams = []
    for text in texts:
        found = [bucket for bucket, _ in subwords(np.frombuffer(text.encode(), np.uint8))]
        ids, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
        grams.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    label = np.array([names.index(x) for x in languages])
    order = rng.permutation(len(texts))
    held, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    embed = rng.normal(0, 0.1, (_BUCKETS, size)).astype(np.float32)
    layer, bias = np.zeros((size, len(names)), np.float32), np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for i in rng.permutation(fitted):
            ids, share = grams[i]
            mean = share @ embed[ids]
            z = mean @ layer + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[label[i]] -= 1
            back = layer @ p
            layer -= step * np.outer(mean, p)
            bias -= step * np.float32(0.1) * p
            embed[ids] -= step * len(ids) ** 0.5 * share[:, None] * back
    weights = np.ascontiguousarray((embed @ layer).T.astype(np.float64))
    model = LanguageModel(names, weights, bias.astype(np.float64), 1.0, least_score)
    if not len(held):
        return model
    data, offsets = text_bytes(pa.array([texts[i] for i in held], pa.large_string()))
    z, truth = model.logits(data, offsets), label[held]

    def loss(t: float) -> float:
        s = z / t
        top = s.max(1)
        return float(np.mean(np.log(np.exp(s - top[:, None]).sum(1)) + top - s[np.arange(len(s)), truth]))

    t = min((0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0), key=loss)
    return LanguageModel(names, weights, model.bias, t, least_score)


def fit_languages(docs: DataFrame, per_language: int = 1_500, most_chars: int = 1_000) -> LanguageModel:
    """A model from at most ``per_language`` labelled documents of each language, chosen by hash of the id.

    Of each, a piece of at most ``most_chars`` characters from a hashed place is
    used, every fourth cut to a few words so that short texts are learned too.
    Rows with a null ``lang``, ``text`` or ``doc_id`` are not used.
    """
    mark = F.xxhash64(F.col("doc_id").cast("string"), F.lit(5))
    first = Window.partitionBy("lang").orderBy("_mark", "doc_id")
    chosen = (
        docs.where("lang is not null and doc_id is not null").select("doc_id", "lang", mark.alias("_mark"))
        .withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= per_language)
    )
    room = F.greatest(F.length("text") - most_chars, F.lit(0)) + 1
    length = F.when(F.col("_rank") % 4 == 0, 40).otherwise(most_chars)
    rows = (
        docs.where("text is not null").select("doc_id", "text")
        .join(F.broadcast(chosen.select("doc_id", "lang", "_mark", "_rank")), "doc_id")
        .select(F.substring("text", (F.pmod("_mark", room) + 1).cast("int"), length).alias("text"), "lang", "_mark", "doc_id")
        .orderBy("_mark", "doc_id", "text").collect()
    )
    if not rows:
        return LanguageModel((UNKNOWN,), np.zeros((1, _BUCKETS)), np.zeros(1))
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``, from the whole text alone.

    Columns of ``docs`` with these names are replaced. A null text or one without a letter gets ``und``, score 0, and is not
    accepted. Other texts always get a learned language; ``accepted`` is false
    where the score is under the model's limit.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts = batch["text"]
            data, offsets = text_bytes(texts)
            best, score = m.predict(data, offsets)
            letters = np.concatenate([[0], np.cumsum((_FOLD[data] != 32) & (data < 128))])
            known = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in np.flatnonzero(~known):
                known[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
            score = np.where(known, score, 0.0)
            names = pa.array([m.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)], pa.string())
            yield with_columns(batch, lang_pred=names, score=score, accepted=known & (score >= m.least_score))

    return map_batches(docs, predict, "lang_pred string, score double, accepted boolean")


def document_languages(docs: DataFrame) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out quarter of the ids."""
    held = hash_part(F.col("doc_id"), 4) == 2
    model = fit_languages(docs.where(~held))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score", "accepted"
    )
