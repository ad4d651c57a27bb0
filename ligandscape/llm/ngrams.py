"""Score texts with a smoothed word-bigram model that is spread over the cluster.

The model is a backoff automaton. After a word the automaton is in the state of
that word. A seen bigram is an arc out of it; where there is none, the failure
arc leads to the root, which has an arc for every word. With ``c`` the counts
and ``m`` the smoothing mass, the arc of bigram ``h w`` weighs
``(c(h w) + m p(w)) / (c(h) + m)`` and the failure arc of ``h`` weighs ``m / (c(h) + m)``, so
the weights out of each state sum to 1.

No task holds the whole model. Documents form blocks of bounded size. Each
block sends the n-grams it contains, with their training counts, to the parts of the
model, which add them up and answer with the totals; from these the block builds the
slice of the automaton that its own texts can reach.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.buffers import hashed_words, mixed
from ligandscape.llm.text import checkpointed, hash_part
from ligandscape.session import ship_package

_END, _START = np.uint64(0x1D8E4E27C47D124F), np.uint64(0xEB44ACCAB455D164)
_ONE = np.uint64(1)
#: Word and bigram numbers have 52 bits; parts of the model are ranges of the upper 32.
_DROPPED, _LOWER_BITS = np.uint64(12), np.uint64(20)


def _block_grams(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word and bigram number of every token of a block, ends of texts included, and the number of tokens of each text.

    Word numbers are odd and bigram numbers even.
    """
    words, grams, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in texts.chunks:
        for word, at in hashed_words(chunk):
            token = np.insert(word, at[1:], _END) >> _DROPPED | _ONE
            size = np.diff(at) + 1
            before = np.concatenate([[_START], token[:-1]])
            before[(np.cumsum(size) - size)] = _START
            words.append(token)
            grams.append(mixed(mixed(before) + token) >> _DROPPED & ~_ONE)
            sizes.append(size)
    return np.concatenate(words), np.concatenate(grams), np.concatenate(sizes)


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the model begins in sorted keys: parts are equal ranges of the numbers."""
    bounds = (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)
    return np.searchsorted(keys >> _LOWER_BITS, bounds)


def _packed(values: np.ndarray) -> bytes:
    """Bytes of numbers by place value, so that the unused high places compress to nothing."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _model_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """Answers (block, part, totals) of the model parts, with each part's training tokens and distinct words in one row."""

    def ask(table: pa.Table) -> pa.Table:
        word, gram, size = _block_grams(table["text"])
        keys, place = np.unique(np.concatenate([word, gram]), return_inverse=True)
        learn = np.repeat(~table["held_out"].to_numpy(zero_copy_only=False), size)
        counts = np.bincount(place[np.concatenate([learn, learn])], minlength=len(keys)).astype(np.int32)
        at = _parts(keys, parts)
        rows = [k for k in range(parts) if at[k] < at[k + 1]]
        return pa.table({
            "block": pa.array([table["block"][0].as_py()] * len(rows), pa.int32()), "part": pa.array(rows, pa.int32()),
            "keys": pa.array([_packed(np.diff(keys[at[k] : at[k + 1]], prepend=np.uint64(0))) for k in rows], pa.binary()),
            "counts": pa.array([_packed(counts[at[k] : at[k + 1]]) for k in rows], pa.binary()),
        })

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(k.as_py(), np.uint64)) for k in table["keys"]]
        counts = np.concatenate([_unpacked(c.as_py(), np.int32) for c in table["counts"]])
        known, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, counts, len(known)).astype(np.int64)
        word = total[(known & _ONE) == _ONE]
        replies = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
        once = lambda value: pa.array([int(value)] + [0] * (len(keys) - 1), pa.int64())
        return pa.table({
            "block": table["block"], "part": table["part"], "totals": pa.array([zlib.compress(r.tobytes(), 1) for r in replies], pa.binary()),
            "tokens": once(word.sum()), "words": once((word > 0).sum()),
        })

    asked = blocks.groupBy("block").applyInArrow(ask, "block int, part int, keys binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "block int, part int, totals binary, tokens long, words long")


def score_texts(docs: DataFrame, block_bytes: int = 16 << 20, mass: float = 4.0) -> DataFrame:
    """Log10 probabilities of whole texts under a model learned from the rows that are not ``held_out``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out`` (boolean). Words are
    lower-cased (A-Z) and every text ends with an end token, so null and empty texts have one token.
    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams) and score (the automaton).
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // block_bytes) + 1
    block = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.crc32(F.col("text").cast("binary"))), F.lit(parts)).cast("int")
    blocks = docs.select("doc_id", "text", "held_out", block.alias("block"))
    replies = _model_counts(blocks, parts).transform(checkpointed)
    tokens, distinct = (int(x or 0) for x in replies.agg(F.sum("tokens"), F.sum("words")).first())
    starts = docs.where("not held_out").count()

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        word, gram, size = _block_grams(table["text"])
        _, place = np.unique(np.concatenate([word, gram]), return_inverse=True)
        order = np.argsort(answers["part"].to_numpy())
        parts_in_order = [np.frombuffer(zlib.decompress(answers["totals"][int(k)].as_py()), np.int64) for k in order]
        total = np.concatenate(parts_in_order)[place]
        count, arc = total[: len(word)], total[len(word) :]
        first = np.cumsum(size) - size
        state = np.concatenate([[starts], count[:-1]])
        state[first] = starts
        root = (count + 1) / (tokens + distinct + 1)
        fail = mass / (state + mass)
        step = np.where(arc > 0, arc / (state + mass) + fail * root, fail * root)
        add = lambda x: np.add.reduceat(x, first)
        return pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": size, "n_known": add((count > 0).astype(np.int64)),
            "train_tokens": np.full(len(size), tokens), "base_score": add(np.log10(root)), "score": add(np.log10(step)),
        })

    kind = dict(docs.dtypes)["doc_id"]
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that leaves out a seventh of the ids."""
    return score_texts(docs.select("doc_id", "text", (hash_part(F.col("doc_id"), 7) == 2).alias("held_out")))
