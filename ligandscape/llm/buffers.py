"""Whole texts of an Arrow batch as flat byte arrays, for vectorised scans of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_BASE = 0x5851F42D4C957F2D
_LOWER = np.array([c | 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary array and the n + 1 offsets of its texts; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Runs (first, end) of consecutive texts with about ``most_bytes`` together; a longer text is a run of its own."""
    first = 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield first, end
        first = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of all words of a run of texts, and the n + 1 places where its texts begin and end among them.

    Words are split at spaces and control characters tab to carriage return; A-Z count as lower case.
    """
    data, offsets = text_bytes(texts)
    for first, end in slices(offsets):
        part = _LOWER[data[offsets[first] : offsets[end]]]
        inner = ~((part == 32) | ((part >= 9) & (part <= 13)))
        starts_of_texts = offsets[first : end + 1] - offsets[first]
        before = np.concatenate([[False], inner])[:-1] if len(inner) else inner
        before[starts_of_texts[:-1][starts_of_texts[:-1] < len(part)]] = False
        begin = np.flatnonzero(inner & ~before)
        after = np.ones(len(part) + 1, bool)
        after[:-1] = ~inner
        after[starts_of_texts] = True
        stops = np.flatnonzero(after)
        stop = stops[np.searchsorted(stops, begin, "right")] if len(begin) else begin
        power = np.full(len(part) + 1, _BASE, np.uint64)
        power[0] = 1
        back = np.full(len(part) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        back[0] = 1
        power, back = np.cumprod(power), np.cumprod(back)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * power[:-1])])
        word = mixed((total[stop] - total[begin]) * back[begin])
        yield word, np.searchsorted(begin, starts_of_texts)


def with_columns(batch: pa.RecordBatch, **added) -> pa.RecordBatch:
    """The batch with further columns, given as Arrow or numpy arrays."""
    return pa.record_batch([*batch.columns, *map(pa.array, added.values())], [*batch.schema.names, *added])


def map_batches(docs: DataFrame, function: Callable[[Iterator], Iterator], added: str) -> DataFrame:
    """``docs`` through ``function``, which adds the columns of the schema ``added``; columns of these names are replaced."""
    new = T.StructType.fromDDL(added)
    kept = docs.drop(*new.names)
    return kept.mapInArrow(function, T.StructType([*kept.schema.fields, *new.fields]))
