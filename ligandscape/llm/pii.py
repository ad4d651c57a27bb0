"""Find and mask personal data: fixed patterns, and a character-level BiLSTM-CRF for what they miss."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.buffers import map_batches
from ligandscape.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, value: str) -> bool:
    """Whether the digits of a match fit its kind."""
    digits = "".join(c for c in value if "0" <= c <= "9")
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Matches of the four patterns by kind, then place; matches of one kind don't overlap."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            spans.append(("email", start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


_TAGS = 1 + 2 * len(KINDS)
_WINDOW, _STRIDE, _CONTEXT = 96, 48, 16


def _codes(text: str) -> np.ndarray:
    """ASCII characters as themselves, all others as 127."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32), 127).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of the two LSTM directions (character table, recurrence), the tag layer and the CRF transitions."""

    params: dict[str, np.ndarray]

    @staticmethod
    def fresh(hidden: int = 20, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        p = {"out": rng.normal(0, 0.2, (2 * hidden, _TAGS)), "bias": np.zeros(_TAGS), "step": np.zeros((_TAGS, _TAGS))}
        for side in "fb":
            p[f"char_{side}"] = rng.normal(0, 0.3, (128, 4 * hidden))
            p[f"char_{side}"][:, hidden : 2 * hidden] += 1
            p[f"rec_{side}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
        return Tagger({k: v.astype(np.float32) for k, v in p.items()})

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, unit) of one direction over ``x`` (time, row), and what training needs."""
        table, rec = self.params[f"char_{side}"], self.params[f"rec_{side}"]
        n = rec.shape[0]
        h = c = np.zeros((x.shape[1], n), np.float32)
        states, kept = np.zeros((*x.shape, n), np.float32), []
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            z = table[x[t]] + h @ rec
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            i, f, o = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
            before, last = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            kept.append((t, i, f, o, new, before, squashed, last))
        return states, kept

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        forward, kept_f = self._run(x, "f")
        backward, kept_b = self._run(x, "b")
        both = np.concatenate([forward, backward], 2)
        return both @ self.params["out"] + self.params["bias"], (both, kept_f, kept_b)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag path (time, row) by Viterbi."""
        emit, _ = self.scores(x)
        best, back = emit[0], np.zeros(emit.shape, np.int8)
        for t in range(1, len(emit)):
            paths = best[:, :, None] + self.params["step"]
            back[t] = paths.argmax(1)
            best = paths.max(1) + emit[t]
        tags = np.zeros(x.shape, np.int64)
        tags[-1] = best.argmax(1)
        for t in range(len(emit) - 1, 0, -1):
            tags[t - 1] = back[t][np.arange(x.shape[1]), tags[t]]
        return tags

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tag paths."""
        emit, (both, kept_f, kept_b) = self.scores(x)
        step, length, rows = self.params["step"], len(x), np.arange(x.shape[1])
        ahead, behind = [emit[0]], [np.zeros_like(emit[0])]
        for t in range(1, length):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + step, 1) + emit[t])
            behind.append(_logsumexp(step + (emit[length - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsumexp(ahead[-1], 1)
        error = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        g = {"step": np.zeros_like(step)}
        for t in range(1, length):
            pair = ahead[t - 1][:, :, None] + step + (emit[t] + behind[t])[:, None, :] - total[:, None, None]
            g["step"] += np.exp(pair).sum(0)
            np.add.at(g["step"], (tags[t - 1], tags[t]), -1)
        for t in range(length):
            error[t, rows, tags[t]] -= 1
        g["out"] = np.einsum("tbh,tbk->hk", both, error)
        g["bias"] = error.sum((0, 1))
        into = error @ self.params["out"].T
        n = both.shape[2] // 2
        for side, kept, own in (("f", kept_f, into[:, :, :n]), ("b", kept_b, into[:, :, n:])):
            rec = self.params[f"rec_{side}"]
            g_char, g_rec = np.zeros_like(self.params[f"char_{side}"]), np.zeros_like(rec)
            dh = dc = np.zeros((x.shape[1], n), np.float32)
            for t, i, f, o, new, before, squashed, last in reversed(kept):
                dh = dh + own[t]
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], 1)
                np.add.at(g_char, x[t], dz)
                g_rec += last.T @ dz
                dh, dc = dz @ rec.T, dc * f
            g[f"char_{side}"], g[f"rec_{side}"] = g_char, g_rec
        return {k: v / x.shape[1] for k, v in g.items()}


def train_tagger(texts: list[str], spans: list[list[Span]], epochs: int = 10, rate: float = 0.02, seed: int = 5) -> Tagger:
    """Fit with Adam on windows of up to ``_WINDOW`` characters with their labelled spans."""
    tagger, rng = Tagger.fresh(seed=seed), np.random.default_rng(seed)
    x, y = np.full((len(texts), _WINDOW), 32, np.uint8), np.zeros((len(texts), _WINDOW), np.int64)
    for row, (text, found) in enumerate(zip(texts, spans, strict=True)):
        codes = _codes(text[:_WINDOW])
        x[row, : len(codes)] = codes
        for kind, start, end in found:
            y[row, start:end] = 2 * KINDS.index(kind) + 2
            y[row, start : start + 1] -= 1
    first = {k: np.zeros_like(v) for k, v in tagger.params.items()}
    second = {k: np.zeros_like(v) for k, v in tagger.params.items()}
    done = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            rows, done = order[at : at + 32], done + 1
            for k, g in tagger.gradients(x[rows].T, y[rows].T).items():
                g = np.clip(g, -5, 5)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                change = first[k] / (1 - 0.9**done) / (np.sqrt(second[k] / (1 - 0.99**done)) + 1e-6)
                tagger.params[k] = (tagger.params[k] - rate * change).astype(np.float32)
    return tagger


#: What every shape in ``_SHAPES`` has at least one of.
_ACTIVE = re.compile(r"[0-9@]|\(at\)")


def _windows(text: str) -> list[int]:
    """Starts of overlapping windows that cover every digit, @ and (at) with context on both sides."""
    starts, covered = [], -1
    at = 0
    while m := _ACTIVE.search(text, at):
        low = max(0, m.start() - _CONTEXT)
        if covered > m.start():
            low = starts[-1] + _STRIDE
        starts.append(low)
        covered = low + _WINDOW
        at = max(m.end(), covered - _CONTEXT)
    return starts


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 256) -> list[list[Span]]:
    """Spans that the tagger finds in whole texts.

    Every kind has digits, @ or (at), so stretches without any of them are not
    decoded. Where windows overlap, each character takes its tag from the window in whose
    middle it lies more; spans are read from the joined tags.
    """
    places = [(k, start) for k, text in enumerate(texts) for start in _windows(text)]
    tags: dict[int, dict[int, tuple[int, int]]] = {}
    for at in range(0, len(places), batch):
        part = places[at : at + batch]
        x = np.full((len(part), _WINDOW), 32, np.uint8)
        for row, (k, start) in enumerate(part):
            codes = _codes(texts[k][start : start + _WINDOW])
            x[row, : len(codes)] = codes
        decoded = tagger.decode(x.T).T
        for row, column in np.argwhere(np.ones_like(decoded, bool) & (decoded.max(1) > 0)[:, None]).tolist():
            k, start = part[row]
            edge = min(column, _WINDOW - 1 - column)
            own = tags.setdefault(k, {})
            if own.get(start + column, (-1, 0))[0] < edge:
                own[start + column] = (edge, int(decoded[row, column]))
    found: list[list[Span]] = [[] for _ in texts]
    for k, own in tags.items():
        open_kind, begin, last = None, 0, -2
        for place in [*sorted(own), len(texts[k]) + 2]:
            tag = own.get(place, (0, 0))[1]
            kind = KINDS[(tag - 1) // 2] if tag else None
            if open_kind and (kind != open_kind or tag % 2 or place != last + 1):
                found[k].append((open_kind, begin, min(last + 1, len(texts[k]))))
                open_kind = None
            if kind and not open_kind:
                open_kind, begin = kind, place
            last = place
    return found


def personal_spans(texts: list[str], tagger: Tagger) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern spans, and those with the tagger's additions that overlap none of them and have fitting digits."""
    base, every = [pattern_spans(t) for t in texts], []
    for text, fixed, more in zip(texts, base, tagged_spans(texts, tagger), strict=True):
        added = [
            (kind, a, b) for kind, low, high in more for a, b in trimmed(kind, text, low, high)
            if all(b <= start or end <= a for _, start, end in fixed)
        ]
        every.append(sorted({*fixed, *added}, key=lambda s: (KINDS.index(s[0]), s[1])))
    return base, every


_SHAPES = {
    "email": re.compile(r"[^\s@]+(?:@|\(at\))[^\s@]+[A-Za-z]"),
    "ip": re.compile(r"[0-9]+(?:[.:][0-9]+){3}"),
    "card": re.compile(r"[0-9][0-9 .-]+[0-9]"),
    "phone": re.compile(r"[(0-9][0-9 ().-]+[0-9]"),
}


def trimmed(kind: str, text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The part of a tagged span with the characters of its kind, if it is made of whole words and its digits fit.

    An e-mail address may begin before the span or end after it, as a window can cut it.
    """
    if kind == "email":
        low, high = max(0, start - _WINDOW), min(len(text), end + _WINDOW)
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        while end < high and text[end] in _LOCAL:
            end += 1
    m = _SHAPES[kind].search(text, start, end)
    if not m or text[max(0, m.start() - 1) : m.start()].isalnum() or text[m.end() : m.end() + 1].isalnum():
        return []
    return [m.span()] if valid(kind, m[0].replace(":", ".")) else []


def _altered(kind: str, value: str, turn: int) -> str:
    """A match as people write it past the patterns: no plus sign, colons for the dots of a network address, and for e-mail (at) or no dots after the @."""
    if kind == "phone":
        return value[1:]
    if kind == "ip":
        return value.replace(".", ":")
    if kind == "email":
        name, host = value.split("@")
        return f"{name}@{host.replace('.', '')}" if turn % 3 == 2 else f"{name}(at){host}"
    return value


def fit_tagger(docs: DataFrame, most_documents: int = 500, most_stretches: int = 4) -> Tagger:
    """A tagger from at most ``most_documents`` documents with digits or @, chosen by hash of the id.

    Each gives its first ``most_stretches`` stretches of text around digits and @, so that long documents don't outweigh the others.

    Labels are the pattern spans around the digits and @ of these documents. Of each kind, every third that
    stands alone is altered as in ``_altered``, so that the tagger learns the surroundings and the make-up
    beyond the patterns. Stretches that have (at) already are left out, as the patterns can't label them.
    """
    near = F.regexp_extract_all("text", F.lit(r"(?s).{0,30}[0-9@].{0,60}"), F.lit(0))
    mark = F.xxhash64(F.col("doc_id").cast("string"), F.lit(9))
    rows = docs.where(F.col("text").rlike("[0-9]{2}|@")).select(mark.alias("m"), F.slice(near, 1, most_stretches).alias("near"))
    texts, spans, seen = [], [], Counter()
    for row in rows.orderBy("m", "near").limit(most_documents).collect():
        for text in row.near:
            if "(at)" in text:
                continue
            found = pattern_spans(text)
            if len(found) == 1:
                kind, start, end = found[0]
                if seen[kind] % 3 == 0:
                    new = _altered(kind, text[start:end], seen[kind] // 3)
                    text, found = text[:start] + new + text[end:], [(kind, start, start + len(new))]
                seen[kind] += 1
            texts.append(text)
            spans.append([s for s in found if s[2] <= _WINDOW])
    return train_tagger(texts, spans) if texts else Tagger.fresh()


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: kind:start:end in characters, end exclusive, comma-joined.

    Spans are in order of kind (email, ip, card, phone), then place.
    ``base_spans`` has the pattern matches, ``spans`` also what the tagger adds. Null and empty texts have none.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                base, every = personal_spans([t or "" for t in part["text"].to_pylist()], shared.value)
                added = [pa.array(list(map(_written, x)), pa.string()) for x in (base, every)]
                yield pa.record_batch([*part.columns, *added], [*part.schema.names, "base_spans", "spans"])

    return map_batches(docs, find, "base_spans string, spans string")


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets; null texts stay null."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part["text"].to_pylist()
                _, every = personal_spans([t or "" for t in texts], shared.value)
                clean = []
                for text, spans in zip(texts, every, strict=True):
                    pieces, done = [], 0
                    for start, end, kind in sorted((a, b, kind) for kind, a, b in spans):
                        if end > done:
                            pieces += [text[done : max(start, done)], f"<{kind}>"]
                            done = end
                    clean.append("".join([*pieces, text[done:]]) if spans else text)
                yield part.set_column(place, part.schema.field(place), pa.array(clean, part.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def document_personal_data(docs: DataFrame) -> DataFrame:
    """Per document, counts and digest of the pattern matches, and all spans found."""
    count = lambda kind: (F.size(F.split("base_spans", f"{kind}:")) - 1).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs.select("doc_id", "text"), fit_tagger(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
