"""Removal of byte passages that repeat across documents, with suffix arrays.

Every passage of ``length`` bytes has an anchor: the run of ``ANCHOR`` bytes in
it with the smallest hash. Equal passages have equal anchors, so only passages whose anchor occurs in
several documents can repeat. They are cut out and brought together at the first document that has the
anchor, or at the anchor itself where more than ``FEW`` documents have it, equal pieces once. The suffix array
of the pieces of such a group puts equal passages side by side.
Only stretches that repeat by their hashes go into it.
Groups of more than ``GROUP_BYTES`` are cut again at longer anchors, in the end at whole passages, so that no task has to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ligandscape.llm.buffers import mixed, slices, text_bytes
from ligandscape.llm.suffixes import suffix_array
from ligandscape.llm.text import Steps, written
from ligandscape.session import ship_package

ANCHOR = 20
FEW = 64
#: Bytes of different pieces in a group that one suffix array may hold.
GROUP_BYTES = 1 << 19
_BATCH_BYTES = 1 << 16
_BASE = 0x5851F42D4C957F2D
#: Stands for a null id: later than all others.
_LAST = (1 << 63) - 1
_RUNS = "array<struct<first:int,last:int,earliest:long>>"


def _anchors(data: np.ndarray, length: int, size: int = ANCHOR) -> tuple[np.ndarray, np.ndarray]:
    """For every start of a passage in ``data`` the place of its anchor of ``size`` bytes, and the hashes of all possible anchors."""
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    powers = {1: hashes}
    while 2 * width <= size:
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
        powers[width] = hashes
    rest = size - width
    while rest:
        part = 1 << (rest.bit_length() - 1)
        tail = powers[part][width:]
        hashes = hashes[: len(tail)] * np.uint64(pow(_BASE, part, 1 << 64)) + tail
        width, rest = width + part, rest - part
    hashes = mixed(hashes)
    lowest = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - size + 1
    while span < wanted:
        step = min(span, wanted - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    return (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64), hashes


def _anchor_runs(texts: pa.Array, length: int, size: int = ANCHOR) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its bytes, and first start, last start and anchor hash of all runs of passages with one anchor."""
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    for low, high in slices(offsets):
        part, at = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        if len(part) >= length:
            place, hashes = _anchors(part, length, size)
            cuts = np.flatnonzero(place[1:] != place[:-1]) + 1
        for begin, end in zip(at[:-1], at[1:], strict=True):
            if end - begin < length:
                yield part[begin:end], none, none, none
                continue
            first = np.concatenate([[begin], cuts[slice(*np.searchsorted(cuts, [begin + 1, end - length + 1]))]])
            last = np.append(first[1:] - 1, end - length)
            yield part[begin:end], first - begin, last - begin, hashes[place[first]].view(np.int64)


def _shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """doc and ``found``: the anchors of a document that others have too, each with the group that it belongs to."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(keys) for *_, keys in _anchor_runs(batch["text"], length)]
            yield pa.record_batch([batch["doc"], pa.array(found, pa.list_(pa.int64()))], ["doc", "anchors"])

    same = Window.partitionBy("anchor")
    hub = F.when(F.count("*").over(same) <= FEW, F.min("doc").over(same)).otherwise(F.col("anchor"))
    return (
        texts.select("doc", "text").mapInArrow(anchors, "doc long, anchors array<long>").select("doc", F.explode("anchors").alias("anchor"))
        .select("doc", "anchor", hub.alias("hub"), (F.min("doc").over(same) < F.max("doc").over(same)).alias("shared"))
        .where("shared").groupBy("doc").agg(F.collect_list(F.struct("anchor", "hub")).alias("found"))
    )


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """doc, version, start, hub and piece: the parts of the texts whose passages have anchors with the same ``hub``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, hubs, pieces = [], [], [], []
            found, at = batch["found"].flatten(), np.concatenate([[0], np.cumsum(batch["found"].value_lengths().to_numpy())])
            anchors, hub_of = found.field("anchor").to_numpy(), found.field("hub").to_numpy()
            for row, (data, first, last, keys) in enumerate(_anchor_runs(batch["text"], length)):
                if not len(keys):
                    continue
                own = slice(at[row], at[row + 1])
                order = np.argsort(anchors[own])
                known, hub = anchors[own][order], hub_of[own][order]
                place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                shared = known[place] == keys
                hub = hub[place]
                opens = shared & np.concatenate([[True], ~shared[:-1] | (hub[1:] != hub[:-1])])
                closes = shared & np.concatenate([~shared[1:] | (hub[1:] != hub[:-1]), [True]])
                raw = data.tobytes()
                begin, end = first[opens], last[closes] + length
                pieces += [raw[b:e] for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                starts.append(begin)
                hubs.append(hub[opens])
                rows.append(np.full(len(begin), row))
            if pieces:
                rows = pa.array(np.concatenate(rows))
                yield pa.record_batch(
                    [batch["doc"].take(rows), batch["version"].take(rows), pa.array(np.concatenate(starts).astype(np.int32)),
                     pa.array(np.concatenate(hubs)), pa.array(pieces, pa.binary())],
                    ["doc", "version", "start", "hub", "piece"])

    return texts.mapInArrow(cut, "doc long, version long, start int, hub long, piece binary")


def earliest_passages(pieces: list[bytes], docs: np.ndarray, length: int) -> list[list[tuple[int, int, int]]]:
    """For every piece runs (first start, last start, smallest document with that passage) over its passages."""
    text = b"".join(p + b"\xff" for p in pieces)
    data = np.frombuffer(text, np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    begin = np.cumsum(sizes) - sizes
    inside = np.arange(len(text)) - begin[piece] + length < sizes[piece]
    order = np.array(suffix_array(text))
    order = order[inside[order]]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    new = np.ones(len(order), bool)
    for at in range(1, len(order), 1 << 14):
        some = order[at - 1 : at + (1 << 14)]
        rows = windows[some]
        new[at : at + len(some) - 1] = (rows[1:] != rows[:-1]).any(1)
    earliest = np.full(len(text), -1)
    earliest[order] = np.minimum.reduceat(docs[piece[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    starts = np.flatnonzero(inside)
    opens = np.concatenate([[True], (earliest[starts[1:]] != earliest[starts[:-1]]) | (piece[starts[1:]] != piece[starts[:-1]])])
    first, last = starts[opens], starts[np.append(opens[1:], True)]
    runs: list[list[tuple[int, int, int]]] = [[] for _ in pieces]
    owner = piece[first]
    for p, a, b, m in zip(owner.tolist(), (first - begin[owner]).tolist(), (last - begin[owner]).tolist(), earliest[first].tolist(), strict=True):
        runs[p].append((a, b, m))
    return runs


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes in ``data``."""
    hashes, width, done, rest = data.astype(np.uint64) + np.uint64(1), 1, None, length
    while rest:
        if rest & width:
            if done is None:
                done, covered = hashes, width
            else:
                tail = hashes[covered:]
                done, covered = done[: len(tail)] * np.uint64(pow(_BASE, width, 1 << 64)) + tail, covered + width
            rest -= width
        hashes = hashes[:-width] * np.uint64(pow(_BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    return mixed(done[: len(data) - length + 1])


def repeated_stretches(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, first and last start of all stretches whose passages may occur more than once in ``pieces``.

    Passages are told apart by hashes here, so a stretch may hold a few that occur once, but none that repeats is missing.
    """
    sizes = np.array([len(p) for p in pieces])
    begin = np.cumsum(sizes) - sizes
    hashes = _window_hashes(np.frombuffer(b"".join(pieces), np.uint8), length)
    piece = np.repeat(np.arange(len(pieces)), sizes)[: len(hashes)]
    starts = np.flatnonzero(np.arange(len(hashes)) - begin[piece] + length <= sizes[piece])
    order = np.argsort(hashes[starts])
    in_order = hashes[starts][order]
    equal = in_order[1:] == in_order[:-1]
    twice = np.zeros(len(starts), bool)
    twice[order] = np.append(equal, False) | np.concatenate([[False], equal])
    starts = starts[twice]
    opens = np.diff(starts, prepend=-2) > 1
    first, last = starts[opens], starts[np.append(opens[1:], True)[: len(starts)]]
    owner = piece[first]
    return owner, first - begin[owner], last - begin[owner]


def _group_runs(pieces: list[bytes], docs: np.ndarray, length: int) -> list[list[tuple[int, int, int]]]:
    """Runs (first start, last start, smallest document) for every piece of some whole groups: the piece itself, then what others have too.

    The suffix array is built of the stretches that may repeat, equal ones once.
    """
    runs = [[(0, len(p) - length, d)] for p, d in zip(pieces, docs.tolist(), strict=True)]
    places: dict[bytes, list[tuple[int, int]]] = {}
    for k, a, b in zip(*(x.tolist() for x in repeated_stretches(pieces, length)), strict=True):
        places.setdefault(pieces[k][a : b + length], []).append((k, a))
    stretches = list(places)
    earliest = np.array([min(runs[k][0][2] for k, _ in places[s]) for s in stretches], np.int64)
    if stretches:
        for stretch, found in zip(stretches, earliest_passages(stretches, earliest, length), strict=True):
            for k, a in places[stretch]:
                runs[k] += [(a + f, a + l, m) for f, l, m in found if m < runs[k][0][2]]
    return runs


def _by_suffix_arrays(groups: DataFrame, length: int) -> DataFrame:
    """hub, mark and runs of all pieces of ``groups`` (hub, members: doc, mark and piece)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            sizes = members.value_lengths().to_numpy()
            hubs = batch["hub"].take(pa.array(np.repeat(np.arange(batch.num_rows), sizes)))
            flat = members.flatten()
            pieces, docs = flat.field("piece").to_pylist(), flat.field("doc").to_numpy()
            ends = np.cumsum(sizes)
            held = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])[ends]
            runs, low, before = [], 0, 0
            for end, total in zip(ends.tolist(), held.tolist(), strict=True):
                if total - before >= _BATCH_BYTES or end == len(pieces):
                    runs += _group_runs(pieces[low:end], docs[low:end], length)
                    low, before = end, total
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("earliest", pa.int64())]))
            runs = [[{"first": a, "last": b, "earliest": m} for a, b, m in r] for r in runs]
            yield pa.record_batch([hubs, flat.field("mark"), pa.array(runs, kind)], ["hub", "mark", "runs"])

    return groups.mapInArrow(search, f"hub long, mark binary, runs {_RUNS}")


def _cut_again(pieces: DataFrame, length: int, size: int) -> DataFrame:
    """Parts of ``pieces`` (hub, mark, doc, piece) whose passages have one anchor of ``size`` bytes: whole, whole_mark, start, doc, hub, piece and mark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, at = text_bytes(batch["piece"])
            for low, high in slices(at, _BATCH_BYTES):
                rows, starts, hubs, parts = [], [], [], []
                for row, (piece, first, last, keys) in enumerate(_anchor_runs(batch["piece"].slice(low, high - low), length, size), low):
                    raw = piece.tobytes()
                    parts += [raw[b:e] for b, e in zip(first.tolist(), (last + length).tolist(), strict=True)]
                    rows.append(np.full(len(first), row))
                    starts.append(first)
                    hubs.append(keys)
                rows = pa.array(np.concatenate(rows))
                yield pa.record_batch(
                    [batch["hub"].take(rows), batch["mark"].take(rows), pa.array(np.concatenate(starts).astype(np.int32)), batch["doc"].take(rows),
                     pa.array(np.concatenate(hubs)), pa.array(parts, pa.binary())],
                    ["whole", "whole_mark", "start", "doc", "hub", "piece"])

    parts = pieces.select("hub", "mark", "doc", "piece").mapInArrow(cut, "whole long, whole_mark binary, start int, doc long, hub long, piece binary")
    return parts.withColumn("mark", F.unhex(F.md5("piece")))


def _different(pieces: DataFrame) -> DataFrame:
    """Equal pieces of a group once, with the smallest document that has them."""
    return pieces.groupBy("hub", "mark").agg(F.min("doc").alias("doc"), F.first("piece").alias("piece"))


def _runs(pieces: DataFrame, length: int, steps: Steps, sizes: tuple[int, ...]) -> DataFrame:
    """hub, mark and runs of different pieces; groups that are too large are cut again at anchors of the first of ``sizes``, and so on.

    An anchor as long as a passage leaves a single piece in each group, so the last cut has no large groups.
    """
    collected = lambda rows: rows.groupBy("hub").agg(F.collect_list(F.struct("doc", "mark", "piece")).alias("members"))
    if not sizes:
        return _by_suffix_arrays(collected(pieces), length)
    large = steps.write(pieces.groupBy("hub").agg(F.sum(F.length("piece")).alias("size")).where(F.col("size") > GROUP_BYTES).select("hub"))
    if large.isEmpty():
        return _by_suffix_arrays(collected(pieces), length)
    small = _by_suffix_arrays(collected(pieces.join(large, "hub", "left_anti")), length)
    whole = pieces.join(large, "hub", "left_semi")
    parts = steps.write(_cut_again(whole, length, sizes[0]))
    found = _runs(steps.write(_different(parts)), length, steps, sizes[1:])
    earlier = F.filter("runs", lambda r: r["earliest"] < F.col("doc"))
    shifted = F.transform(earlier, lambda r: F.struct(*[(r[n] + F.col("start")).alias(n) for n in ("first", "last")], r["earliest"].alias("earliest")))
    found = parts.drop("piece").join(found, ["hub", "mark"]).select(F.col("whole").alias("hub"), F.col("whole_mark").alias("mark"), shifted.alias("r"))
    found = found.where("size(r) > 0").groupBy("hub", "mark").agg(F.flatten(F.collect_list("r")).alias("runs"))
    own = F.array(F.struct(F.lit(0).alias("first"), (F.length("piece") - length).alias("last"), F.col("doc").alias("earliest")))
    runs = F.concat(own, F.coalesce("runs", F.array().cast(_RUNS))).cast(_RUNS)
    return small.unionByName(whole.join(found, ["hub", "mark"], "left").select("hub", "mark", runs.alias("runs")))


def _repeats(texts: DataFrame, length: int) -> DataFrame:
    """doc, version and repeats: runs (first, last) of starts of passages that a smaller document has too."""
    with Steps(texts.sparkSession) as steps:
        return written(_found_repeats(texts, length, steps))


def _found_repeats(texts: DataFrame, length: int, steps: Steps) -> DataFrame:
    shared = steps.write(_shared_anchors(texts, length))
    pieces = steps.write(_pieces(texts.join(shared, "doc"), length).withColumn("mark", F.unhex(F.md5("piece"))))
    steps.remove(shared)
    distinct = steps.write(_different(pieces))
    places = steps.write(pieces.drop("piece"))
    steps.remove(pieces)
    runs = _runs(distinct, length, steps, (ANCHOR, (ANCHOR + length) // 2, length))
    late = F.filter("runs", lambda r: r["earliest"] < F.col("doc"))
    shifted = F.transform(late, lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    found = places.join(runs, ["hub", "mark"]).select("doc", "version", shifted.alias("r")).where("size(r) > 0")
    return found.groupBy("doc", "version").agg(F.flatten(F.collect_list("r")).alias("repeats"))


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``removed``, the byte spans (begin, end) taken out of each text, and ``kept``, the bytes that remain.

    Texts are UTF-8 bytes, null texts empty. A byte is removed if a passage of ``length`` bytes that covers it also
    starts in a document with a smaller id; passages are judged on the input. Ids are whole numbers. Rows that repeat an
    id don't remove from each other; a null id counts as larger than all others. Columns named ``removed`` and ``kept`` are replaced.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR}")
    ship_package(docs.sparkSession)
    doc, version = F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)), F.xxhash64("text")
    texts = docs.select(doc.alias("doc"), version.alias("version"), "text").where(F.octet_length("text") >= length)
    repeats = _repeats(texts, length).select(F.struct("doc", "version").alias("__row"), F.col("repeats").alias("__repeats"))
    rows = docs.drop("removed", "kept").withColumn("__row", F.struct(doc.alias("doc"), version.alias("version"))).join(repeats, "__row", "left").drop("__row")
    added = T.StructType.fromDDL("removed array<struct<begin:int,end:int>>, kept binary")

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            data, at = text_bytes(batch["text"])
            spans, kept = [], []
            for begin, end, found in zip(at[:-1], at[1:], batch["__repeats"], strict=True):
                text = data[begin:end]
                if not found.is_valid:
                    spans.append([])
                    kept.append(text.tobytes())
                    continue
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, found.values.field("first").to_numpy(), 1)
                np.add.at(edges, found.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edges) > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[False], gone]))).tolist()
                spans.append([{"begin": b, "end": e} for b, e in zip(turns[::2], turns[1::2], strict=True)])
                kept.append(text[~gone[:-1]].tobytes())
            batch = batch.drop_columns(["__repeats"])
            yield pa.record_batch([*batch.columns, pa.array(spans, spans_type), pa.array(kept, pa.binary())], [*batch.schema.names, "removed", "kept"])

    return rows.mapInArrow(take_out, T.StructType([*rows.drop("__repeats").schema.fields, *added.fields]))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and the SHA-256 of what is kept."""
    clean = remove_repeats(docs.select("doc_id", "text"))
    n_bytes, kept = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"), F.octet_length("kept").cast("long")
    return clean.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - kept).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
