"""Find benchmark items inside documents by the q-gram lemma and banded alignment.

An occurrence of an item of ``m`` characters with at most ``e`` edits shares at
least ``m - q + 1 - q * e`` of the item's q-grams with the text, all near one
diagonal (place in the text minus place in the item). Places with enough shared
q-grams in one diagonal band are aligned; everything else can't match.
Items too short for any edit are looked up as runs of whole words instead.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.buffers import map_batches, mixed, slices, text_bytes
from ligandscape.session import ship_package

Q = 8
#: ASCII letters in lower case, digits and the bytes of other characters stay; the rest is a gap.
_FOLD = np.array([c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 or 48 <= c < 58 else 32 for c in range(256)], np.uint8)
_SLOTS = 22


def edit_budget(length: int) -> int:
    """One edit for each 16 characters, so that at least half of an item's q-grams must be shared."""
    return max(0, length - Q) // (2 * Q)


def folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case with every run of other characters as one space, and their new offsets."""
    plain = _FOLD[data]
    kept = np.ones(len(data), bool)
    kept[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
    return plain[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from every place as one number."""
    code = data.astype(np.uint64)
    for width in (1, 2, 4):
        code = code[:-width] | code[width:] << np.uint64(8 * width) if len(code) > width else code[:0]
    return code


class LeakIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], least_bytes: int = 1):
        self.names, self.texts, self.left_out = [], [], []
        short: dict[int, list[tuple[bytes, str]]] = defaultdict(list)
        for name, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            plain = folded(data, np.array([0, len(data)]))[0].tobytes().strip()
            if len(plain) < max(1, least_bytes):
                self.left_out.append(name)
            elif edit_budget(len(plain)):
                self.names.append(name)
                self.texts.append(plain)
            else:
                short[len(plain)].append((plain, name))
        #: By length the sorted items without an edit budget, and the number of the first.
        self.exact: dict[int, tuple[np.ndarray, int]] = {}
        for length, some in short.items():
            some.sort()
            self.exact[length] = np.array([plain for plain, _ in some], f"S{length}"), len(self.names)
            self.names += [name for _, name in some]
        codes = [grams(np.frombuffer(t, np.uint8)) for t in self.texts]
        code = np.concatenate([*codes, np.zeros(0, np.uint64)])
        order = np.argsort(code, kind="stable")
        self.code = code[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.place = np.concatenate([*[np.arange(len(c)) for c in codes], np.zeros(0, np.int64)])[order]
        self.seen = np.zeros(1 << _SLOTS, bool)
        self.seen[mixed(code) >> np.uint64(64 - _SLOTS)] = True
        self.edits = np.array([edit_budget(len(t)) for t in self.texts], np.int64)
        self.least = np.array([len(t) - Q + 1 for t in self.texts], np.int64) - Q * self.edits
        self.stretches: list[tuple[int, int]] = []
        lengths = np.sort([len(t) for t in self.texts]).tolist()
        while lengths:
            alike = [n for n in lengths if n <= 1.25 * lengths[0]]
            reach = alike[-1] + edit_budget(alike[-1])
            self.stretches.append((-(-reach // 8) + 1, lengths[0] - Q + 1 - Q * edit_budget(lengths[0])))
            lengths = lengths[len(alike) :]
        self.band = 2 * int(self.edits.max(initial=0)) + 2

    def _dense(self, found: np.ndarray) -> np.ndarray:
        """Places of shared q-grams inside any stretch that has enough of them for some item.

        Stretches are counted in steps of 8 places, once for each class of similar item lengths.
        """
        total = np.concatenate([[0], np.cumsum(np.add.reduceat(found, np.arange(0, len(found), 8), dtype=np.int64))])
        change = np.zeros(len(total) + 1, np.int64)
        for width, least in self.stretches:
            ends = np.minimum(np.arange(len(total)) + width, len(total) - 1)
            full = np.flatnonzero(total[ends] - total >= least)
            change[full] += 1
            np.add.at(change, ends[full], -1)
        at = np.flatnonzero(found)
        return at[np.cumsum(change)[at >> 3] > 0]

    def _whole_words(self, plain: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Text and item of every exact occurrence of a short item that begins and ends with a word."""
        edge = np.zeros(len(plain) + 1, bool)
        edge[:-1] = plain == 32
        edge[1:] |= edge[:-1]
        edge[starts] = True
        words = np.flatnonzero(edge[:-1] & (plain != 32))
        for length, (items, first) in self.exact.items():
            begin = words[words + length <= len(plain)]
            begin = begin[edge[begin + length]]
            if not len(begin):
                continue
            found = np.lib.stride_tricks.sliding_window_view(plain, length)[begin].view(items.dtype).ravel()
            left, right = np.searchsorted(items, found), np.searchsorted(items, found, "right")
            for k in np.flatnonzero(left < right).tolist():
                text = int(np.searchsorted(starts, begin[k], "right")) - 1
                if begin[k] + length <= starts[text + 1]:
                    yield from ((text, first + i) for i in range(left[k], right[k]))

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, dict[int, int]]:
        """Edits of the best occurrence by text and item, where it keeps to the item's budget."""
        hits: dict[int, dict[int, int]] = defaultdict(dict)
        if not self.names:
            return hits
        for first, end in slices(offsets):
            low = offsets[first]
            plain, starts = folded(data[low : offsets[end]], offsets[first : end + 1] - low)
            for t, i in self._whole_words(plain, starts):
                hits[first + t][int(i)] = 0
            code = grams(plain)
            if not len(code) or not self.texts:
                continue
            at = self._dense(self.seen[mixed(code) >> np.uint64(64 - _SLOTS)])
            left, right = np.searchsorted(self.code, code[at]), np.searchsorted(self.code, code[at], "right")
            counts = right - left
            at = np.repeat(at, counts)
            entry = np.arange(len(at)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(left, counts)
            item, diagonal = self.item[entry], at - self.place[entry] + len(max(self.texts, key=len))
            text = np.searchsorted(starts, at, "right") - 1
            for shift in (0, self.band // 2 + 1):
                band = (diagonal + shift) // (self.band + 1)
                keys, number = np.unique(np.stack([text, item, band]), axis=1, return_counts=True)
                for t, i, b in keys[:, number >= self.least[keys[1]]].T.tolist():
                    if hits[first + t].get(i) == 0:
                        continue
                    begin = b * (self.band + 1) - shift - len(max(self.texts, key=len)) - int(self.edits[i])
                    edits = self._align(plain[starts[t] : starts[t + 1]], begin - int(starts[t]), i)
                    if edits is not None:
                        hits[first + t][i] = min(edits, hits[first + t].get(i, edits))
        return hits

    def _align(self, text: np.ndarray, begin: int, i: int) -> int | None:
        """Fewest edits that turn item ``i`` into a stretch of ``text`` on the diagonals from ``begin`` on."""
        item, budget = np.frombuffer(self.texts[i], np.uint8), int(self.edits[i])
        width = self.band + 2 * budget + 2
        region = np.zeros(width + len(item), np.uint8)
        low, high = max(0, begin), min(len(text), begin + len(region))
        region[low - begin : max(low, high) - begin] = text[low:high]
        if self.texts[i] in region.tobytes():
            return 0
        steps, cost = np.arange(width), np.zeros(width, np.int64)
        for k, c in enumerate(item):
            new = cost + (region[k : k + width] != c)
            new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(new - steps) + steps
            if cost.min() > budget:
                return None
        return int(cost.min())


def find_leaks(docs: DataFrame, benchmark: DataFrame, block_bytes: int = 4 << 20, least_bytes: int = 1) -> DataFrame:
    """``docs`` with ``leaks``, an array of (item_id string, edits int) for the benchmark items in each text.

    Letter case, punctuation and spacing don't count; of the rest, one edit for
    each 16 characters of the item may differ. Items too short for an edit, under 24 bytes,
    have to occur as whole words. Null and empty texts have no leaks. Null items are not searched, nor
    are items without letters and digits; a warning names them. Very short items match by chance: raise ``least_bytes``
    to leave out those with fewer bytes of letters, digits and single spaces.
    Repeated items are reported once for each distinct id. The benchmark is a
    query set: it is searched in blocks of ``block_bytes`` of text, and each block is
    one pass over the documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found, left_out = docs, []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        built = LeakIndex([tuple(r) for r in block], least_bytes)
        left_out += built.left_out
        shared = spark.sparkContext.broadcast(built)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kind = pa.list_(pa.struct([("item_id", pa.string()), ("edits", pa.int32())]))
            index = shared.value
            for batch in batches:
                hits = index.search(*text_bytes(batch["text"]))
                rows = [
                    [{"item_id": index.names[i], "edits": e} for i, e in sorted(hits[t].items())] if t in hits else []
                    for t in range(batch.num_rows)
                ]
                yield pa.record_batch([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "_block"])

        found = map_batches(found, search, "_block array<struct<item_id:string,edits:int>>")
        found = found.withColumn("leaks", F.concat("leaks", "_block") if k else F.col("_block")).drop("_block")
    if left_out:
        warnings.warn(f"{len(left_out)} benchmark items under {least_bytes} bytes are not searched: {', '.join(map(str, left_out))}", stacklevel=2)
    return found


def document_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, whether it is free of benchmark items (``kept``), and the items it holds."""
    return find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", (F.size("leaks") == 0).alias("kept"), F.size("leaks").alias("n_items"), "leaks"
    )
