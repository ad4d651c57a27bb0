"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Texts with equal shingle sets form a class first, and only classes are
compared. Classes that agree on all minima of a band meet in a bucket, whose
smallest member is their hub. Members of a hub with a packed signature close to
another's are compared on their full sets: first with the hub, and those it is not similar
to with all others. Large groups are compared in blocks, so that no link is lost and none is too large for a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape.llm.buffers import hashed_words, mixed
from ligandscape.llm.components import connected_components
from ligandscape.llm.text import checkpointed
from ligandscape.session import ship_package

BANDS, ROWS = 32, 4
_MINIMA = BANDS * ROWS
_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 1 << 32, _MINIMA, np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, _MINIMA, np.uint32)
_SECOND = np.uint64(0x5851F42D4C957F2D)
#: Members of a bucket that are compared with one another in one task, at most twice this number.
BLOCK = 2_000
#: How far under the limit an estimate from the packed bits may lie; five standard errors.
_MARGIN = 0.22


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its runs of ``size`` words.

    A-Z count as lower case. A text with fewer words has its whole sequence as one; a text without words has none.
    """
    for word, at in hashed_words(texts):
        runs = word[: max(0, len(word) - size + 1)].copy()
        for k in range(1, size):
            runs = mixed(runs + np.uint64(k)) + word[k : k + len(runs)]
        for low, high in zip(at[:-1], at[1:], strict=True):
            if high - low >= size:
                yield np.unique(runs[low : high - size + 1])
            elif high > low:
                whole = np.uint64(high - low)
                for w in word[low:high]:
                    whole = mixed(np.array([whole + w]))[0]
                yield np.array([whole])
            else:
                yield word[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of ``_MINIMA`` hash functions over a non-empty set."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 512):
        lowest = np.minimum(lowest, (short[at : at + 512, None] * _FACTORS + _SHIFTS).min(0))
    return lowest


def similarity(differing):
    """Jaccard similarity estimated from the number of minima whose two low bits differ.

    Low bits of different minima agree by chance one time in four, which the estimate takes off.
    """
    return 1 - differing / (_MINIMA * 0.75)


def _described(docs: DataFrame, size: int) -> DataFrame:
    """id, version, n, set_key (of the whole set), bands and bits of every document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            n, keys, bands, bits = [], [], [], []
            for s in shingle_sets(batch["text"], size):
                n.append(len(s))
                keys.append(mixed(s).sum(dtype=np.uint64).tobytes() + mixed(s ^ _SECOND).sum(dtype=np.uint64).tobytes())
                if not len(s):
                    bands.append(None)
                    bits.append(None)
                    continue
                low = mixed(signature(s).astype(np.uint64))
                key = place
                for k in range(ROWS):
                    key = mixed(key + low[k::ROWS])
                bands.append(key.view(np.int64))
                planes = np.stack([low & np.uint64(1), low >> np.uint64(1) & np.uint64(1)]).astype(bool)
                bits.append(np.packbits(planes, axis=1).view(np.int64).ravel())
            longs = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch["id"], batch["version"], pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, longs), pa.array(bits, longs)],
                ["id", "version", "n", "set_key", "bands", "bits"],
            )

    return docs.mapInArrow(describe, "id long, version long, n long, set_key binary, bands array<long>, bits array<long>")


def _by_blocks(members: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` on every two blocks of about ``BLOCK`` members of a hub; the hub itself is in all of them.

    ``members`` has hub and id. ``compare`` gets the columns and ``first``, ``second``: whether a row is in the first and second block.
    """
    blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 0")
    own = F.when(F.col("id") != F.col("hub"), F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    pairs = lambda k: F.transform(every, lambda o: F.struct(F.least(k, o).alias("i"), F.greatest(k, o).alias("j")))
    groups = F.when(F.col("own").isNull(), F.flatten(F.transform(every, pairs))).otherwise(pairs(F.col("own")))
    return (
        members.join(blocks, "hub").withColumn("own", own).withColumn("g", F.explode(F.array_distinct(groups)))
        .select(*members.columns, "g.i", "g.j", (F.coalesce("own", "g.i") == F.col("g.i")).alias("first"),
                (F.coalesce("own", "g.j") == F.col("g.j")).alias("second"))
        .groupBy("hub", "i", "j").applyInArrow(compare, schema)
    )


def _promising(members: DataFrame, percent: int) -> DataFrame:
    """The members (hub, id, bits) whose packed signature is close to that of another member of their hub."""
    least = percent / 100 - _MARGIN

    def compare(table: pa.Table) -> pa.Table:
        bits = np.stack(table["bits"].to_numpy()).view(np.uint64)
        second = np.flatnonzero(table["second"].to_numpy())
        near = np.zeros(len(bits), bool)
        for k in np.flatnonzero(table["first"].to_numpy()):
            planes = bits[second] ^ bits[k]
            alike = similarity(np.bitwise_count(planes[:, :2] | planes[:, 2:]).sum(1)) >= least
            other = second[alike & (second != k)]
            near[other] = True
            near[k] |= len(other) > 0
        return table.select(["hub", "id"]).filter(pa.array(near))

    return _by_blocks(members, compare, "hub long, id long").distinct()


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar members (hub, id, s: the full shingle set) of each hub.

    Members similar to the hub are linked with it. Every other member is compared with all, and linked once with each component it is similar to.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, hub = table["id"].to_numpy(), table["hub"][0].as_py()
        column = table["s"].combine_chunks()
        start = column.offsets.to_numpy()
        _, code = np.unique(column.values.to_numpy(), return_inverse=True)
        code, size = code[: start[-1]], np.diff(start)
        mark = np.zeros(int(code.max()) + 1, bool)
        group = np.arange(len(ids))
        links: list[tuple[int, int]] = []
        order = sorted(range(len(ids)), key=lambda k: ids[k] != hub)
        for k in order:
            if k != order[0] and group[k] == group[order[0]]:
                continue
            own = code[start[k] : start[k + 1]]
            mark[own] = True
            both = np.add.reduceat(mark[code], start[:-1], dtype=np.int64)
            mark[own] = False
            alike = np.flatnonzero((100 * both >= percent * (size + size[k] - both)) & (group != group[k]))
            alike = alike[np.unique(group[alike], return_index=True)[1]]
            links += [(int(ids[k]), int(ids[other])) for other in alike]
            group[np.isin(group, group[alike])] = group[k]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _by_blocks(members, compare, "a long, b long").distinct()


def _full_sets(texts: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """node and s, the shingle set, of ``classes`` (node, and id and version of a text that has the set)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [s.view(np.int64) for s in shingle_sets(part["text"], size)]
                yield pa.record_batch([part["node"], pa.array(found, pa.list_(pa.int64()))], ["node", "s"])

    return texts.join(classes, ["id", "version"]).select("node", "text").mapInArrow(sets, "node long, s array<long>").dropDuplicates(["node"])


def _grouped(docs: DataFrame, size: int, percent: int, id_column: str) -> DataFrame:
    """id, version (a hash of the text), n and component_id of every row of ``docs``.

    Classes of equal sets are numbered, since texts that share an id may belong to different ones.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64("text").alias("version"), "text")
    every = _described(texts, size).transform(checkpointed)
    classes = every.where("n > 0 and id is not null").groupBy("set_key").agg(
        F.min(F.struct("id", "version")).alias("first"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    ).select("set_key", "first.id", "first.version", "bands", "bits", F.monotonically_increasing_id().alias("node")).transform(checkpointed)
    placed = classes.select(F.explode("bands").alias("key"), F.col("node").alias("id"))
    hubs = placed.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    bits = classes.select(F.col("node").alias("id"), "bits")
    members = placed.join(hubs.select("key", "hub"), "key").select("hub", "id").distinct().join(bits, "id")
    near = _promising(members, percent).transform(checkpointed)
    compared = classes.select("node", "id", "version").join(near.select(F.col("id").alias("node")).distinct(), "node")
    full = _full_sets(texts, compared, size).withColumnRenamed("node", "id")
    linked = connected_components(_links(near.join(full, "id"), percent)).withColumnRenamed("id", "node")
    linked = classes.select("node", "id").join(linked, "node")
    lowest = linked.groupBy("component").agg(F.min("id").alias("lowest"))
    own = classes.select("set_key", "node", "id").join(linked.join(lowest, "component").select("node", "lowest"), "node", "left").select(
        "set_key", F.coalesce("lowest", "id").alias("component_id"))
    result = every.select("id", "version", "n", F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
    return result.join(own, "set_key", "left").select("id", "version", "n", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked where their sets of ``size``-word shingles have a Jaccard
    similarity of at least ``percent`` percent. ``component_id`` is the smallest id
    reachable over links; the document that has it is ``kept``. Null, empty and blank texts have no
    shingles and no links. Rows that repeat an id are told apart by their texts, each with its own links. Ids are whole
    numbers; rows with a null id stay alone, with a null component, and are kept.
    """
    return _grouped(docs, size, percent, id_column).select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), "component_id", F.col("component_id").eqNullSafe(F.col("id")).alias("kept")
    )


def deduplicate(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of every group the document with the smallest ``doc_id`` stays.

    Of rows that repeat both id and text one stays; different texts that share the smallest id of their group all stay, and so do rows with a null id.
    """
    kept = _grouped(docs, size, percent, "doc_id").where("component_id = id").select("id", "version").distinct()
    # Joined and told apart by the same two columns, the texts are shuffled once.
    keyed = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("own"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))
    one = keyed.join(kept, ["id", "version"], "left_semi").dropDuplicates(["id", "version", "doc_id", "text"]).select(
        [F.col("text") if c == "text" else F.col("own")[c].alias(c) for c in docs.columns])
    return one.unionByName(docs.where("doc_id is null"))
