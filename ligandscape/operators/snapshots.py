"""Trajectory frames as one row each: whole molecules, fits and sums over frames.

``snapshots`` gathers the coordinates of a frame into arrays where they are read, shuffles these once, by system and
block of frames, and joins the arrays of every frame in ``atom_id`` order. Whatever
comes later works on these rows one by one, so nothing is shuffled by frame
again, and a long trajectory stays spread over its blocks. Columns:

- ``target, hit, frame, time_ps`` and ``box`` (three box vectors as nine values);
- ``atom_id, mass, flags, x, y, z``: arrays with one entry for each atom. Bit k of ``flags`` marks members of the k-th group;
- ``missing``: for each group, how many members the frame lacks; -1 where the system has no such group.

A sum over frames is taken by every task for itself, as one array for each
system it meets, and these arrays are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ligandscape.functions.arrays import list_matrix, summed_arrays
from ligandscape.functions.images import nearest_shifts
from ligandscape.operators.fitting import kabsch
from ligandscape.operators.selection import frame_table
from ligandscape.session import limit_batches, ship_package, stored
from ligandscape.sources.text import read_index_groups

SYS = ["target", "hit"]
FRAME = ["target", "hit", "frame"]
XYZ = ["x", "y", "z"]
#: Frames of a system that are shuffled together. Tasks that sum over frames hand on one array for each system they meet,
#: so short blocks would spread every system over all tasks.
BLOCK = 1024
#: Bytes of snapshots that a task works on at a time, however many arrive together.
PART_BYTES = 1 << 22

_SNAPSHOT = (
    "target string, hit string, frame int, time_ps double, box array<double>, missing array<int>, "
    "atom_id array<int>, mass array<double>, flags array<int>, x array<double>, y array<double>, z array<double>"
)

#: What is known of an atom in a frame.
_ATOM = ("atom_id", "mol_id", "mass", "flags", *XYZ)
_GATHERED = (
    "target string, hit string, frame int, key long, "
    "atom_id array<int>, mol_id array<int>, mass array<double>, flags array<int>, x array<double>, y array<double>, z array<double>"
)


def group_flags(docs: DataFrame, groups: Sequence[int]) -> DataFrame:
    """``target, hit, atom_id, flags`` of all members of the numbered index groups; bit k stands for ``groups[k]``."""
    bit = F.element_at(F.create_map(*[F.lit(v) for k, g in enumerate(groups) for v in (g, 1 << k)]), F.col("group_id"))
    members = read_index_groups(docs).where(F.col("group_id").isin(*groups))
    return members.groupBy(*SYS, "atom_id").agg(F.bit_or(bit).alias("flags"))


def has_group(k: int) -> Column:
    """Whether a snapshot holds every member of the k-th group."""
    return F.col("missing")[k] == 0


def small_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES``, so that memory doesn't grow with the number of frames in a task."""
    for batch in batches:
        step = max(1, len(batch) * PART_BYTES // max(batch.nbytes, 1))
        for first in range(0, len(batch), step):
            yield batch.slice(first, step)


def _whole_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end with the last row of a frame."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[last is not None and keys[0] != last], keys[1:] != keys[:-1]]))
        last = keys[-1]
        if len(starts):
            yield pa.concat_batches([*held, batch.slice(0, starts[-1])])
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.concat_batches(held)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The atoms of each frame in a batch as one row of arrays."""
    for batch in batches:
        if not len(batch):
            continue
        keys = batch["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        offsets = np.append(first, len(keys))
        named = batch.take(pa.array(order[first]))
        column = lambda name: batch[name].fill_null(-1) if name == "mol_id" else batch[name]
        yield pa.record_batch(
            {name: named[name] for name in (*FRAME, "key")}
            | {name: _lists(column(name).to_numpy(zero_copy_only=False)[order], offsets) for name in _ATOM})


def _packed(rows: pa.RecordBatch, groups: int, whole: str, compact: bool, chosen: bool) -> pa.RecordBatch | None:
    """One row for each frame of ``rows``, which are sorted by frame and have one head row in each frame."""
    keys, is_head = rows["key"].to_numpy(), rows["atom_id"].is_null().to_numpy(zero_copy_only=False)
    number = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
    heads = np.flatnonzero(is_head)
    if not len(heads) or len(heads) == len(rows):
        return None
    slot = np.full(number[-1] + 1, -1)
    slot[number[heads]] = np.arange(len(heads))
    at = np.flatnonzero(~is_head & (slot[number] >= 0))
    parts = rows.take(pa.array(at))
    frame = np.repeat(slot[number[at]], parts["atom_id"].value_lengths().to_numpy())
    atom, mol, mass, flags, *place = (parts[name].flatten().to_numpy(zero_copy_only=False) for name in _ATOM)
    place = np.stack(place, axis=1)
    if whole == "groups":
        # Every group gets its own copy of its atoms, as if these were molecules of their own.
        own, group = np.nonzero(flags[:, None] >> np.arange(groups) & 1)
        frame, atom, mass, place = frame[own], atom[own], mass[own], place[own]
        mol, flags = mol[own] * groups + group, (1 << group).astype(np.int32)
    order = np.lexsort((atom, mol, frame))
    again = np.zeros(len(order), bool)
    again[1:] = np.logical_and.reduce([v[order[1:]] == v[order[:-1]] for v in (atom, mol, frame)])
    order = order[~again]
    frame, atom, mol, mass, flags, place = (v[order] for v in (frame, atom, mol, mass, flags, place))
    head = rows["head"].take(pa.array(heads))
    head = list_matrix(head, len(head[0]))
    boxes = head[:, 1:10].reshape(-1, 3, 3)
    if len(atom) and whole != "no":
        begin = np.concatenate([[True], (frame[1:] != frame[:-1]) | (mol[1:] != mol[:-1])])
        first = np.flatnonzero(begin)
        away = np.diff(place, axis=0, prepend=place[:1])
        away[first] = 0
        shift = np.cumsum(nearest_shifts(away, boxes, frame), axis=0)
        molecule = np.cumsum(begin) - 1
        place = place + np.einsum("ij,ijk->ik", shift - shift[first][molecule], boxes[frame])
        if compact:
            total = np.add.reduceat(mass, first)
            center = np.add.reduceat(place * mass[:, None], first) / total[:, None]
            move = nearest_shifts(center - boxes.sum(1)[frame[first]] / 2, boxes, frame[first])
            place = place + np.einsum("ij,ijk->ik", move, boxes[frame[first]])[molecule]
    order = np.lexsort((atom, frame))
    if chosen:
        order = order[flags[order] > 0]
    counts = np.bincount(frame[order], minlength=len(heads))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    needed = head[:, 10:].astype(np.int32)
    held = np.stack([np.bincount(frame, flags >> k & 1, len(heads)) for k in range(needed.shape[1])], axis=1) if needed.size else needed
    missing = np.where(needed > 0, needed - held, -1).astype(np.int32)
    named = rows.take(pa.array(heads))
    packed = pa.record_batch({
        "target": named["target"], "hit": named["hit"], "frame": named["frame"], "time_ps": pa.array(head[:, 0]),
        "box": pa.array(list(head[:, 1:10])), "missing": pa.array(list(missing), pa.list_(pa.int32())),
        "atom_id": _lists(atom[order], offsets), "mass": _lists(mass[order], offsets), "flags": _lists(flags[order], offsets),
        **{a: _lists(place[order, k], offsets) for k, a in enumerate(XYZ)},
    })
    return packed.filter(pa.array(counts > 0))


def snapshots(
    coords: DataFrame, frames: DataFrame, atoms: DataFrame, members: DataFrame | None = None, groups: int = 0,
    whole: str = "molecules", compact: bool = True,
) -> DataFrame:
    """One row for each frame that has a row in ``frames`` and atoms in ``coords``; repeated rows count once.

    ``members`` (see ``group_flags``, for ``groups`` groups) picks the atoms; without it all are taken.
    ``whole="molecules"`` makes the molecules of these atoms whole: in ``atom_id`` order, every atom takes the
    image nearest the one before it. ``whole="groups"`` does so within the members of each group alone; an atom of
    several groups then has an entry for each. ``whole="no"`` leaves positions as they are. ``compact`` then puts each
    molecule's centre of mass into the image nearest the centre of the box.
    """
    ship_package(coords.sparkSession)
    limit_batches(coords.sparkSession, PART_BYTES)
    info = atoms.dropDuplicates([*SYS, "atom_id"]).select(*SYS, "atom_id", "mol_id", "mass")
    times = frame_table(frames)
    head = F.concat(F.array("time_ps"), "box")
    if members is None:
        info = info.withColumn("flags", F.lit(0))
    else:
        info = info.join(members, [*SYS, "atom_id"], "left").withColumn("flags", F.coalesce("flags", F.lit(0)))
        if whole == "molecules":
            info = info.withColumn("_any", F.max("flags").over(Window.partitionBy(*SYS, "mol_id"))).where("_any > 0").drop("_any")
        else:
            info = info.where("flags > 0")
        needed = F.array(*[F.count_if(F.col("flags").bitwiseAND(1 << k) > 0).cast("double") for k in range(groups)])
        times = times.join(members.groupBy(*SYS).agg(needed.alias("needed")), SYS)
        head = F.concat(head, "needed")
    # Stored, the atom table has a known size: Spark sends it to all tasks if it is small, and shuffles both sides if not.
    # The key names the frame in one number, so that tasks see where a frame ends.
    rows = coords.join(stored(info), [*SYS, "atom_id"]).select(*FRAME, F.xxhash64(*FRAME).alias("key"), *_ATOM)
    rows = rows.mapInArrow(_gathered, _GATHERED).withColumn("head", F.lit(None).cast("array<double>"))
    nothing = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in _ATOM]
    heads = times.select(*FRAME, F.xxhash64(*FRAME).alias("key"), *nothing, head.alias("head"))
    ordered = rows.union(heads).repartition(*SYS, F.floor(F.col("frame") / BLOCK)).sortWithinPartitions(*FRAME)

    chosen = members is not None

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_frames(small_parts(batches)):
            packed = _packed(batch, groups, whole, compact, chosen)
            if packed is not None:
                yield packed

    return ordered.mapInArrow(pack, _SNAPSHOT)


def atom_rows(snaps: DataFrame) -> DataFrame:
    """Snapshots as one row for each atom: ``target, hit, frame, atom_id, x, y, z``."""
    return snaps.select(*FRAME, F.inline(F.arrays_zip("atom_id", *XYZ)))


def at_frames(snaps: DataFrame, chosen: DataFrame) -> DataFrame:
    """The snapshots of a few ``chosen`` frames (``target, hit, frame``). Stored, these go to all tasks, and no snapshot is shuffled."""
    return snaps.join(stored(chosen.select(*FRAME)), FRAME, "left_semi")


def reference_snapshots(snaps: DataFrame, group: int) -> DataFrame:
    """Each system's first snapshot that holds the whole group, as the reference of a fit."""
    first = snaps.where(has_group(group)).groupBy(*SYS).agg(F.min("frame").alias("frame"))
    return stored(at_frames(snaps, first))


def per_row(function: Callable[..., Iterator], names: Sequence[str]) -> Callable[[Iterator], Iterator]:
    """A function over Arrow batches that calls ``function(batch, rows)``; ``rows`` gives each row's list columns as numpy arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_parts(batches):
            lists = []
            for name in names:
                column = batch[name]
                ends = column.offsets.to_numpy()
                values, ends = column.values[ends[0] : ends[-1]].to_numpy(zero_copy_only=False), ends - ends[0]
                lists.append([values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])
            yield from function(batch, zip(*lists, strict=True))
    return run


def fitted(
    snaps: DataFrame, reference: DataFrame, group: int, keep: int | None = None, relative: bool = False, measure: int | None = None
) -> DataFrame:
    """Snapshots moved onto each system's reference by the fit of one group, weighted by mass.

    Only frames with the whole group and a reference are returned, with the atoms of the group ``keep`` (default: all).
    ``reference`` has one snapshot for each system; stored, it goes to all tasks, and no frame is shuffled. ``relative`` gives positions less those of the reference, which must have the
    same atoms. ``measure`` adds ``rmsd``, the deviation of a group from its place in
    the reference; it is null where either side lacks a member.
    """
    ship_package(snaps.sparkSession)
    ref = reference.where(has_group(group)).select(*SYS, *[F.col(c).alias(f"ref_{c}") for c in ("flags", "missing", *XYZ)])
    joined = snaps.where(has_group(group)).join(ref, SYS)
    schema = T.StructType([*snaps.schema.fields, T.StructField("rmsd", T.DoubleType())])

    def fit(batch: pa.RecordBatch, rows: Iterator) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {name: [] for name in ("atom_id", "mass", "flags", *XYZ, "rmsd")}
        for atom, mass, flags, missing, x, y, z, ref_flags, ref_missing, rx, ry, rz in rows:
            place, target = np.stack([x, y, z], axis=1), np.stack([rx, ry, rz], axis=1)
            inside, ref_inside = flags >> group & 1 > 0, ref_flags >> group & 1 > 0
            weight = mass[inside] / mass[inside].sum()
            center, aim = weight @ place[inside], weight @ target[ref_inside]
            moment = ((place[inside] - center) * weight[:, None]).T @ (target[ref_inside] - aim)
            place = (place - center) @ kabsch(moment[None])[0].T + aim
            rmsd = None
            if measure is not None and missing[measure] == 0 == ref_missing[measure]:
                chosen, ref_chosen = flags >> measure & 1 > 0, ref_flags >> measure & 1 > 0
                rmsd = float(np.sqrt(mass[chosen] @ ((place[chosen] - target[ref_chosen]) ** 2).sum(1) / mass[chosen].sum()))
            if keep is not None:
                held, ref_held = flags >> keep & 1 > 0, ref_flags >> keep & 1 > 0
                atom, mass, flags, place, target = atom[held], mass[held], flags[held], place[held], target[ref_held]
            if relative:
                place = place - target
            for name, value in zip(out, (atom, mass, flags, *place.T, rmsd), strict=True):
                out[name].append(value)
        yield pa.record_batch([pa.array(out[f.name], _arrow(f)) if f.name in out else batch[f.name] for f in schema], schema.names)

    return joined.mapInArrow(per_row(fit, ("atom_id", "mass", "flags", "missing", *XYZ, "ref_flags", "ref_missing", "ref_x", "ref_y", "ref_z")), schema)


def _arrow(field: T.StructField) -> pa.DataType:
    kinds = {"integer": pa.int32(), "double": pa.float64()}
    kind = field.dataType
    return pa.list_(kinds[kind.elementType.typeName()]) if isinstance(kind, T.ArrayType) else kinds[kind.typeName()]


def frame_sums(snaps: DataFrame, value: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``target, hit, atom_id, frames, sums``: ``value`` of each system's frames, added up.

    All frames of a system have the same atoms. ``value`` takes a matrix, one
    row of 3 n coordinates (x, y, z of each atom in turn) for each frame, and
    returns the array to add up.
    """
    ship_package(snaps.sparkSession)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sums, frames, atoms = None, None, 0, None
        row = lambda: pa.record_batch([
            pa.array([held[0]]), pa.array([held[1]]), pa.array([atoms], pa.list_(pa.int32())),
            pa.array([np.concatenate([[frames], sums])])], [*SYS, "atom_id", "sums"])
        for batch in small_parts(batches):
            systems = list(zip(batch["target"].to_pylist(), batch["hit"].to_pylist(), strict=True))
            first = 0
            while first < len(systems):
                end = first + 1
                while end < len(systems) and systems[end] == systems[first]:
                    end += 1
                part = batch.slice(first, end - first)
                x = np.stack([part[a].flatten().to_numpy().reshape(end - first, -1) for a in XYZ], axis=2).reshape(end - first, -1)
                if held is not None and held != systems[first]:
                    yield row()
                    sums, frames = None, 0
                held, atoms = systems[first], part["atom_id"][0].values.to_numpy()
                sums = value(x) if sums is None else sums + value(x)
                frames += end - first
                first = end
        if held is not None:
            yield row()

    parts = snaps.select(*SYS, "atom_id", *XYZ).mapInArrow(total, "target string, hit string, atom_id array<int>, sums array<double>")
    sums = summed_arrays(parts, [*SYS, "atom_id"], "sums")
    return sums.select(*SYS, "atom_id", F.col("sums")[0].cast("long").alias("frames"), F.slice("sums", 2, F.size("sums") - 1).alias("sums"))


def fluctuations(relative: DataFrame) -> DataFrame:
    """``target, hit, atom_id, msf``: mean squared distance of each atom from its mean place, over all frames of fitted snapshots."""
    sums = frame_sums(relative, lambda x: np.concatenate([x.sum(0), (x**2).sum(0)]))
    mean = lambda i: F.get("sums", i) / F.col("frames")
    size = F.size("atom_id") * 3
    spread = lambda i: sum((mean(size + i * 3 + k) - mean(i * 3 + k) ** 2 for k in range(3)), F.lit(0.0))
    values = F.transform("atom_id", lambda atom, i: F.struct(atom.alias("atom_id"), F.greatest(spread(i), F.lit(0.0)).alias("msf")))
    return sums.select(*SYS, F.inline(values))
