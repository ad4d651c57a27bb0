"""Streams over folders of part files, across restarts, and rewritten trajectory files."""

from __future__ import annotations

import pyarrow as pa

from ligandscape.operators import snapshots
from ligandscape.plans import sinks
from ligandscape.session import stored
from ligandscape.sources.tables import SCHEMAS


def test_a_frame_that_became_whole_leaves_the_quarantine(spark, tmp_path):
    coords = spark.createDataFrame([("T", "H", f, a, 0.0, 0.0, 0.0) for f in (0, 1) for a in (1, 1, 2)], SCHEMAS["coords"])
    frames = spark.createDataFrame([("T", "H", f, 1.0 * f, [1.0] * 9) for f in (0, 1)], SCHEMAS["frames"])
    for last in ("incomplete", "ok"):
        status = spark.createDataFrame([("T", "H", 0, "ok"), ("T", "H", 1, last)], "target string, hit string, frame int, status string")
        sinks.write_ingested(coords, frames, status, str(tmp_path / "out"))
        back = spark.read.parquet(str(tmp_path / "out" / "frames"))
        assert back.count() == 4 and back.where("quarantined").count() == (0 if last == "ok" else 2)


def test_landscape_values_are_written_as_they_are(spark, tmp_path):
    grid = spark.createDataFrame([("T", "H", 0, 0, 1234.5, -0.25, 1e-7)], "target string, hit string, ix int, iy int, pc1 double, pc2 double, g double")
    sinks.write_xyz(grid, str(tmp_path / "xyz"))
    assert [float(x) for x in spark.read.text(str(tmp_path / "xyz")).first()[0].split()] == [1234.5, -0.25, 1e-7]


def test_tasks_get_long_trajectories_in_small_batches(spark):
    atoms = spark.range(1000).selectExpr("'T' target", "'H' hit", "int(id) atom_id", "0 mol_id", "1D mass")
    frames = spark.range(400).selectExpr("'T' target", "'H' hit", "int(id) frame", "double(id) time_ps", "array(9D, 0D, 0D, 0D, 9D, 0D, 0D, 0D, 9D) box")
    coords = frames.select("target", "hit", "frame").join(atoms.select("atom_id")).selectExpr("*", "1D x", "2D y", "3D z")
    snaps = snapshots.snapshots(coords, frames, atoms, whole="no")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([len(batch)]), "bytes": pa.array([batch.nbytes])})

    # Read back in one piece, the frames are far more than a task should get at a time.
    found = stored(snaps).coalesce(1).mapInArrow(sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 400
    assert max(r["bytes"] for r in found) <= snapshots.PART_BYTES


def test_a_few_frames_are_found_without_a_shuffle(spark, capsys):
    snaps = spark.range(10).selectExpr("'T' target", "'H' hit", "int(id) frame", "id place")
    # The size of the result can't be told from that of what it is computed from.
    chosen = spark.range(10_000_000).selectExpr("'T' target", "'H' hit", "int(id % 7) frame").groupBy("target", "hit").agg({"frame": "max"})
    found = snapshots.at_frames(snaps, chosen.withColumnRenamed("max(frame)", "frame"))
    found.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert [r["place"] for r in found.collect()] == [6]


def test_frames_of_a_system_stay_together(spark):
    atoms = spark.range(2).selectExpr("'T' target", "'H' hit", "int(id) atom_id", "0 mol_id", "1D mass")
    frames = spark.range(1000).selectExpr("'T' target", "'H' hit", "int(id) frame", "double(id) time_ps", "array(9D, 0D, 0D, 0D, 9D, 0D, 0D, 0D, 9D) box")
    coords = frames.select("target", "hit", "frame").join(atoms.select("atom_id")).selectExpr("*", "1D x", "2D y", "3D z")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        tasks = snapshots.snapshots(coords, frames, atoms, whole="no").selectExpr("spark_partition_id() task").distinct().count()
    finally:
        spark.conf.unset(setting)
    assert tasks == 1
