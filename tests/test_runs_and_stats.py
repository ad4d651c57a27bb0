"""Ordered scans split into blocks, energy statistics and landscape arithmetic on small built cases."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ligandscape.operators.energy import binding_energy
from ligandscape.operators.runs import consecutive_runs, running_totals


def _brute_runs(frames):
    frames = sorted(set(frames))
    out, start = [], None
    for i, f in enumerate(frames):
        if start is None:
            start = f
        if i + 1 == len(frames) or frames[i + 1] != f + 1:
            out.append((start, f - start + 1))
            start = None
    return out


@pytest.mark.parametrize("block", [2, 3, 5, 4096])
def test_consecutive_runs_match_brute_force_for_any_block(spark, block):
    rng = np.random.default_rng(block)
    rows = []
    truth = {}
    for key in ("a", "b"):
        frames = [int(f) for f in np.nonzero(rng.random(60) < 0.6)[0]] + [0, 1, 2, 3]
        rows += [(key, f) for f in frames]
        truth[key] = sorted(_brute_runs(frames))
    df = spark.createDataFrame(rows, "k string, frame int")
    got = {}
    for r in consecutive_runs(df, ["k"], block=block).collect():
        got.setdefault(r.k, []).append((r.start, r.length))
    assert {k: sorted(v) for k, v in got.items()} == truth


def test_running_totals_cross_blocks(spark):
    df = spark.createDataFrame([("s", f, float(f)) for f in range(10)], "k string, frame int, v double")
    rows = running_totals(df, ["k"], "frame", "v", block=3).orderBy("frame").collect()
    assert [r.n for r in rows] == list(range(1, 11))
    assert [r.running_sum for r in rows] == [float(sum(range(f + 1))) for f in range(10)]


def test_binding_energy_small_case(spark):
    rows = []
    for frame, comp in ((0, -110.0), (1, -114.0)):
        for term in ("VDWAALS", "EEL", "EGB", "ESURF"):
            share = 1.0 if term == "VDWAALS" else 0.0
            rows += [
                ("T", "H", frame, "complex", None, term, comp * share),
                ("T", "H", frame, "receptor", None, term, -80.0 * share),
                ("T", "H", frame, "ligand", None, term, -20.0 * share),
            ]
    rows.append(rows[0])  # a repeated solver row counts once
    df = spark.createDataFrame(rows, "target string, hit string, frame int, species string, residue string, term string, energy double")
    got = {r.term: r for r in binding_energy(df).collect()}
    assert got["TOTAL"].frames == 2 and got["TOTAL"].mean == -12.0
    assert abs(got["TOTAL"].sd - 2.0) < 1e-12 and abs(got["TOTAL"].sem - math.sqrt(2)) < 1e-9
