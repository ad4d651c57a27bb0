"""Report writers produce one ordered file per system and a single summary file."""

from __future__ import annotations

import glob
import os

from ligandscape.plans import sinks


def test_per_system_reports_and_summary(spark, tmp_path):
    ranked = spark.createDataFrame(
        [
            ("T", "Hit1", 5, "R:A:GLN:843", "GLN843", -2.5, 0.09, 1),
            ("T", "Hit1", 3, "R:A:LEU:855", "LEU855", -1.0, 0.08, 2),
            ("T", "Hit2", 4, "R:A:ASP:994", "ASP994", 0.7, 0.04, 1),
        ],
        "target string, hit string, line_no int, raw_residue string, residue string, "
        "total_energy double, total_error double, rank int",
    )
    out = str(tmp_path / "decomp")
    sinks.write_decomposition(ranked, out)
    files = sorted(glob.glob(os.path.join(out, "all_residues", "target=T", "hit=Hit1", "*.csv")))
    lines = "".join(open(f).read() for f in files).splitlines()
    assert lines == ["Formatted_Residue,TOTAL_Energy,TOTAL_Error", "LEU855,-1.0,0.08", "GLN843,-2.5,0.09"]
    summary = glob.glob(os.path.join(out, "strongest_residue_summary", "*.csv"))
    assert len(summary) == 1
    assert open(summary[0]).read().splitlines() == [
        "Target,Hit,Strongest_Residue,Energy,Error", "T,Hit1,GLN843,-2.5,0.09", "T,Hit2,ASP994,0.7,0.04",
    ]


def test_empty_summary_writes_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], "target string, hit string")
    assert sinks.write_summary(empty, str(tmp_path / "none"), ["target"]) is False
    assert not os.path.exists(tmp_path / "none")
