"""Readers of XVG series, decomposition reports, structures, index files and topologies."""

from __future__ import annotations

from pyspark.sql import functions as F

from ligandscape.functions.numbers import is_number, to_number
from ligandscape.operators.energy import decomposition_ranking, strongest_residue
from ligandscape.sources import text

# Invented file contents for the tests.
XVG = "\n".join(
    [
        "# comment",
        '@ title "counts"',
        "   0.00   2   7",
        "   0.01   0",
        "&",
        "   0.02   3",
        "   bad    1",
        "   0.04   5",
    ]
)

DECOMP = "\n".join(
    [
        "Complex:",
        "Total Energy Decomposition:",
        "Residue,Internal,,,TOTAL,,",
        "R:A:GLN:843,0,0,0,-99.0,1.0,0.1",
        "",
        "DELTAS:",
        "Total Energy Decomposition:",
        "Residue,Internal,,,TOTAL,,",
        ",Avg.,Std. Dev.,Std. Err. of Mean,Avg.,Std. Dev.,Std. Err. of Mean",
        "R:A:GLN:843,0,0,0,-2.5,0.9,0.09",
        "R:A:VAL:863,0,0,0,n/a,0.5,0.05",
        "R:A:LEU:855,0,0,0,-2.5,0.8,0.08",
        "R:A:GLY:856,0,0,0,-1.0",
        "R:A:ASP:994,0,0,0,0.7,0.4,0.04",
        "L:B:MOL:1,0,0,0,-15.0,2.0,0.2",
        "",
        "Sidechain Energy Decomposition:",
        "R:A:GLN:843,0,0,0,-50.0,1.0,0.1",
    ]
)


def _docs(spark, path, value, target="T1", hit="Hit1"):
    return spark.createDataFrame([(target, hit, path, value)], "target string, hit string, path string, value string")


def test_xvg_skips_comments_short_lines_and_stops_at_first_bad_line(spark):
    rows = text.read_xvg(_docs(spark, "/x/total_hbonds.xvg", XVG)).orderBy("line_no").collect()
    assert [(r.x, r.y) for r in rows] == [(0.0, 2.0), (0.01, 0.0), (0.02, 3.0)]
    assert [r.line_no for r in rows] == [3, 4, 6]


def test_xvg_handles_crlf_and_empty_files(spark):
    crlf = XVG.replace("\n", "\r\n")
    docs = _docs(spark, "/a.xvg", crlf).unionByName(_docs(spark, "/b.xvg", ""))
    rows = text.read_xvg(docs).collect()
    assert sorted((r.path, r.x) for r in rows) == [("/a.xvg", 0.0), ("/a.xvg", 0.01), ("/a.xvg", 0.02)]


def test_number_rules(spark):
    tokens = ["1", "-2.5", ".5", "1.", "1e3", "1_0", "nan", "INF", "n/a", "1d", "", "1__0", "e5"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = {r.t: (r.ok, r.v) for r in df.select("t", is_number(F.col("t")).alias("ok"), to_number(F.col("t")).alias("v")).collect()}
    assert got["1_0"] == (True, 10.0)
    assert got["1."] == (True, 1.0)
    assert got["INF"][0] and got["nan"][0]
    for bad in ("n/a", "1d", "", "1__0", "e5"):
        assert got[bad] == (False, None)


def test_decomposition_block_ranking_and_summary(spark):
    rows = text.read_decomp(_docs(spark, "/m/FINAL_DECOMP_MMPBSA.dat", DECOMP)).orderBy("line_no").collect()
    assert [r.raw_residue for r in rows] == ["R:A:GLN:843", "R:A:LEU:855", "R:A:ASP:994", "L:B:MOL:1"]
    ranked = decomposition_ranking(text.read_decomp(_docs(spark, "/m/FINAL_DECOMP_MMPBSA.dat", DECOMP)), "mol", 6)
    top = ranked.filter("rank is not null").orderBy("rank").collect()
    assert [r.residue for r in top] == ["GLN843", "LEU855", "ASP994"]
    best = strongest_residue(ranked).collect()
    assert [(r.residue, r.energy, r.error) for r in best] == [("GLN843", -2.5, 0.09)]


def test_decomposition_report_with_only_ligand_rows_gives_no_summary(spark):
    only_ligand = "DELTAS:\nTotal Energy Decomposition:\nResidue,TOTAL,,\nL:B:MOL:1,-3.0,1.0,0.1\n"
    ranked = decomposition_ranking(text.read_decomp(_docs(spark, "/m/FINAL_DECOMP_MMPBSA.dat", only_ligand)), "mol", 6)
    assert strongest_residue(ranked).count() == 0


def test_structure_residues_follow_file_order(spark):
    pdb = "\n".join(
        [
            "ATOM      1  N   GLN A 843      1.000   1.000   1.000  1.00  0.00           N",
            "ATOM      2  CA  GLN A 843      1.000   1.000   1.000  1.00  0.00           C",
            "ATOM      3  N   LEU A 855      1.000   1.000   1.000  1.00  0.00           N",
            "TER",
            "ATOM      4  N   LEU B 855      1.000   1.000   1.000  1.00  0.00           N",
            "HETATM    5  C1  MOL B   1      1.000   1.000   1.000  1.00  0.00           C",
        ]
    )
    docs = _docs(spark, "/d/T1/Hit1/frame100.pdb", "ATOM").unionByName(_docs(spark, "/d/T1/Hit1/frame0.pdb", pdb))
    rows = text.read_structure(docs).orderBy("position").collect()
    assert [(r.position, r.resname, r.resnum, r.chain) for r in rows] == [
        (0, "GLN", 843, "A"), (1, "LEU", 855, "A"), (2, "LEU", 855, "B"),
    ]


def test_index_groups_are_numbered_in_file_order(spark):
    ndx = "[ System ]\n1 2 3\n4\n[Protein]\n1 2 2\n[ Empty ]\n[ MOL ]\n3 4\r\n"
    rows = text.read_index_groups(_docs(spark, "/d/index.ndx", ndx)).collect()
    got = sorted((r.group_id, r.group_name, r.atom_id) for r in rows)
    assert got == [(0, "System", 1), (0, "System", 2), (0, "System", 3), (0, "System", 4),
                   (1, "Protein", 1), (1, "Protein", 2), (3, "MOL", 3), (3, "MOL", 4)]
    heads = sorted((r.group_id, r.group_name) for r in text.read_index_headers(_docs(spark, "/d/index.ndx", ndx)).collect())
    assert heads == [(0, "System"), (1, "Protein"), (2, "Empty"), (3, "MOL")]
