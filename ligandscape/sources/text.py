"""Readers for the text files of a campaign, held as rows of ``(target, hit, path, value)``.

Each reader explodes whole files into numbered lines and then works with
per-file windows (``Window.partitionBy(path)``), so one file never spans
tasks and no file is ever collected to the driver. Files are small compared
with trajectories; a window over one file's lines is bounded by its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ligandscape.functions.labels import basename, strip
from ligandscape.functions.numbers import is_number, to_number

_TOKEN_PATTERN = r"\S+"


def text_lines(docs: DataFrame, keep_cr: bool = False) -> DataFrame:
    """One row per line: ``target, hit, path, line_no`` (1-based) and ``line``.

    Lines are split on LF, so a file ending in a newline gives a last empty line.
    A trailing CR is removed unless ``keep_cr``.
    """
    exploded = docs.select(
        "target", "hit", "path", F.posexplode(F.split("value", "\n")).alias("pos", "line")
    )
    line = F.col("line") if keep_cr else F.regexp_replace("line", "\r$", "")
    return exploded.select(
        "target", "hit", "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        line.alias("line"),
    )


def _running(*order: str):
    return Window.partitionBy("path").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_TOKEN_PATTERN), 0)


def read_xvg(docs: DataFrame) -> DataFrame:
    """Parse XVG series files into ``path, target, hit, line_no, x, y``.

    Lines starting with ``@`` or ``#`` are comments; lines with fewer than two
    tokens are skipped and tokens after the second ignored. The first line whose
    two tokens are not both numbers ends the file, keeping the rows before it.
    """
    lines = text_lines(docs).filter(~(F.col("line").startswith("@") | F.col("line").startswith("#")))
    cand = lines.withColumn("tok", _tokens(F.col("line"))).filter(F.size("tok") >= 2)
    t0, t1 = F.get("tok", 0), F.get("tok", 1)
    ok = is_number(t0) & is_number(t1)
    stop = F.min(F.when(~ok, F.col("line_no"))).over(Window.partitionBy("path"))
    return (
        cand.withColumn("_ok", ok)
        .withColumn("_stop", stop)
        .filter(F.col("_ok") & (F.col("_stop").isNull() | (F.col("line_no") < F.col("_stop"))))
        .select(
            "path", "target", "hit", "line_no",
            to_number(t0).alias("x"), to_number(t1).alias("y"),
        )
    )


def read_decomp(docs: DataFrame) -> DataFrame:
    """Per-residue mean energy and standard error from the ``DELTAS`` total block.

    The block runs from the first ``Total Energy Decomposition:`` after the first
    ``DELTAS:`` line to the first blank line or the end of the file. A header row
    holding ``Residue`` and ``TOTAL`` fixes the TOTAL column; the sub-header is
    skipped; rows whose energy or error is not a number are skipped.
    Returns ``target, hit, path, line_no, raw_residue, total_energy, total_error``.
    """
    whole = Window.partitionBy("path")
    lines = text_lines(docs).withColumn("s", strip(F.col("line")))
    lines = lines.withColumn("_d", F.min(F.when(F.col("s") == "DELTAS:", F.col("line_no"))).over(whole))
    lines = lines.withColumn(
        "_t",
        F.min(
            F.when(
                (F.col("s") == "Total Energy Decomposition:") & (F.col("line_no") > F.col("_d")),
                F.col("line_no"),
            )
        ).over(whole),
    )
    lines = lines.withColumn(
        "_e",
        F.min(F.when((F.col("s") == "") & (F.col("line_no") > F.col("_t")), F.col("line_no"))).over(whole),
    )
    block = lines.filter(
        F.col("_t").isNotNull()
        & (F.col("line_no") > F.col("_t"))
        & (F.col("_e").isNull() | (F.col("line_no") < F.col("_e")))
    )
    parts = F.transform(F.split("s", ","), lambda p: strip(p))
    block = block.withColumn("parts", parts)
    is_header = F.array_contains("parts", "Residue") & F.array_contains("parts", "TOTAL")
    header_i = (F.array_position("parts", "TOTAL") - 1).cast("int")
    block = block.withColumn("_h", is_header).withColumn(
        "_i", F.last(F.when(F.col("_h"), header_i), ignorenulls=True).over(_running("line_no"))
    )
    is_sub = (F.get("parts", 0) == "") & F.array_contains("parts", "Avg.")
    energy = to_number(F.get("parts", F.col("_i")))
    error = to_number(F.get("parts", F.col("_i") + 2))
    rows = block.filter(
        ~F.col("_h") & ~is_sub & F.col("_i").isNotNull() & (F.size("parts") > F.col("_i") + 2)
    ).select(
        "target", "hit", "path", "line_no",
        F.get("parts", 0).alias("raw_residue"),
        energy.alias("total_energy"),
        error.alias("total_error"),
    )
    return rows.filter(F.col("total_energy").isNotNull() & F.col("total_error").isNotNull())


def first_structures(docs: DataFrame) -> DataFrame:
    """The ``frame*.pdb`` file with the smallest path of each system."""
    pdb = docs.filter(basename(F.col("path")).rlike(r"^frame.*\.pdb$"))
    first = pdb.groupBy("target", "hit").agg(F.min("path").alias("path"))
    return pdb.join(first, ["target", "hit", "path"], "left_semi")


def read_structure(docs: DataFrame) -> DataFrame:
    """Protein residues of each system's first-frame PDB in file order.

    ``ATOM`` records only; residue name, chain and number come from fixed
    columns 18-20, 22 and 23-26. A new residue starts whenever (chain, number,
    name) changes. Returns ``target, hit, position, resname, resnum, chain``.
    """
    lines = text_lines(first_structures(docs)).filter(F.col("line").startswith("ATOM  "))
    chain = strip(F.substring("line", 22, 1))
    atoms = lines.select(
        "target", "hit", "path", "line_no",
        strip(F.substring("line", 18, 3)).alias("resname"),
        F.when(chain != "", chain).alias("chain"),
        strip(F.substring("line", 23, 4)).try_cast("int").alias("resnum"),
    )
    w = Window.partitionBy("path").orderBy("line_no")
    changed = (
        F.lag("line_no").over(w).isNull()
        | ~F.lag("chain").over(w).eqNullSafe(F.col("chain"))
        | ~F.lag("resnum").over(w).eqNullSafe(F.col("resnum"))
        | ~F.lag("resname").over(w).eqNullSafe(F.col("resname"))
    )
    starts = atoms.withColumn("_new", changed.cast("int"))
    starts = starts.withColumn("position", (F.sum("_new").over(_running("line_no")) - 1).cast("int"))
    return starts.filter(F.col("_new") == 1).select(
        "target", "hit", "position", "resname", "resnum", "chain"
    )


_HEADER = r"^\s*\[(.*)\]\s*$"


def _index_lines(docs: DataFrame) -> DataFrame:
    ndx = docs.filter(F.col("path").endswith("index.ndx"))
    lines = text_lines(ndx)
    is_header = F.col("line").rlike(_HEADER)
    lines = lines.withColumn("_h", is_header)
    lines = lines.withColumn(
        "group_id", (F.sum(F.col("_h").cast("int")).over(_running("line_no")) - 1).cast("int")
    )
    return lines.withColumn(
        "group_name",
        F.last(F.when(F.col("_h"), strip(F.regexp_extract("line", _HEADER, 1))), ignorenulls=True).over(
            _running("line_no")
        ),
    )


def read_index_groups(docs: DataFrame) -> DataFrame:
    """Group membership rows ``target, hit, group_id, group_name, atom_id`` from ``index.ndx`` files.

    ``[ name ]`` lines open groups, numbered from 0 in file order; every token
    up to the next header is an atom id of that group. An id listed twice in one
    group gives one row.
    """
    lines = _index_lines(docs).filter(~F.col("_h") & (F.col("group_id") >= 0))
    ids = lines.select(
        "target", "hit", "group_id", "group_name",
        F.explode(_tokens(F.col("line"))).alias("tok"),
    )
    return (
        ids.select(
            "target", "hit", "group_id", "group_name", F.col("tok").try_cast("int").alias("atom_id")
        )
        .filter(F.col("atom_id").isNotNull())
        .distinct()
    )


def read_index_headers(docs: DataFrame) -> DataFrame:
    """One row per group header: ``target, hit, group_id, group_name`` (empty groups included)."""
    return _index_lines(docs).filter(F.col("_h")).select("target", "hit", "group_id", "group_name")
