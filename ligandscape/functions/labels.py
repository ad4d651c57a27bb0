"""Column expressions for residue labels, names and path pieces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ligandscape import config


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and CR included)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_chain(residue: Column) -> Column:
    """``GLN12.A`` -> ``GLN12``: the text before the first dot."""
    return F.substring_index(residue, ".", 1)


def format_residue(raw: Column) -> Column:
    """``R:A:GLN:843`` -> ``GLN843``: the last two colon fields joined; no colon, unchanged."""
    parts = F.split(raw, ":")
    return F.when(
        F.size(parts) >= 2,
        F.concat(F.element_at(parts, -2), F.element_at(parts, -1)),
    ).otherwise(raw)


def is_amino_acid(resname: Column) -> Column:
    return resname.isin(*config.AMINO_ACIDS)


def is_ligand_resname(resname: Column) -> Column:
    """A residue that is neither a standard amino acid nor a single-atom ion."""
    return ~resname.isin(*config.AMINO_ACIDS) & ~resname.isin(*config.ION_RESNAMES)


def basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob (``*`` and ``?`` only) into an anchored Java regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum() or ch == "_":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "^" + "".join(out) + "$"


def quote_regex(text: str) -> str:
    """Quote literal text for a Java regex."""
    return r"\Q" + text + r"\E"
