"""Shared building blocks of the jobs: system selection and per-system text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ligandscape import config
from ligandscape.functions.labels import is_ligand_resname

SYS = ["target", "hit"]


def configured(df: DataFrame, targets: Sequence[str] = config.TARGETS, prefix: str = config.HIT_PREFIX) -> DataFrame:
    """Rows of the configured targets whose hit starts with ``prefix`` (case-sensitive)."""
    return df.filter(F.col("target").isin(*targets) & F.col("hit").startswith(prefix))


def result_docs(docs: DataFrame, tree: str, name: str) -> DataFrame:
    """Text files at ``.../<tree>/<target>/<hit>/<name>``, keyed by the path's own target and hit."""
    pattern = "/" + tree + r"/([^/]+)/([^/]+)/" + name.replace(".", r"\.") + "$"
    return docs.filter(F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("target"),
        F.regexp_extract("path", pattern, 2).alias("hit"),
        "path",
        "value",
    )


def ligand_resnames(atoms: DataFrame) -> DataFrame:
    """Each system's ligand residue name: the residue that is neither amino acid nor ion."""
    return atoms.filter(is_ligand_resname(F.col("resname"))).groupBy(*SYS).agg(
        F.min("resname").alias("ligand")
    )
