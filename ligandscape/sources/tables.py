"""Explicit schemas of the campaign tables and a reader that applies them.

Every table starts with the system key ``(target, hit)``. Reading with a fixed
schema keeps file scans cheap (no inference pass) and lets Catalyst push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SYSTEM_KEY = ["target", "hit"]

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "system_files": _schema(
        ("target", _S), ("hit", _S), ("name", _S), ("path", _S), ("length", _L),
        ("modified", T.TimestampType()),
    ),
    "text_files": _schema(("target", _S), ("hit", _S), ("path", _S), ("value", _S)),
    "atoms": _schema(
        ("target", _S), ("hit", _S), ("atom_id", _I), ("atom_name", _S), ("element", _S),
        ("resname", _S), ("chain", _S), ("resid", _I), ("res_index", _I), ("mol_id", _I),
        ("mass", _D), ("vdw_radius", _D), ("roles", T.ArrayType(_S)), ("ring_ids", T.ArrayType(_I)),
    ),
    "bonds": _schema(("target", _S), ("hit", _S), ("atom_a", _I), ("atom_b", _I)),
    "frames": _schema(
        ("target", _S), ("hit", _S), ("frame", _I), ("time_ps", _D), ("box", T.ArrayType(_D)),
    ),
    "coords": _schema(
        ("target", _S), ("hit", _S), ("frame", _I), ("atom_id", _I), ("x", _D), ("y", _D), ("z", _D),
    ),
    "energies": _schema(
        ("target", _S), ("hit", _S), ("frame", _I), ("species", _S), ("residue", _S),
        ("term", _S), ("energy", _D),
    ),
    "contacts": _schema(
        ("target", _S), ("hit", _S), ("frame", _I), ("ligand", _S), ("residue", _S),
        ("interaction", _S),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one campaign table from ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Campaign:
    """Lazy handles on the tables of one campaign folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def system_files(self) -> DataFrame:
        return self.table("system_files")

    @property
    def text_files(self) -> DataFrame:
        return self.table("text_files")

    @property
    def atoms(self) -> DataFrame:
        return self.table("atoms")

    @property
    def bonds(self) -> DataFrame:
        return self.table("bonds")

    @property
    def frames(self) -> DataFrame:
        return self.table("frames")

    @property
    def coords(self) -> DataFrame:
        return self.table("coords")

    @property
    def energies(self) -> DataFrame:
        return self.table("energies")

    @property
    def contacts(self) -> DataFrame:
        return self.table("contacts")
