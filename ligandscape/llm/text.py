"""Column expressions and table readers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ligandscape.session import work_dir

#: The characters that separate words: space and the control characters tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
_SPACE_CHARS = " \t\n\x0b\x0c\r"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """One table of the corpus, ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of every query as it ends; Spark otherwise keeps them until the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _write(rows: DataFrame, path: str) -> DataFrame:
    with _shuffles_freed(rows.sparkSession):
        rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a compressed table in the shared work folder, which cuts their lineage and frees their shuffles."""
    return _write(rows, f"{work_dir(rows.sparkSession)}/{uuid4().hex}")


class Steps:
    """Tables between the steps of one job, deleted when no later step reads them, at the latest where the ``with`` block ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Steps:
        return self

    def __exit__(self, *failure) -> None:
        self.remove(*self._paths)

    def write(self, rows: DataFrame) -> DataFrame:
        """``rows`` as a table of this job."""
        path = f"{work_dir(self._spark)}/{uuid4().hex}"
        table = _write(rows, path)
        self._paths[table] = path
        return table

    def remove(self, *tables: DataFrame) -> None:
        """Delete tables that ``write`` made."""
        for table in tables:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._paths.pop(table))
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` from a reliable checkpoint, with their shuffles freed; for rows that hold large values."""
    work_dir(rows.sparkSession)
    with _shuffles_freed(rows.sparkSession):
        return rows.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null, empty and blank texts."""
    return F.size(words(text)).cast("long")


def hash_part(key: Column, parts: int) -> Column:
    """The part, 0 to ``parts`` - 1, that CRC-32 of the key written as text falls into."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts
