"""Whiten embedding vectors: project them on the leading components of their covariance, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandscape.functions.arrays import list_matrix, summed_arrays
from ligandscape.llm.buffers import map_batches, with_columns
from ligandscape.llm.feast import leading_eigenpairs
from ligandscape.session import ship_package


@dataclass(frozen=True)
class Whitening:
    """``totals`` are the sums of the ``n`` fitted vectors, ``components`` the unit eigenvectors as columns, ``variances`` their eigenvalues."""

    n: int
    totals: tuple
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened rows of ``x``. The mean is taken off in two steps, so that whole numbers far from zero lose nothing."""
        whole, rest = self.center()
        return ((x - whole) - rest) @ (self.components / np.sqrt(self.variances))

    def center(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as a whole number and what is left of it."""
        if isinstance(self.totals[0], int):
            whole = [t // self.n for t in self.totals]
            return np.array(whole), np.array([(t - self.n * w) / self.n for t, w in zip(self.totals, whole, strict=True)])
        mean = np.array(self.totals) / self.n
        return np.floor(mean), mean - np.floor(mean)


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    finite = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    return vectors.where(F.coalesce(F.size(column) > 0, F.lit(False)) & F.forall(column, finite))


def _column_sums(vectors: DataFrame, column: str, size: int) -> list:
    """Sum of each entry over all vectors; exact for whole numbers."""
    ship_package(vectors.sparkSession)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if len(batch):
                part = list_matrix(batch[column], size).sum(0)
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.record_batch([pa.array([sums.tolist()])], [column])

    kind = "array<bigint>" if vectors.schema[column].dataType.elementType.typeName() in ("long", "integer") else "array<double>"
    sums = vectors.select(column).mapInArrow(total, f"`{column}` {kind}")
    rows = sums.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return [r.value for r in rows.orderBy("at").collect()]


def covariance(vectors: DataFrame, column: str, whole: np.ndarray, rest: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the ``n`` vectors about their mean ``whole + rest``, with divisor n.

    Every task adds up the products of its centred vectors and hands on one row for each entry of the vector.
    """
    size = len(whole)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = (list_matrix(batch[column], size) - whole) - rest
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(size, dtype=np.int32)), pa.array(list(total))], ["at", "products"])

    parts = vectors.select(column).mapInArrow(products, "at int, products array<double>")
    rows = summed_arrays(parts, ["at"], "products").orderBy("at").collect()
    return np.array([r.products for r in rows]) / n


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening | None:
    """Mean and leading components of all ``vectors``, which ``usable`` has cleaned and which have one length.

    Components without variance are left out, so there may be fewer than asked
    for. None for an empty table. Only sums and the covariance, whose size the
    length of a vector sets, reach the driver.
    """
    n, size = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    if not n:
        return None
    totals = tuple(_column_sums(vectors, column, size))
    model = Whitening(n, totals, np.zeros((size, 0)), np.zeros(0), 0.0)
    matrix = covariance(vectors, column, *model.center(), n)
    variances, basis = leading_eigenpairs(matrix, components)
    return Whitening(n, totals, basis, variances, float(np.trace(matrix)))


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, one value for each component; a column of that name is replaced."""
    ship_package(vectors.sparkSession)
    size = len(model.totals)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = model.project(list_matrix(batch[column], size))
            yield with_columns(batch, whitened=pa.array(list(y), pa.list_(pa.float64())))

    return map_batches(vectors, project, "whitened array<double>")


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Squared distance from the mean times n squared, of whole-number vectors: exact, or null beyond 64 bits."""
    whole = [t // model.n for t in model.totals]
    rest = [t - model.n * w for t, w in zip(model.totals, whole, strict=True)]
    away = F.zip_with(vector, F.lit(whole).cast("array<bigint>"), F.try_subtract)
    scaled = F.zip_with(away, F.lit(rest).cast("array<bigint>"), lambda x, r: F.try_subtract(F.try_multiply(x, F.lit(model.n).cast("long")), r))
    return F.aggregate(scaled, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for every usable vector and component: ``vec_id``, ``component`` from 1, ``whitened`` and how well the fit holds.

    ``vectors`` has ``vec_id`` and ``vector``, an array of long. Rows with a
    null, empty or non-finite vector are left out, as are vectors whose length
    isn't the most frequent one (the longer of two equally frequent ones).
    Repeated and null ids stay as they are. ``n`` is the number of fitted
    vectors, ``deviation`` the exact squared distance from the mean times n
    squared, ``explained`` the component's share of the variance, and
    ``identity_error`` how far the covariance of the whitened vectors,
    measured on all of them, is from the identity at most. Vectors that are all
    equal have no components and give no rows.
    """
    rows = usable(vectors.select("vec_id", "vector"))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (usual.size if usual else 0))
    model = fit_whitening(rows, components=components)
    found = 0 if model is None else len(model.variances)
    if not found:
        return rows.where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "0L AS deviation", "0D AS whitened", "0D AS explained", "0D AS identity_error")
    result = whiten(rows, model)
    zero = np.zeros(found)
    error = float(np.abs(covariance(result, "whitened", zero, zero, model.n) - np.eye(found)).max())
    shares = F.lit([float(v / model.total_variance) for v in model.variances])
    # The deviation comes first, so that it is computed once a vector and not once a component.
    measured = result.select("vec_id", squared_deviation(F.col("vector"), model).alias("deviation"), "whitened")
    return measured.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
