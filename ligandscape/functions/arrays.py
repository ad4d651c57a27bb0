"""Add up array columns by key, for partial sums that tasks hand on as whole arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ligandscape.session import ship_package


def list_matrix(column: pa.Array, size: int) -> np.ndarray:
    """The lists of a column as rows of a matrix; every list has ``size`` elements and none is null."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def summed_arrays(parts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Element-wise sum of the arrays ``value`` for each key; all arrays of a key have one length.

    Each task reads its rows sorted by key and keeps one array at a time, so a
    key may have any number of parts. The sum has the element type of the parts.
    """
    ship_package(parts.sparkSession)
    keys = list(keys)
    schema = T.StructType([parts.schema[name] for name in [*keys, value]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: tuple, total: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([k], batch.schema.field(name).type) for name, k in zip(keys, key, strict=True)]
            return pa.record_batch([*columns, pa.array([total], batch.schema.field(value).type)], [*keys, value])

        held, total = None, None
        for batch in batches:
            found = zip(*[batch[name].to_pylist() for name in keys], strict=True) if keys else [()] * len(batch)
            for i, key in enumerate(found):
                part = batch[value][i].values.to_numpy(zero_copy_only=False)
                if held == key:
                    total += part
                    continue
                if total is not None:
                    yield row(held, total)
                held, total = key, part.copy()
        if total is not None:
            yield row(held, total)

    ordered = parts.select(*keys, value)
    ordered = ordered.repartition(*keys).sortWithinPartitions(*keys) if keys else ordered.coalesce(1)
    return ordered.mapInArrow(add, schema)
