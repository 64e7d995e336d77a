"""Shared steps of vector searches: clean vectors, and cells of queries and candidates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (array of doubles) of the rows that have an id and only finite components.

    Of such rows with equal ids, the one whose vector sorts first counts.
    """
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0))
        .where(finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def block(column: str, rows: int, block_rows: int) -> Column:
    """A number from 0 that deals rows evenly to blocks of about ``block_rows``."""
    return F.pmod(F.xxhash64(column), F.lit(max(1, -(-rows // block_rows)))).cast("int")


def matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    offsets = array.offsets.to_numpy()
    flat = array.flatten().to_numpy()
    sizes = np.diff(offsets)
    width = width or int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    inside = np.arange(width) < sizes[:, None]
    out[inside] = flat
    return out
