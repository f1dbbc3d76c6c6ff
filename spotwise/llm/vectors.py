"""Helpers for tables of vectors stored as arrays of numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def of_common_length(rows: DataFrame, vector_column: str) -> DataFrame:
    """The rows whose vector has as many components as most rows have; ties go to the
    longer vectors. Vectors of other lengths cannot be compared with these."""
    lengths = rows.groupBy(F.size(vector_column).alias("length")).count().filter("length > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size(vector_column) == (common.length if common else -1))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix in double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(whole), -1 if len(flat) else 0)
