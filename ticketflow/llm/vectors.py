"""Embedding vectors on a whole-number grid, where sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def on_grid(df: DataFrame, row_id: str, vector: str, scale: int) -> DataFrame:
    """(id, x): each entry c of a vector as the whole number floor(scale * c).

    Rows whose vector is null, or holds a null, NaN or infinite entry, are left out. Shorter vectors
    than the longest count as filled up with zeros.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    whole = F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")))
    rows = df.where(F.col(vector).isNotNull() & finite).select(F.col(row_id), whole.alias("x"))
    short, long = rows.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if short != long:
        filling = F.array_repeat(F.lit(0).cast("long"), F.lit(long) - F.size("x"))
        rows = rows.withColumn("x", F.concat("x", filling))
    return rows


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
