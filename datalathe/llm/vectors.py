"""Embedding vectors as exact integer points, and as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 2**27


def integer_points(vectors: DataFrame, scale: int) -> DataFrame:
    """``row`` (all columns but ``embedding``) and ``point``, the components times
    ``scale`` rounded down, of every row whose vector has no missing, infinite or
    undefined component. Scaled components beyond ``LARGEST`` are held there."""
    def scaled(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int")

    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    others = [F.col(f"`{c}`") for c in vectors.columns if c != "embedding"]
    return vectors.where(finite).select(F.struct(*others).alias("row"), F.transform("embedding", scaled).alias("point"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix with one row for each list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def squares(differences: np.ndarray) -> np.ndarray:
    """Exact squared lengths of integer rows."""
    differences = differences.astype(np.int64)
    return np.einsum("...i,...i->...", differences, differences)
