"""Shared steps for vector columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(column) -> np.ndarray:
    """Stack a pandas column of equally long vectors."""
    return np.stack(column.to_numpy()).astype(np.float64)
