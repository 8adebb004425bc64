"""Row filters expressed as one predicate, so they reach the scan when they can."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_ranges(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Rows whose columns lie within inclusive ``(low, high)`` bounds; either
    side may be None (open). A null value fails its bound."""
    preds = []
    for col, (low, high) in bounds.items():
        c = F.col(col)
        pred = c.isNotNull()
        if low is not None:
            pred = pred & (c >= F.lit(low))
        if high is not None:
            pred = pred & (c <= F.lit(high))
        preds.append(pred)
    return df.where(functools.reduce(lambda a, b: a & b, preds)) if preds else df
