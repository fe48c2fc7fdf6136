"""The four stored measures of raw samples as NaN-aware aggregate expressions.

A NaN anywhere in a bucket makes all four measures NaN. Spark's `sum` and `max` already return
NaN (NaN orders above every number), but `min` skips it, so `min` is guarded by the maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")


def _nan_if(flag: Column, value: Column) -> Column:
    return F.when(flag, F.lit(NAN)).otherwise(value)


def sample_measures(value: str = "value", slots: int = 60) -> list[Column]:
    """max, min, fixed-slot average and sum of raw values; missing slots count as zero."""
    v = F.col(value)
    has_nan = F.isnan(F.max(v))
    total = F.sum(v)
    return [
        F.max(v).alias("max_value"),
        _nan_if(has_nan, F.min(v)).alias("min_value"),
        (total / F.lit(float(slots))).alias("avg_value"),
        total.alias("sum_value"),
    ]
