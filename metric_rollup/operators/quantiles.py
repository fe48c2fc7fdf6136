"""Percentiles of a series over any range of days, from one stored summary per day.

A summary is a KLL sketch, a small sorted sample with weights. Sketches of several days merge into one
of the range with the same error, so a long range costs as many sketches as it has days, and no samples.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.functions.time import as_utc, bucket_start, floor_to
from metric_rollup.operators.samples import clean_samples, minute_rows
from metric_rollup.schema import SERIES
from metric_rollup.sources.store import SketchStore

#: Size of the sketches: ranks are off by 0.35% of the samples at most, 99 times of 100.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def day_sketches(raw: DataFrame) -> DataFrame:
    """One summary per series and UTC day with values, NaN left out."""
    values = clean_samples(raw).where(~F.isnan("value"))
    return values.groupBy(*SERIES, bucket_start("time", "day").alias("time")).agg(
        F.count("*").alias("samples"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def store_day_sketches(raw: DataFrame, store: SketchStore) -> None:
    """Summarise the days of these samples and put the summaries in the place of stored ones.

    `raw` must hold all samples of the series and days it has any of. Days left without a value, as after
    corrections, lose their summary. Storing the same samples again changes nothing.
    """
    days = minute_rows(raw).select(*SERIES, bucket_start("time", "day").alias("time")).distinct()
    store.replace_keys(day_sketches(raw), days)


def quantiles_over_range(sketches: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Number of samples and percentiles of every series in [start, end), both UTC midnights."""
    bounds = as_utc(start), as_utc(end)
    if not bounds[0] < bounds[1] or any(b != floor_to(b, "day") for b in bounds):
        raise ValueError("start and end must be UTC midnights, start before end")
    inside = sketches.where((F.col("time") >= F.lit(bounds[0])) & (F.col("time") < F.lit(bounds[1])))
    merged = inside.groupBy(*SERIES).agg(F.sum("samples").alias("samples"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*SERIES, "samples", *found)
