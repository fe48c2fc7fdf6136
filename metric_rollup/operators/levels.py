"""Lasting changes of a series' normal level."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import SERIES

#: Weight of a cut against the spread of the days around their level.
CUT_WEIGHT = 3.0


def best_cuts(levels: np.ndarray, min_days: int) -> list[int]:
    """Where to cut a row of daily levels into segments of at least `min_days`.

    The cost is the squared distance of all days from their segment's mean, plus, for every cut,
    CUT_WEIGHT * ln(days) times half the mean squared step between neighbouring days. Of equally
    good ways the one with the fewest, then the earliest cuts is taken. A row with an infinite
    level has no cuts.
    """
    n = len(levels)
    if n < 2 * min_days or not np.isfinite(levels).all():
        return []
    penalty = CUT_WEIGHT * np.log(n) * np.mean(np.diff(levels) ** 2) / 2
    centred = levels - levels[0]
    centred = centred - centred.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    equal = 1e-12 * (squares[-1] + penalty)
    cost, cuts, after = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    for first in range(n - min_days, -1, -1):
        ends = np.append(np.arange(first + min_days, n - min_days + 1), n)
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = spread + cost[ends] + penalty * (ends < n)
        good = np.flatnonzero(total <= total.min() + equal)
        chosen = good[np.argmin(cuts[ends[good]])]
        cost[first], cuts[first], after[first] = total[chosen], cuts[ends[chosen]] + 1, ends[chosen]
    found, at = [], int(after[0])
    while at < n:
        found.append(at)
        at = int(after[at])
    return found


def level_shifts(raw: DataFrame, min_days: int = 7) -> DataFrame:
    """The days on which the normal level of a series changed for good.

    A day's level is the median of its clean values, NaN left out. One row per change: the start of
    the first day at the new level, and the mean level and number of days before and after it, as
    far as the neighbouring changes. Single odd hours or days make no change.
    """
    if min_days < 1:
        raise ValueError("min_days must be at least 1")

    @F.arrow_udf("array<struct<day:date,level_before:double,level_after:double,days_before:long,days_after:long>>")
    def shifts(series: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct({
            "day": pa.date32(), "level_before": pa.float64(), "level_after": pa.float64(), "days_before": pa.int64(), "days_after": pa.int64(),
        }))
        for batch in series:
            found = []
            for points in batch:
                days, levels = points.values.field("day"), points.values.field("level").to_numpy(zero_copy_only=False)
                edges = [0, *best_cuts(levels, min_days), len(levels)]
                found.append([
                    {"day": days[b].as_py(), "level_before": levels[a:b].mean(), "level_after": levels[b:c].mean(), "days_before": b - a, "days_after": c - b}
                    for a, b, c in zip(edges, edges[1:], edges[2:])
                ])
            yield pa.array(found, kind)

    clean = clean_samples(raw).where(~F.isnan("value"))
    daily = clean.groupBy(*SERIES, F.to_date("time").alias("day")).agg(F.median("value").alias("level"))
    rows = daily.groupBy(*SERIES).agg(F.sort_array(F.collect_list(F.struct("day", "level"))).alias("points"))
    found = rows.where(F.size("points") >= 2 * min_days).select(*SERIES, F.inline(shifts("points")))
    return found.select(
        *SERIES, F.col("day").cast("timestamp").alias("shifted_at"), "level_before", "level_after", "days_before", "days_after"
    )
