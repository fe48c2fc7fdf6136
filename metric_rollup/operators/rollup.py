"""Rollups: minute samples to 1h, then 1h to 1d, 1d to 1w and 1M, and 1M to 1Y.

Each tier keeps max, min, sum and a fixed-slot average in the `aggregated_data` schema, labelled
by the UTC start of its bucket. The average divides by a fixed slot count, so a missing sample
counts as zero. Two average rules exist:

* ``closed`` (the default when building tiers from samples): every stored average descends from
  ``sum / 60``, so a day is ``sum / 1440``, a week ``sum / 10080`` and a month
  ``sum / (1440 x days in month)``; a year is the unweighted mean of its twelve month averages.
  Exact in any summation order.
* ``slots``: the sum of the child averages over the nominal child count (24, 7, days in month,
  12). Used when rolling up stored rows written by someone else.

Plan shape: the clean samples are hash-partitioned by series once; every tier groups by a
superset of the series, so no later tier shuffles again. The owner lookup runs after the
hourly aggregate, on sixty times fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_rollup.functions.measures import NAN, sample_measures
from metric_rollup.functions.time import bucket_start, days_in_month
from metric_rollup.operators.catalog import attach_owner, owners
from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import AGG_KEY, AGG_SERIES, DAY, HOUR, MONTH, SERIES, TIER_BY_TAG, WEEK, YEAR, Tier


def hourly_measures(clean: DataFrame) -> DataFrame:
    """Per series and UTC hour: the four measures, no project yet."""
    hour = bucket_start("time", "hour").alias("time")
    return clean.groupBy(*SERIES, hour).agg(*sample_measures("value", HOUR.slots))


def rollup_hour(clean: DataFrame, owner_table: DataFrame, on_orphan: str = "fail") -> DataFrame:
    """Clean minute samples to 1h rows with their owner project."""
    hourly = attach_owner(hourly_measures(clean), owner_table, on_orphan)
    return hourly.select(*_ordered(F.lit(HOUR.tag)))


def _ordered(tag: Column) -> list[Column]:
    return [
        F.col("project_id"),
        F.col("instance_id"),
        F.col("parameter_id"),
        F.col("time"),
        tag.alias("time_period"),
        F.col("max_value"),
        F.col("min_value"),
        F.col("avg_value"),
        F.col("sum_value"),
    ]


def rollup_tier(children: DataFrame, tier: Tier, average: str = "closed") -> DataFrame:
    """Roll child rows (already of the child tier) into `tier`."""
    if tier.child is None:
        raise ValueError("the hourly tier is built from samples, see rollup_hour")
    bucket = bucket_start("time", tier.unit).alias("time")
    isnan_any = F.isnan("max_value") | F.isnan("min_value") | F.isnan("avg_value") | F.isnan("sum_value")
    grouped = children.groupBy(*AGG_SERIES, bucket).agg(
        F.max(isnan_any).alias("_nan"),
        F.max("max_value").alias("_max"),
        F.min("min_value").alias("_min"),
        F.sum("sum_value").alias("_sum"),
        F.sum("avg_value").alias("_avg_sum"),
    )
    avg = _average(tier, average)
    nan = F.coalesce(F.col("_nan"), F.lit(False))

    def guard(c: Column) -> Column:
        return F.when(nan, F.lit(NAN)).otherwise(c)

    return grouped.select(
        "project_id",
        "instance_id",
        "parameter_id",
        "time",
        F.lit(tier.tag).alias("time_period"),
        guard(F.col("_max")).alias("max_value"),
        guard(F.col("_min")).alias("min_value"),
        guard(avg).alias("avg_value"),
        guard(F.col("_sum")).alias("sum_value"),
    )


def _average(tier: Tier, average: str) -> Column:
    if average == "slots":
        if tier is MONTH:
            return F.col("_avg_sum") / days_in_month("time")
        return F.col("_avg_sum") / F.lit(float(tier.slots))
    if average != "closed":
        raise ValueError("average must be 'closed' or 'slots'")
    if tier is MONTH:
        return F.col("_sum") / (F.lit(1440.0) * days_in_month("time"))
    if tier is YEAR:
        # The unweighted mean of twelve month averages; absent months count as zero.
        return F.col("_avg_sum") / F.lit(12.0)
    return F.col("_sum") / F.lit(float(tier.minutes))


def overlay(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored rows with every key of `new` replaced by the new row: the view a tier has of
    its child tier once the child's new rows are merged."""
    return stored.join(new.select(*AGG_KEY), list(AGG_KEY), "left_anti").unionByName(new)


def cascade(hourly: DataFrame, average: str = "closed") -> dict[str, DataFrame]:
    """All tiers above 1h, in dependency order; weeks and months both come from days."""
    day = rollup_tier(hourly, DAY, average)
    week = rollup_tier(day, WEEK, average)
    month = rollup_tier(day, MONTH, average)
    year = rollup_tier(month, YEAR, average)
    return {HOUR.tag: hourly, DAY.tag: day, WEEK.tag: week, MONTH.tag: month, YEAR.tag: year}


def tiers_from_hours(hourly: DataFrame, tags=tuple(t.tag for t in (HOUR, DAY, WEEK, MONTH, YEAR))) -> DataFrame:
    """Several tiers at once from 1h rows, in one aggregation, with closed-form averages.

    Every measure above the hour is a function of the hourly rows: max of maxima, min of
    minima, sum of sums, and an average that is a sum of hourly sums over a fixed divisor (for
    a year, each hour's sum over 1440 x the days of its month, then / 12, which is the mean of
    the month averages). NaN anywhere below makes a bucket NaN, at every level. So each hourly
    row is expanded into one row per requested tier, labelled with that tier's bucket, and a
    single group-by builds them all. The input is already partitioned by series, so this adds
    no exchange, and the hourly aggregate is computed once for all tiers.
    """
    tiers = [TIER_BY_TAG[t] for t in tags]
    nan = F.isnan("max_value") | F.isnan("min_value") | F.isnan("avg_value") | F.isnan("sum_value")
    labels = F.array(
        *[F.struct(F.lit(t.tag).alias("tag"), bucket_start("time", t.unit).alias("bucket")) for t in tiers]
    )
    month_share = F.col("sum_value") / (F.lit(1440.0) * days_in_month("time"))
    expanded = hourly.select(
        *AGG_SERIES,
        nan.alias("_is_nan"),
        "max_value",
        "min_value",
        "sum_value",
        month_share.alias("_month_share"),
        F.explode(labels).alias("_label"),
    )
    grouped = expanded.groupBy(
        *AGG_SERIES, F.col("_label.tag").alias("time_period"), F.col("_label.bucket").alias("time")
    ).agg(
        F.max("_is_nan").alias("_nan"),
        F.max("max_value").alias("_max"),
        F.min("min_value").alias("_min"),
        F.sum("sum_value").alias("_sum"),
        F.sum("_month_share").alias("_month_share"),
    )
    tag = F.col("time_period")
    avg = (
        F.when(tag == F.lit(HOUR.tag), F.col("_sum") / F.lit(60.0))
        .when(tag == F.lit(DAY.tag), F.col("_sum") / F.lit(float(DAY.minutes)))
        .when(tag == F.lit(WEEK.tag), F.col("_sum") / F.lit(float(WEEK.minutes)))
        .when(tag == F.lit(MONTH.tag), F.col("_sum") / (F.lit(1440.0) * days_in_month("time")))
        .otherwise(F.col("_month_share") / F.lit(12.0))
    )
    nan_flag = F.coalesce(F.col("_nan"), F.lit(False))

    def guard(c: Column) -> Column:
        return F.when(nan_flag, F.lit(NAN)).otherwise(c)

    return grouped.select(
        "project_id",
        "instance_id",
        "parameter_id",
        "time",
        "time_period",
        guard(F.col("_max")).alias("max_value"),
        guard(F.col("_min")).alias("min_value"),
        guard(avg).alias("avg_value"),
        guard(F.col("_sum")).alias("sum_value"),
    )


def rollup_cascade(raw: DataFrame, projects: DataFrame, on_orphan: str = "fail") -> DataFrame:
    """All five tiers from raw samples as one table of rollups (one pass over the samples)."""
    return tiers_from_hours(rollup_hour(clean_samples(raw), owners(projects), on_orphan))


def tier_from_raw(raw: DataFrame, projects: DataFrame, tag: str, on_orphan: str = "fail") -> DataFrame:
    """One tier built from raw samples."""
    hourly = rollup_hour(clean_samples(raw), owners(projects), on_orphan)
    if tag == HOUR.tag:
        return hourly
    return tiers_from_hours(hourly, (TIER_BY_TAG[tag].tag,))


__all__ = [
    "cascade",
    "hourly_measures",
    "overlay",
    "rollup_cascade",
    "rollup_hour",
    "rollup_tier",
    "tier_from_raw",
    "tiers_from_hours",
]
