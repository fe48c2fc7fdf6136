"""Per-series views: life span, latest value, gaps, coverage, silence, and calendar helpers.

Everything that orders samples within a series runs after `clean_samples`, whose output is
already hash-partitioned by series, so these windows add no exchange.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.functions.measures import NAN
from metric_rollup.functions.time import (
    as_utc,
    bucket_start,
    calendar_fields,
    days_in_month,
    epoch_millis,
    week_of_month,
)
from metric_rollup.operators.catalog import declared_series
from metric_rollup.operators.samples import clean_samples, minute_of
from metric_rollup.schema import AGG_COLUMNS, AGG_SERIES, DAY, HOUR, MEASURES, MONTH, SERIES, YEAR, Tier


def series_first_last_seen(raw: DataFrame) -> DataFrame:
    """First and last sample, sample count and distinct minutes of each series."""
    return clean_samples(raw).groupBy(*SERIES).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count("*").alias("samples"),
        F.count_distinct(minute_of("time")).alias("distinct_minutes"),
    )


def latest_value_per_series(raw: DataFrame) -> DataFrame:
    """The most recent clean sample of every series (NaN kept)."""
    w = Window.partitionBy(*SERIES).orderBy(F.desc("time"))
    latest = clean_samples(raw).withColumn("_n", F.row_number().over(w)).where("_n = 1")
    return latest.select("instance_id", "parameter_id", "time", "value", "received_at")


def series_gaps(raw: DataFrame, min_gap: int = 1) -> DataFrame:
    """Runs of at least `min_gap` missing minutes between consecutive samples of a series."""
    minutes = clean_samples(raw).select(*SERIES, minute_of("time").alias("minute")).distinct()
    w = Window.partitionBy(*SERIES).orderBy("minute")
    paired = minutes.withColumn("_prev", F.lag("minute").over(w))
    missing = (F.unix_seconds("minute") - F.unix_seconds("_prev")) / F.lit(60) - F.lit(1)
    gaps = paired.where(F.col("_prev").isNotNull()).withColumn("missing_minutes", missing.cast("bigint"))
    return gaps.where(F.col("missing_minutes") >= F.lit(min_gap)).select(
        *SERIES,
        (F.col("_prev") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        F.col("minute").alias("gap_end"),
        "missing_minutes",
    )


def hourly_slot_coverage(raw: DataFrame) -> DataFrame:
    """Filled and missing minute slots per series-hour."""
    per_hour = clean_samples(raw).groupBy(*SERIES, bucket_start("time", "hour").alias("hour_start")).agg(
        F.count("*").alias("samples"),
        F.count_distinct(minute_of("time")).cast("int").alias("filled_minutes"),
    )
    return per_hour.withColumn("missing_minutes", (F.lit(60) - F.col("filled_minutes")).cast("int"))


def hourly_sample_mean(raw: DataFrame) -> DataFrame:
    """True hourly mean per series beside the fixed-slot average sum / 60."""
    per_hour = clean_samples(raw).groupBy(*SERIES, bucket_start("time", "hour").alias("hour_start")).agg(
        F.count("*").alias("samples"), F.sum("value").alias("_sum")
    )
    return per_hour.select(
        *SERIES,
        "hour_start",
        "samples",
        (F.col("_sum") / F.col("samples")).alias("mean_value"),
        (F.col("_sum") / F.lit(60.0)).alias("slot_average"),
    )


def stale_series(
    raw: DataFrame,
    projects: DataFrame,
    instances: DataFrame,
    parameters: DataFrame,
    as_of: datetime | str,
    threshold_minutes: int = 15,
) -> DataFrame:
    """Declared series with no clean sample within `threshold_minutes` before `as_of`."""
    as_of_ts = as_utc(as_of)
    seen = (
        clean_samples(raw.where(F.col("time") <= F.lit(as_of_ts)))
        .groupBy(*SERIES)
        .agg(F.max("time").alias("last_seen"))
    )
    series = declared_series(projects, instances, parameters).join(seen, list(SERIES), "left")
    limit = F.lit(as_of_ts) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(threshold_minutes))
    silent = (F.unix_micros(F.lit(as_of_ts)) - F.unix_micros("last_seen")) / F.lit(60_000_000)
    return series.where(F.col("last_seen").isNull() | (F.col("last_seen") < limit)).select(
        *SERIES, "last_seen", F.floor(silent).cast("bigint").alias("minutes_silent")
    )


def series_newest_first(aggregates: DataFrame) -> DataFrame:
    """Each stored series at each grain, newest first, with the row's position."""
    w = Window.partitionBy("project_id", "instance_id", "parameter_id", "time_period").orderBy(F.desc("time"))
    return aggregates.withColumn("position", F.row_number().over(w))


def series_range_read(
    aggregates: DataFrame,
    instance_id: int,
    parameter_id: int,
    tag: str,
    start: datetime | str,
    end: datetime | str,
) -> DataFrame:
    """One series at one grain over [start, end), all projects, newest first with positions."""
    rows = aggregates.where(
        (F.col("instance_id") == F.lit(instance_id))
        & (F.col("parameter_id") == F.lit(parameter_id))
        & (F.col("time_period") == F.lit(tag))
        & (F.col("time") >= F.lit(as_utc(start)))
        & (F.col("time") < F.lit(as_utc(end)))
    )
    w = Window.partitionBy("instance_id", "parameter_id", "time_period").orderBy(F.desc("time"), F.asc("project_id"))
    return rows.withColumn("position", F.row_number().over(w)).select(*AGG_COLUMNS, "position")


def distinct_times(raw: DataFrame) -> DataFrame:
    return raw.select("time").distinct()


def bucket_starts(raw: DataFrame) -> DataFrame:
    """Each distinct sample time with the start of its minute, hour, day, week, month and year."""
    return distinct_times(raw).select(
        "time",
        *[bucket_start("time", u).alias(f"{u}_start") for u in ("minute", "hour", "day", "week", "month", "year")],
    )


def calendar_field_table(raw: DataFrame) -> DataFrame:
    """Each distinct sample time with its hour, day of year, ISO day of week, month and year."""
    return distinct_times(raw).select("time", *calendar_fields("time"))


def week_of_month_table(raw: DataFrame) -> DataFrame:
    """Each distinct UTC date of the samples with its week of month (Monday start)."""
    dates = raw.select(F.to_date("time").alias("date")).distinct()
    return dates.select("date", week_of_month("date").alias("week_of_month"))


def days_in_month_table(raw: DataFrame) -> DataFrame:
    """Each UTC month holding samples with its number of days."""
    months = raw.select(bucket_start("time", "month").alias("month_start")).distinct()
    return months.select("month_start", days_in_month("month_start").alias("days"))


def epoch_millis_table(raw: DataFrame) -> DataFrame:
    """Each distinct sample time as whole milliseconds since the epoch."""
    return distinct_times(raw).select("time", epoch_millis("time").alias("epoch_millis"))


def range_summary(aggregates: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Each series over the whole UTC hours [start, end), from stored rollups.

    Each moment counts once, from the coarsest stored year, month, day or hour that lies within the
    range; weeks cross months and aren't used. The average is over all minutes of the range, missing
    ones as zero. NaN in any measure used makes all four NaN; nulls are skipped.
    """
    start_ts, end_ts = as_utc(start), as_utc(end)
    if not start_ts < end_ts or any(t.minute or t.second or t.microsecond for t in (start_ts, end_ts)):
        raise ValueError("range_summary needs whole hours, start before end")
    tiers = {t: bucket_start("time", t.unit) for t in (YEAR, MONTH, DAY, HOUR)}
    tag, time = F.col("time_period"), F.col("time")

    def inside(tier: Tier, bucket: Column) -> Column:
        return (tag == tier.tag) & (bucket >= F.lit(start_ts)) & (F.timestamp_add(tier.unit.upper(), F.lit(1), bucket) <= F.lit(end_ts))

    within = reduce(or_, (inside(*t) for t in tiers.items()))
    found = aggregates.where((time >= F.lit(start_ts)) & (time < F.lit(end_ts)) & within)
    # One sort by series, year, month and day serves all three windows.
    found = found.repartition(*AGG_SERIES).select("*", *[tiers[t].alias(f"_{t.unit}") for t in (YEAR, MONTH, DAY)])
    for keys, tier, finer in (
        (("_year", "_month", "_day"), DAY, (HOUR,)),
        (("_year", "_month"), MONTH, (HOUR, DAY)),
        (("_year",), YEAR, (HOUR, DAY, MONTH)),
    ):
        stored = F.max(tag == tier.tag).over(Window.partitionBy(*AGG_SERIES, *keys))
        found = found.withColumn("_stored", stored).where(~(F.col("_stored") & tag.isin([t.tag for t in finer])))
    summary = found.groupBy(*AGG_SERIES).agg(
        F.max(reduce(or_, (F.coalesce(F.isnan(m), F.lit(False)) for m in MEASURES))).alias("_nan"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        (F.sum("sum_value") / F.lit((end_ts - start_ts).total_seconds() / 60)).alias("avg_value"),
        F.sum("sum_value").alias("sum_value"),
    )
    return summary.select(*AGG_SERIES, *[F.when(F.col("_nan"), F.lit(NAN)).otherwise(F.col(m)).alias(m) for m in MEASURES])


def aligned_readings(raw: DataFrame, parameter_id: int, other_parameter_id: int) -> DataFrame:
    """Each clean reading of one metric beside the latest one of another on the same machine.

    other_time and other_value are of the last clean sample at or before the reading, however old, and
    null if there is none. Both metrics are read and sorted once; a metric aligned with itself gives each
    reading its own value.
    """
    both = clean_samples(raw.where(F.col("parameter_id").isin(parameter_id, other_parameter_id)))
    other = F.when(F.col("parameter_id") == other_parameter_id, F.struct("time", "value"))
    up_to_now = Window.partitionBy("instance_id").orderBy("time", F.col("parameter_id") != other_parameter_id)
    latest = F.last(other, ignorenulls=True).over(up_to_now.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumn("other", latest).where(F.col("parameter_id") == parameter_id).select(
        "instance_id", "time", "value", F.col("other.time").alias("other_time"), F.col("other.value").alias("other_value")
    )


def chart_points(raw: DataFrame, start: datetime | str, end: datetime | str, width: int) -> DataFrame:
    """The readings that keep the shape of each series in a line chart of `width` columns.

    [start, end) is cut into columns of equal length. Of each column the first, last, lowest and highest
    clean reading stay, the earliest of equal values; NaN has no place in a chart.
    """
    first, last = F.lit(as_utc(start)), F.lit(as_utc(end))
    if not as_utc(start) < as_utc(end) or width < 1:
        raise ValueError("chart_points needs start < end and a width of at least 1")
    # Samples out of range can't win a key inside it, so they go before the winners are found.
    values = clean_samples(raw.where((F.col("time") >= first) & (F.col("time") < last))).where(~F.isnan("value"))
    micros, span = F.unix_micros("time") - F.unix_micros(first), F.unix_micros(last) - F.unix_micros(first)
    offset = micros * width
    placed = values.withColumn("chart_column", ((offset - offset % span) / span).cast("int")).withColumn("back", -F.unix_micros("time"))
    kept = placed.groupBy(*SERIES, "chart_column").agg(
        F.min(F.struct("time", "value")).alias("first"), F.max(F.struct("time", "value")).alias("last"),
        F.min(F.struct("value", "time")).alias("low"), F.max(F.struct("value", "back", "time")).alias("high"),
    )
    points = F.array_distinct(F.array(*[F.struct(F.col(f"{k}.time").alias("time"), F.col(f"{k}.value").alias("value")) for k in ("first", "last", "low", "high")]))
    return kept.select(*SERIES, "chart_column", F.inline(points))
