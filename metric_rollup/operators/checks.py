"""Data-quality reports over samples, catalog and stored rollups.

All reports are joins and aggregates over the full tables; none collects rows to the driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.functions.time import as_utc, bucket_start, lookback_cutoff
from metric_rollup.operators.catalog import attach_owner, declared_parameters, owners
from metric_rollup.operators.rollup import hourly_measures, rollup_cascade
from metric_rollup.operators.samples import by_series, clean_samples, version_order
from metric_rollup.schema import AGG_KEY, DAY, HOUR, MEASURES, MINUTE_TAG, MONTH, RAW_COLUMNS, RAW_KEY, SERIES, WEEK, YEAR

REASONS = (
    "bad_period",
    "superseded",
    "null_value",
    "unknown_instance",
    "orphan",
    "unknown_parameter",
    "undeclared",
    "out_of_range",
)


def same_measure(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """Equal, NaN and null to themselves alone, or both finite and within a relative tolerance."""
    largest = F.greatest(F.abs(a), F.abs(b))  # NaN is the greatest of all
    close = (largest < F.lit(float("inf"))) & (F.abs(a - b) <= F.lit(rel) * largest)
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def out_of_range_kind(value: Column, low: Column, high: Column) -> Column:
    """'nan', 'below' or 'above' for a reading outside [low, high]; a null bound is open."""
    return (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value < low, F.lit("below"))
        .when(high.isNotNull() & (value > high), F.lit("above"))
    )


def series_flags(series: DataFrame, projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Catalog facts per (instance, parameter): known instance, owned, known and declared
    parameter, and the parameter's range. Built from the distinct series only, so it is small
    next to the samples and joins them on the series key they are already partitioned by."""
    known_instances = instances.select("instance_id", F.lit(True).alias("_known_instance"))
    listed = owners(projects).select("instance_id", F.lit(True).alias("_owned"))
    declared = declared_parameters(instances).withColumn("_declared", F.lit(True))
    params = parameters.select(
        "parameter_id", F.lit(True).alias("_known_parameter"), F.col("min_value").alias("_min"), F.col("max_value").alias("_max")
    )
    return (
        series.join(known_instances, "instance_id", "left")
        .join(listed, "instance_id", "left")
        .join(params, "parameter_id", "left")
        .join(declared, list(SERIES), "left")
    )


def classify_samples(raw: DataFrame, projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Every delivered row with the first reason that applies, or 'accepted'.

    The rows are hash-partitioned by series once; the winner window and the join with the
    per-series catalog flags both run on that partitioning.
    """
    rows = by_series(raw)
    w = Window.partitionBy(*RAW_KEY).orderBy(*version_order())
    ranked = rows.withColumn("_winner", F.row_number().over(w) == 1)
    flags = series_flags(raw.select(*SERIES).distinct(), projects, instances, parameters)
    joined = ranked.join(flags, list(SERIES), "left")
    value = F.col("value")
    reason = (
        F.when(F.col("time_period") != F.lit(MINUTE_TAG), "bad_period")
        .when(~F.col("_winner"), "superseded")
        .when(value.isNull(), "null_value")
        .when(F.col("_known_instance").isNull(), "unknown_instance")
        .when(F.col("_owned").isNull(), "orphan")
        .when(F.col("_known_parameter").isNull(), "unknown_parameter")
        .when(F.col("_declared").isNull(), "undeclared")
        .when(out_of_range_kind(value, F.col("_min"), F.col("_max")).isNotNull(), "out_of_range")
        .otherwise("accepted")
    )
    return joined.select(*RAW_COLUMNS, reason.alias("reason"))


def reason_counts(classified: DataFrame) -> DataFrame:
    return classified.groupBy("reason").agg(F.count("*").alias("rows"))


def undeclared_series(raw: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """Sampled series the catalog does not declare, with the first failing check."""
    per_series = clean_samples(raw).groupBy(*SERIES).agg(F.count("*").alias("samples"))
    known_instances = instances.select("instance_id", F.lit(True).alias("_known_instance"))
    known_params = parameters.select("parameter_id", F.lit(True).alias("_known_parameter"))
    declared = declared_parameters(instances).withColumn("_declared", F.lit(True))
    joined = (
        per_series.join(known_instances, "instance_id", "left")
        .join(known_params, "parameter_id", "left")
        .join(declared, list(SERIES), "left")
    )
    reason = (
        F.when(F.col("_known_instance").isNull(), "unknown_instance")
        .when(F.col("_known_parameter").isNull(), "unknown_parameter")
        .when(F.col("_declared").isNull(), "undeclared")
    )
    return joined.select(*SERIES, reason.alias("reason"), "samples").where(F.col("reason").isNotNull())


def range_violations(raw: DataFrame, parameters: DataFrame) -> DataFrame:
    """Clean samples outside their parameter's declared range (bounds are inside)."""
    params = parameters.select("parameter_id", "min_value", "max_value")
    joined = clean_samples(raw).join(params, "parameter_id", "inner")
    kind = out_of_range_kind(F.col("value"), F.col("min_value"), F.col("max_value"))
    return joined.select(
        "instance_id", "parameter_id", "time", "value", "min_value", "max_value", kind.alias("kind")
    ).where(F.col("kind").isNotNull())


def orphan_instances(raw: DataFrame, projects: DataFrame, instances: DataFrame) -> DataFrame:
    """Sampled instances no project lists; the default rollup fails exactly when this is not empty."""
    per_instance = clean_samples(raw).groupBy("instance_id").agg(
        F.count("*").alias("samples"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    orphans = per_instance.join(owners(projects).select("instance_id"), "instance_id", "left_anti")
    known = instances.select("instance_id", F.lit(True).alias("_known"))
    return orphans.join(known, "instance_id", "left").select(
        "instance_id",
        F.coalesce("_known", F.lit(False)).alias("in_catalog"),
        "samples",
        "first_time",
        "last_time",
    )


def catalog_integrity_report(projects: DataFrame, instances: DataFrame, parameters: DataFrame) -> DataFrame:
    """The catalog's dirt: repeated or unknown set members, empty or null sets, missing names."""

    def list_findings(table: str, rows: DataFrame, id_col: str, list_col: str, known: DataFrame, known_id: str):
        items = rows.select(F.col(id_col).alias("id"), F.explode(list_col).alias("member"))
        repeated = (
            items.groupBy("id", "member")
            .agg(F.count("*").alias("n"))
            .where("n > 1")
            .select(F.lit(table).alias("table"), "id", F.lit("repeated_member").alias("problem"), "member")
        )
        distinct_members = items.select("id", "member").distinct()
        unknown = distinct_members.join(
            known.select(F.col(known_id).alias("member")), "member", "left_anti"
        ).select(F.lit(table).alias("table"), "id", F.lit("unknown_member").alias("problem"), "member")
        shape = rows.select(
            F.lit(table).alias("table"),
            F.col(id_col).alias("id"),
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col(list_col).isNotNull() & (F.size(list_col) == 0), F.lit("empty_set")),
                        F.when(F.col(list_col).isNull(), F.lit("null_set")),
                        F.when(F.col("name").isNull(), F.lit("null_name")),
                    )
                )
            ).alias("problem"),
            F.lit(None).cast("bigint").alias("member"),
        )
        return repeated.unionByName(unknown).unionByName(shape)

    return list_findings("projects", projects, "project_id", "instances", instances, "instance_id").unionByName(
        list_findings("instances", instances, "instance_id", "parameters", parameters, "parameter_id")
    )


def sample_corrections(raw: DataFrame) -> DataFrame:
    """Keys delivered in two or more versions (value, received_at), with the winning value.

    Rows are partitioned by series once; both the per-version and the per-key aggregates group
    by supersets of the series, so the samples are shuffled a single time.
    """
    versions = by_series(raw).groupBy(*RAW_KEY, "value", "received_at").agg(F.count("*").alias("_rows"))
    per_key = versions.groupBy(*RAW_KEY).agg(
        F.sum("_rows").alias("rows"),
        F.count("*").alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.max(F.struct("received_at", "value")).alias("_winner"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "instance_id",
        "parameter_id",
        "time_period",
        "time",
        F.col("rows").cast("bigint").alias("rows"),
        "versions",
        "first_received_at",
        "last_received_at",
        F.col("_winner.value").alias("final_value"),
    )


def late_arrivals(raw: DataFrame, grace: timedelta = timedelta(hours=1)) -> DataFrame:
    """Series-hours that received clean samples more than `grace` after the hour closed."""
    hour = bucket_start("time", "hour")
    hour_end = hour + F.expr("INTERVAL 1 HOUR")
    delay_us = F.unix_micros("received_at") - F.unix_micros(hour_end)
    grace_us = int(grace.total_seconds() * 1_000_000)
    late = (
        clean_samples(raw)
        .select(*SERIES, hour.alias("hour_start"), delay_us.alias("_delay"))
        .where(F.col("_delay") > F.lit(grace_us))
    )
    return late.groupBy(*SERIES, "hour_start").agg(
        F.count("*").alias("late_samples"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def instance_project_history(aggregates: DataFrame) -> DataFrame:
    """Instances whose stored rollups sit under two or more projects, per (instance, project)."""
    per_pair = aggregates.groupBy("instance_id", "project_id").agg(
        F.count("*").alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    w = Window.partitionBy("instance_id")
    return per_pair.withColumn("_projects", F.count("*").over(w)).where("_projects >= 2").drop("_projects")


# Pairs (parent tier, child tier) whose sums, maxima and minima must agree.
TIER_PAIRS = ((DAY, HOUR), (WEEK, DAY), (MONTH, DAY), (YEAR, MONTH))


def tier_consistency_check(aggregates: DataFrame) -> DataFrame:
    """Stored parents whose sum, max or min disagree with their stored children."""
    out = None
    for parent, child in TIER_PAIRS:
        kids = (
            aggregates.where(F.col("time_period") == F.lit(child.tag))
            .groupBy("project_id", "instance_id", "parameter_id", bucket_start("time", parent.unit).alias("time"))
            .agg(
                F.count("*").alias("child_rows"),
                F.sum("sum_value").alias("child_sum"),
                F.max("max_value").alias("child_max"),
                # As in the rollups, one NaN child makes all measures of its parent NaN.
                F.when(F.isnan(F.max("max_value")), F.lit(float("nan"))).otherwise(F.min("min_value")).alias("child_min"),
            )
        )
        parents = aggregates.where(F.col("time_period") == F.lit(parent.tag))
        joined = parents.join(kids, ["project_id", "instance_id", "parameter_id", "time"], "inner")
        bad = ~(
            same_measure(F.col("sum_value"), F.col("child_sum"))
            & same_measure(F.col("max_value"), F.col("child_max"))
            & same_measure(F.col("min_value"), F.col("child_min"))
        )
        rows = joined.where(bad).select(
            "project_id", "instance_id", "parameter_id", "time_period", "time", "child_rows",
            "sum_value", "child_sum", "max_value", "child_max", "min_value", "child_min",
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def _compare_with_stored(new: DataFrame, stored: DataFrame) -> DataFrame:
    old = stored.select(*AGG_KEY, *[F.col(m).alias(f"stored_{m}") for m in MEASURES], F.lit(True).alias("_stored"))
    joined = new.join(old, list(AGG_KEY), "left")
    same = F.lit(True)
    for m in MEASURES:
        same = same & same_measure(F.col(m), F.col(f"stored_{m}"))
    status = F.when(F.col("_stored").isNull(), "added").when(~same, "changed")
    return joined.withColumn("status", status).where(F.col("status").isNotNull())


def refresh_diff(raw: DataFrame, projects: DataFrame, aggregates: DataFrame) -> DataFrame:
    """What a full rebuild would add to or change in the stored rollups."""
    new = rollup_cascade(raw, projects, on_orphan="drop")
    diff = _compare_with_stored(new, aggregates)
    return diff.select(
        "project_id", "instance_id", "parameter_id", "time_period", "time", "status",
        *MEASURES, *[f"stored_{m}" for m in MEASURES],
    )


def late_data_restatement(
    raw: DataFrame,
    projects: DataFrame,
    aggregates: DataFrame,
    as_of: datetime | str,
    lookback: int = 1,
    on_orphan: str = "fail",
) -> DataFrame:
    """Hourly rows a refresh at `as_of` with this lookback would add ('new') or restate."""
    as_of_ts = as_utc(as_of)
    cutoff = lookback_cutoff(as_of_ts, "hour", lookback)
    visible = raw.where(F.col("received_at") <= F.lit(as_of_ts))
    hour = bucket_start("time", "hour")
    # Whole hours in the window, stated on the sample time as well, so that it reaches the scan.
    visible = visible.where((F.col("time") >= F.lit(cutoff)) & (F.col("time") < F.lit(as_of_ts) + F.expr("interval 1 hour")))
    clean = clean_samples(visible).where((hour >= F.lit(cutoff)) & (hour < F.lit(as_of_ts)))
    hourly = attach_owner(hourly_measures(clean), owners(projects), on_orphan).withColumn("time_period", F.lit(HOUR.tag))
    diff = _compare_with_stored(hourly, aggregates)
    return diff.select(
        "project_id", "instance_id", "parameter_id", "time", "time_period", *MEASURES,
        F.when(F.col("status") == "added", "new").otherwise("restated").alias("status"),
    )


def set_membership(raw: DataFrame, instances: DataFrame) -> DataFrame:
    """Each sampled (instance, parameter), all tags: does the instance declare the parameter?"""
    series = raw.select(*SERIES).distinct()
    declared = declared_parameters(instances).withColumn("_declared", F.lit(True))
    return series.join(declared, list(SERIES), "left").select(
        *SERIES, F.coalesce("_declared", F.lit(False)).alias("declared")
    )


__all__ = [
    "REASONS",
    "catalog_integrity_report",
    "classify_samples",
    "instance_project_history",
    "late_arrivals",
    "late_data_restatement",
    "orphan_instances",
    "range_violations",
    "reason_counts",
    "refresh_diff",
    "sample_corrections",
    "same_measure",
    "set_membership",
    "tier_consistency_check",
    "undeclared_series",
]


def series_health_daily(raw: DataFrame, parameters: DataFrame, grace: timedelta = timedelta(hours=1)) -> DataFrame:
    """A daily quality scorecard per series, in one pass over the clean samples.

    Per (instance, parameter, UTC day): clean samples, distinct minutes filled and their share
    of the day's 1440 slots, NaN readings, readings outside the parameter's range (null when
    the parameter is unknown), and samples that arrived more than `grace` after their hour
    closed. It combines what the coverage, range and lateness reports show separately, so a
    dashboard reads one row per series and day.
    """
    params = parameters.select("parameter_id", F.col("min_value").alias("_low"), F.col("max_value").alias("_high"), F.lit(True).alias("_known"))
    clean = clean_samples(raw).join(params, "parameter_id", "left")
    value = F.col("value")
    outside = ~F.isnan(value) & ((value < F.col("_low")) | (F.col("_high").isNotNull() & (value > F.col("_high"))))
    hour_end = bucket_start("time", "hour") + F.expr("INTERVAL 1 HOUR")
    late = (F.unix_micros("received_at") - F.unix_micros(hour_end)) > F.lit(int(grace.total_seconds() * 1_000_000))
    daily = clean.groupBy(*SERIES, bucket_start("time", "day").alias("day_start")).agg(
        F.count("*").alias("samples"),
        F.count_distinct(F.date_trunc("minute", "time")).alias("filled_minutes"),
        F.sum(F.when(F.isnan(value), 1).otherwise(0)).cast("bigint").alias("nan_samples"),
        F.sum(F.when(outside, 1).otherwise(0)).cast("bigint").alias("_outside"),
        F.max("_known").alias("_known"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_samples"),
    )
    return daily.select(
        *SERIES,
        "day_start",
        "samples",
        "filled_minutes",
        (F.col("filled_minutes") / F.lit(1440.0)).alias("coverage"),
        "nan_samples",
        F.when(F.col("_known"), F.col("_outside")).alias("out_of_range"),
        "late_samples",
    )
