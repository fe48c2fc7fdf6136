"""Fleet-wide views: per project, per parameter, top instances, and approximate statistics.

One parameter may hold a large share of all samples and one project a large share of all
machines, so every group here is either combined map-side (sum, max, min, count,
`percentile_approx` and HyperLogLog sketches all merge partial results) or, for top-k, cut
down per salt bucket before the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.functions.measures import NAN
from metric_rollup.functions.time import bucket_start
from metric_rollup.operators.catalog import attach_owner, owners
from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import SERIES

# Salt buckets for top-k per (parameter, day): each bucket keeps its own top k, and the global
# top k is always among the union of those, so the final window sees at most k x TOPK_SALT rows.
TOPK_SALT = 64


def _per_series(clean: DataFrame, unit: str, name: str) -> DataFrame:
    """First level: per series and bucket, partial measures (NaN flagged via max)."""
    return clean.groupBy(*SERIES, bucket_start("time", unit).alias(name)).agg(
        F.count("*").alias("_n"),
        F.max("value").alias("_max"),
        F.min("value").alias("_min"),
        F.sum("value").alias("_sum"),
    )


def _guard(nan, col):
    return F.when(nan, F.lit(NAN)).otherwise(col)


def project_hourly_totals(raw: DataFrame, projects: DataFrame) -> DataFrame:
    """Per owner project, parameter and hour: machines, samples and max/min/sum of the values."""
    per_series = _per_series(clean_samples(raw), "hour", "hour_start")
    owned = attach_owner(per_series, owners(projects), "drop")
    totals = owned.groupBy("project_id", "parameter_id", "hour_start").agg(
        F.count("*").alias("instances"),
        F.sum("_n").alias("samples"),
        F.max("_max").alias("max_value"),
        F.min("_min").alias("_min"),
        F.sum("_sum").alias("sum_value"),
    )
    nan = F.isnan("max_value")
    return totals.select(
        "project_id",
        "parameter_id",
        "hour_start",
        "instances",
        F.col("samples").cast("bigint").alias("samples"),
        "max_value",
        _guard(nan, F.col("_min")).alias("min_value"),
        "sum_value",
    )


def parameter_fleet_daily(raw: DataFrame) -> DataFrame:
    """Per parameter and UTC day across all machines: counts, extremes, sum and true mean."""
    per_series = _per_series(clean_samples(raw), "day", "day_start")
    daily = per_series.groupBy("parameter_id", "day_start").agg(
        F.count("*").alias("instances"),
        F.sum("_n").alias("samples"),
        F.max("_max").alias("max_value"),
        F.min("_min").alias("_min"),
        F.sum("_sum").alias("sum_value"),
    )
    nan = F.isnan("max_value")
    return daily.select(
        "parameter_id",
        "day_start",
        "instances",
        F.col("samples").cast("bigint").alias("samples"),
        "max_value",
        _guard(nan, F.col("_min")).alias("min_value"),
        "sum_value",
        (F.col("sum_value") / F.col("samples")).alias("mean_value"),
    )


def top_series_daily_max(raw: DataFrame, k: int = 10) -> DataFrame:
    """For each parameter and day, the k instances with the highest daily maximum."""
    clean = clean_samples(raw).where(~F.isnan("value"))
    daily = clean.groupBy(*SERIES, bucket_start("time", "day").alias("day_start")).agg(
        F.max("value").alias("max_value")
    )
    order = [F.desc("max_value"), F.asc("instance_id")]
    salted = daily.withColumn("_salt", F.pmod(F.xxhash64("instance_id"), F.lit(TOPK_SALT)))
    w_salt = Window.partitionBy("parameter_id", "day_start", "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(w_salt)).where(F.col("_r") <= k)
    w = Window.partitionBy("parameter_id", "day_start").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("parameter_id", "day_start", F.col("rank").cast("int"), "instance_id", "max_value")


def approx_daily_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily p50, p95 and p99 of each series (rank error about 1/accuracy)."""
    clean = clean_samples(raw).where(~F.isnan("value"))
    q = clean.groupBy(*SERIES, bucket_start("time", "day").alias("day_start")).agg(
        F.count("*").alias("samples"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        *SERIES, "day_start", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")
    )


def approx_fleet_daily_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily p50, p90 and p99 of each parameter over all machines.

    `percentile_approx` keeps a mergeable sketch, so the hot parameter is summarised map-side
    and only sketches are shuffled.
    """
    clean = clean_samples(raw).where(~F.isnan("value"))
    q = clean.groupBy("parameter_id", bucket_start("time", "day").alias("day_start")).agg(
        F.count("*").alias("samples"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "parameter_id", "day_start", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_series_per_project(raw: DataFrame, projects: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active series per owner project and day (HyperLogLog++)."""
    # One row per active series and day first: 1440 times fewer rows reach the owner join.
    active = clean_samples(raw).select(*SERIES, bucket_start("time", "day").alias("day_start")).distinct()
    owned = attach_owner(active, owners(projects), "drop")
    return owned.groupBy("project_id", "day_start").agg(
        F.approx_count_distinct(F.xxhash64("instance_id", "parameter_id"), rsd).alias("series_estimate")
    )
