"""Delivered samples: the winning version of each key, and the clean samples the rollups read.

Winner rule, used everywhere a key was delivered more than once: the row with the latest
`received_at` wins; among rows that share it, the greater value wins, NaN above every number
and null below. Exact repeats therefore collapse and corrections replace earlier versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.schema import MINUTE_TAG, RAW_KEY, SERIES


def version_order() -> list[Column]:
    """Ordering that puts a key's winning version first.

    Spark sorts NaN above every double, so a descending value order puts NaN first and,
    with nulls last, null below every number.
    """
    return [F.col("received_at").desc_nulls_last(), F.col("value").desc_nulls_last()]


def latest_versions(rows: DataFrame, key=RAW_KEY) -> DataFrame:
    """One row per key: the winning version, all columns kept."""
    w = Window.partitionBy(*key).orderBy(*version_order())
    return rows.withColumn("_version", F.row_number().over(w)).where("_version = 1").drop("_version")


def by_series(rows: DataFrame) -> DataFrame:
    """Hash-partition samples by series.

    Every later step (winner per key, hourly buckets, the higher tiers, gaps) groups by a
    superset of (instance_id, parameter_id), so this one exchange serves them all. A series
    holds at most one sample per minute of a fixed time span, so no partition can grow hot
    however many machines report.
    """
    return rows.repartition(*SERIES)


def minute_rows(raw: DataFrame) -> DataFrame:
    """Rows tagged exactly '1m'; '5m' and '1m ' (trailing space) are other tags."""
    return raw.where(F.col("time_period") == F.lit(MINUTE_TAG))


def clean_samples(raw: DataFrame) -> DataFrame:
    """Minute samples, one winner per (instance_id, parameter_id, time), null values dropped.

    The tag filter and the projection reach the Parquet scan; the only exchange is by series.
    """
    winners = latest_versions(by_series(minute_rows(raw)))
    return winners.where(F.col("value").isNotNull())


def minute_of(col: str = "time") -> Column:
    """The whole minute a sample time falls in."""
    return F.date_trunc("minute", col)
