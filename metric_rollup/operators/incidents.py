"""Alarms of a project's machines, gathered into incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.operators.catalog import attach_owner, owners
from metric_rollup.operators.checks import range_violations


def machine_alarms(violations: DataFrame, hold: timedelta) -> DataFrame:
    """When each machine is in alarm: a row per unbroken alarm and metric, with its violations.

    A violation holds its machine in alarm for `hold`; alarms that overlap or touch are one.
    """
    timed = violations.withColumn("until", F.col("time") + F.lit(hold))
    in_order = Window.partitionBy("project_id", "instance_id").orderBy("time", "parameter_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce((F.col("time") > F.max("until").over(earlier)).cast("int"), F.lit(1))
    numbered = timed.withColumn("new", new).withColumn("alarm", F.sum("new").over(in_order))
    whole = Window.partitionBy("project_id", "instance_id", "alarm")
    spans = numbered.withColumn("begins", F.min("time").over(whole)).withColumn("ends", F.max("until").over(whole))
    return spans.groupBy("project_id", "instance_id", "begins", "ends", "parameter_id").agg(F.count("*").alias("violations"))


def _running(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Running sum of a value over a project's times.

    Days are summed first, so that a large project's times are split by day.
    """
    days = rows.groupBy("project_id", "day").agg(F.sum(value).alias("of_day"))
    before = Window.partitionBy("project_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("project_id", "day", F.coalesce(F.sum("of_day").over(before), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("project_id", "day").orderBy("time")
    return rows.join(days, ["project_id", "day"]).withColumn(name, F.col("_carried") + F.sum(value).over(within)).drop("_carried")


def project_incidents(raw: DataFrame, projects: DataFrame, parameters: DataFrame, hold: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each unbroken period in which machines of a project are in alarm.

    Alarms come from readings outside their metric's range, count for the project that owns the machine,
    and last for `hold`. Returns started_at, ended_at, the violations, and how many machines and metrics
    took part; peak_instances is the most machines in alarm at one moment. Machines without a project
    are left out.
    """
    owned = attach_owner(range_violations(raw, parameters), owners(projects), "drop")
    alarms = machine_alarms(owned.select("project_id", "instance_id", "parameter_id", "time"), hold)
    spans = alarms.select("project_id", "instance_id", "begins", "ends").distinct()
    turns = F.inline(F.array(F.struct(F.col("begins").alias("time"), F.lit(1).alias("step")), F.struct(F.col("ends").alias("time"), F.lit(-1).alias("step"))))
    moments = spans.select("project_id", turns).groupBy("project_id", "time").agg(F.sum("step").alias("step"))
    active = _running(moments.withColumn("day", F.to_date("time")), "step", "active")
    opens = ((F.col("active") > 0) & (F.col("active") == F.col("step"))).cast("int")
    numbered = _running(active.withColumn("opens", opens), "opens", "incident")
    periods = numbered.groupBy("project_id", "incident").agg(
        F.min("time").alias("started_at"), F.max("time").alias("ended_at"), F.max("active").alias("peak_instances")
    )
    begun = numbered.select("project_id", F.col("time").alias("begins"), "incident")
    told = alarms.join(begun, ["project_id", "begins"]).groupBy("project_id", "incident").agg(
        F.sum("violations").alias("violations"), F.count_distinct("instance_id").alias("instances"), F.count_distinct("parameter_id").alias("parameters")
    )
    return periods.join(told, ["project_id", "incident"]).select(
        "project_id", "started_at", "ended_at", "violations", "instances", "parameters", "peak_instances"
    )
