"""OLAP cube of the samples: each metric at every level of place and time, for drill-down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.functions.measures import NAN
from metric_rollup.functions.time import bucket_start
from metric_rollup.operators.catalog import attach_owner, owners
from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import DAY, MONTH, SERIES, YEAR


def metric_cube(raw: DataFrame, projects: DataFrame, on_orphan: str = "fail") -> DataFrame:
    """Per metric, the samples of the fleet, of each project and of each machine, over all time and
    per year, month and day: counts, machines, and maximum, minimum, sum and true mean of the values.

    Samples are reduced to series and days first, then to each series' longer periods, still without
    another shuffle. A machine has one owner, so at each time level its rows count it once in its
    project and once in the fleet, and counting machines needs no distinct step.
    """
    measures = [
        F.sum("samples").alias("samples"),
        F.max("max_value").alias("max_value"),
        F.min("min_value").alias("min_value"),
        F.sum("sum_value").alias("sum_value"),
    ]
    value = F.col("value")
    single = clean_samples(raw).select(
        *SERIES, bucket_start("time", "day").alias("day"), F.lit(1).alias("samples"),
        value.alias("max_value"), value.alias("min_value"), value.alias("sum_value"),
    )
    daily = single.groupBy(*SERIES, "day").agg(*measures)
    times = [F.struct(F.lit("all").alias("time_level"), F.lit(None).cast("timestamp").alias("time"))]
    times += [F.struct(F.lit(t.tag).alias("time_level"), bucket_start("day", t.unit).alias("time")) for t in (YEAR, MONTH, DAY)]
    per_series = daily.withColumn("t", F.explode(F.array(*times))).groupBy(*SERIES, "t.time_level", "t.time").agg(*measures)

    project, instance, none = F.col("project_id"), F.col("instance_id"), F.lit(None).cast("long")
    places = [
        F.struct(F.lit(level).alias("place_level"), p.alias("project_id"), i.alias("instance_id"))
        for level, p, i in (("fleet", none, none), ("project", project, none), ("instance", project, instance))
    ]
    placed = attach_owner(per_series, owners(projects), on_orphan).withColumn("place", F.explode(F.array(*places)))
    cube = placed.groupBy("parameter_id", "place.place_level", "time_level", "place.project_id", "place.instance_id", "time").agg(
        F.count("*").alias("instances"), *measures
    )
    return cube.select(
        "parameter_id", "place_level", "time_level", "project_id", "instance_id", "time", "samples", "instances", "max_value",
        F.when(F.isnan("max_value"), F.lit(NAN)).otherwise(F.col("min_value")).alias("min_value"),
        "sum_value",
        (F.col("sum_value") / F.col("samples")).alias("mean_value"),
    )
