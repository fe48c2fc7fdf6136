"""Models over the series: capacity trend, hourly baselines and daily-profile clusters.

Trends are fitted in closed form from per-series sums (one aggregate, no Python); baselines
are grouped means and standard deviations; clustering runs Spark ML's distributed k-means on
per-series 24-hour profiles.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metric_rollup.functions.time import as_utc, bucket_start
from metric_rollup.operators.samples import clean_samples
from metric_rollup.schema import SERIES


def capacity_trend_forecast(raw: DataFrame, parameters: DataFrame, min_days: int = 7) -> DataFrame:
    """Least-squares line through each series' daily maximum, and days left to the limit."""
    params = parameters.select("parameter_id", F.col("max_value").alias("_limit"))
    clean = clean_samples(raw).where(~F.isnan("value")).join(params, "parameter_id", "inner")
    daily = clean.groupBy(*SERIES, F.to_date("time").alias("_day")).agg(
        F.max("value").alias("y"), F.first("_limit").alias("_limit")
    )
    first_day = F.min("_day").over(Window.partitionBy(*SERIES))
    points = daily.withColumn("t", F.datediff("_day", first_day).cast("double"))
    sums = points.groupBy(*SERIES).agg(
        F.count("*").alias("days"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("t_last"),
        F.first("_limit").alias("_limit"),
    )
    n = F.col("days").cast("double")
    slope = (n * F.col("sty") - F.col("st") * F.col("sy")) / (n * F.col("stt") - F.col("st") * F.col("st"))
    fitted = sums.where(F.col("days") >= min_days).withColumn("slope", slope)
    intercept = (F.col("sy") - F.col("slope") * F.col("st")) / n
    fitted = fitted.withColumn("level", intercept + F.col("slope") * F.col("t_last"))
    to_limit = F.when(
        (F.col("slope") > 0) & F.col("_limit").isNotNull(), (F.col("_limit") - F.col("level")) / F.col("slope")
    )
    return fitted.select(*SERIES, "days", "slope", "level", to_limit.alias("days_to_limit"))


def hourly_means(raw: DataFrame) -> DataFrame:
    """Mean of the non-NaN clean values per series and UTC hour."""
    clean = clean_samples(raw).where(~F.isnan("value"))
    return clean.groupBy(*SERIES, bucket_start("time", "hour").alias("hour_start")).agg(
        F.avg("value").alias("hourly_mean")
    )


def hourly_baseline_anomalies(
    raw: DataFrame, train_end: datetime | str, min_hours: int = 10, z_limit: float = 3.0
) -> DataFrame:
    """Hours after `train_end` whose mean lies more than `z_limit` deviations from the baseline."""
    training = F.col("hour_start") < F.lit(as_utc(train_end))
    trained = F.when(training, F.col("hourly_mean"))
    same_hour = Window.partitionBy(*SERIES, F.hour("hour_start"))
    scored = hourly_means(raw).select(
        "*",
        F.count(trained).over(same_hour).alias("_n"),
        F.avg(trained).over(same_hour).alias("baseline_mean"),
        F.stddev_pop(trained).over(same_hour).alias("baseline_std"),
    ).where(~training & (F.col("_n") >= min_hours) & (F.col("baseline_std") > 0))
    z = (F.col("hourly_mean") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.withColumn("z", z).where(F.abs("z") > z_limit).select(
        *SERIES, "hour_start", "hourly_mean", "baseline_mean", "baseline_std", "z"
    )


def daily_profiles(raw: DataFrame) -> DataFrame:
    """Per series, the mean value at each hour of day, shape-normalised (zero mean, unit scale).

    Hours a series never reported count as its mean level (zero after normalising).
    """
    hours = hourly_means(raw).withColumn("_hod", F.hour("hour_start"))
    by_hod = hours.groupBy(*SERIES, "_hod").agg(F.avg("hourly_mean").alias("_m"))
    stats = Window.partitionBy(*SERIES)
    centred = by_hod.withColumn("_mu", F.avg("_m").over(stats)).withColumn("_sd", F.stddev_pop("_m").over(stats))
    centred = centred.withColumn(
        "_z", F.when(F.col("_sd") > 0, (F.col("_m") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    )
    wide = centred.groupBy(*SERIES).pivot("_hod", list(range(24))).agg(F.first("_z"))
    cols = [F.coalesce(F.col(str(h)), F.lit(0.0)).alias(f"h{h:02d}") for h in range(24)]
    covered = sum(F.when(F.col(str(h)).isNotNull(), 1).otherwise(0) for h in range(24))
    return wide.select(*SERIES, covered.alias("hours_covered"), *cols)


def daily_profile_clusters(raw: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster series by the shape of their average 24-hour profile (Spark ML k-means)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = daily_profiles(raw)
    features = VectorAssembler(inputCols=[f"h{h:02d}" for h in range(24)], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centres = model.clusterCenters()
    spark = raw.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    sq = F.aggregate(
        F.zip_with(F.col("_vec"), F.col("centre"), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    from pyspark.ml.functions import vector_to_array

    out = assigned.withColumn("_vec", vector_to_array("features")).join(F.broadcast(centre_rows), "cluster")
    return out.select(*SERIES, "hours_covered", F.col("cluster").cast("int"), F.sqrt(sq).alias("distance"))
