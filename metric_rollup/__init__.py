"""metric_rollup: monitoring-metric rollups on Apache Spark.

Minute samples per (instance, parameter) are cleaned (last write wins per key), attached to
the project that owns the instance, and rolled up into max, min, fixed-slot average and sum at
hour, day, week, month and year grains, as batch jobs, scheduled store tasks, an idempotent
incremental refresh or Structured Streaming jobs. See `metric_rollup.plans.jobs` for the
runnable jobs.
"""

__version__ = "0.1.0"
