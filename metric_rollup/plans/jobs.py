"""Runnable jobs: each takes a session and a folder of monitoring tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each job reads the tables it needs
with declared schemas, runs one operator of the library over the whole tables, and returns the
result lazily (jobs that maintain a store run their writes first and return the store read
back). Keyword arguments carry each job's parameters; the defaults are a run date at the start
of the sample span and ordinary thresholds.

Jobs that write stores put them in a new folder under the session's checkpoint directory
(`spark.checkpoint.dir`), a location every executor shares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.functions.time import as_utc
from metric_rollup.operators import catalog, checks, cube, fleet, groups, incidents, levels, models, quantiles, rollup, series
from metric_rollup.plans import tasks
from metric_rollup.schema import RAW_SCHEMA, SCHEMAS
from metric_rollup.session import new_work_dir, staged
from metric_rollup.sources.store import RawStore, RollupStore, SketchStore
from metric_rollup.sources.tables import Tables, read_table

# Default run date of the scheduled tasks: the first midnight after the span's first day, so
# every tier has stored or fresh rows to work on.
RUN_AS_OF = "2023-11-28T00:00:00+00:00"
# Samples received before this instant form the stored raw table in `upsert_raw`.
UPSERT_SPLIT = "2024-02-01T00:00:00+00:00"
# Default lower bound of `filter_since`.
SINCE_CUTOFF = "2024-04-01T00:00:00+00:00"
# Default tier and start of `scan_aggregates`.
SCAN_TAG = "1h"
SCAN_SINCE = "2023-11-26T00:00:00+00:00"
# Default tag of `filter_period`.
PERIOD_TAG = "1d"
# Default frame of `sample_grid`: one whole day.
GRID_START = "2024-04-07T00:00:00+00:00"
GRID_END = "2024-04-08T00:00:00+00:00"
# Default check time of `stale_series`, the end of the span.
STALE_AS_OF = "2024-04-08T00:00:00+00:00"
STALE_MINUTES = 15
# Default membership instant.
MEMBERSHIP_AT = "2024-02-01T00:00:00+00:00"
# Default training end of the hourly baselines.
TRAIN_END = "2024-03-01T00:00:00+00:00"
# Restatement preview: refresh time, and hours that the refresh looks back.
RESTATE_AS_OF = RUN_AS_OF
RESTATE_LOOKBACK = 1
# Default dashboard frame of `series_range_read`.
RANGE_TAG = "1h"
RANGE_START = "2023-11-25T00:00:00+00:00"
RANGE_END = "2023-11-28T00:00:00+00:00"
TOP_K = 10
# Default range of `range_summary`: it starts and ends within a day and holds whole months.
SUMMARY_START = "2023-01-15T06:00:00+00:00"
SUMMARY_END = "2023-11-27T12:00:00+00:00"
# Default range of `quantiles_over_range`: one quarter.
QUANTILES_START = "2024-01-01T00:00:00+00:00"
QUANTILES_END = "2024-04-01T00:00:00+00:00"
# Default metrics of `aligned_readings`.
ALIGNED, ALIGNED_WITH = 101, 106
# Default width of `chart_points`, in columns, and its range.
CHART_WIDTH = 1000
CHART_START = "2023-11-27T00:00:00+00:00"
CHART_END = "2024-04-08T00:00:00+00:00"
# Whole days for which `expire_stored_rollups` keeps hourly and daily rows.
KEEP_HOURLY = 1
KEEP_DAILY = 90
# Default time that a reading out of range keeps its machine in alarm.
ALARM_MINUTES = 5
# Default retention run: at the end of the sample span.
ARCHIVE_AS_OF = "2024-04-08T00:00:00+00:00"
KEEP_DAYS = 30


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# -- reads and filters -----------------------------------------------------------------------


def scan_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sample, with the declared schema."""
    return _tables(spark, tables_dir).raw()


def scan_aggregates(spark: SparkSession, tables_dir: str, tag: str = SCAN_TAG, since: str = SCAN_SINCE, inclusive: bool = True) -> DataFrame:
    """One tier of stored rollups from a start time, filtered in the scan of the table."""
    cutoff, time = F.lit(as_utc(since)), F.col("time")
    rows = _tables(spark, tables_dir).aggregates().where(F.col("time_period") == tag)
    return rows.where(time >= cutoff if inclusive else time > cutoff)


def filter_since(spark: SparkSession, tables_dir: str, cutoff: str = SINCE_CUTOFF, inclusive: bool = True) -> DataFrame:
    """Samples at or after a cutoff (strictly after when inclusive is false), no upper bound."""
    raw = _tables(spark, tables_dir).raw()
    c = F.lit(as_utc(cutoff))
    return raw.where(F.col("time") >= c if inclusive else F.col("time") > c)


def filter_period(spark: SparkSession, tables_dir: str, tag: str = PERIOD_TAG) -> DataFrame:
    """Stored rollups of one tier by exact tag."""
    return _tables(spark, tables_dir).aggregates().where(F.col("time_period") == F.lit(tag))


def conform_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instances with sorted, repeat-free parameter sets."""
    return catalog.conform_instances(_tables(spark, tables_dir).instances())


def series_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_newest_first(_tables(spark, tables_dir).aggregates())


def series_range_read(
    spark: SparkSession,
    tables_dir: str,
    instance_id: int | None = None,
    parameter_id: int | None = None,
    tag: str = RANGE_TAG,
    start: str = RANGE_START,
    end: str = RANGE_END,
) -> DataFrame:
    """One series at one grain over a range, newest first.

    Without ids, reads the series with the smallest (instance_id, parameter_id) stored at the tag.
    """
    aggs = _tables(spark, tables_dir).aggregates()
    if instance_id is None or parameter_id is None:
        first = (
            aggs.where(F.col("time_period") == F.lit(tag))
            .agg(F.min(F.struct("instance_id", "parameter_id")).alias("s"))
            .first()["s"]
        )
        if first is None:
            return series.series_range_read(aggs, -1, -1, tag, start, end)
        instance_id, parameter_id = first["instance_id"], first["parameter_id"]
    return series.series_range_read(aggs, instance_id, parameter_id, tag, start, end)


def range_summary(spark: SparkSession, tables_dir: str, start: str = SUMMARY_START, end: str = SUMMARY_END) -> DataFrame:
    """Each series over a time range, from the coarsest stored rollups that fit."""
    return series.range_summary(_tables(spark, tables_dir).aggregates(), start, end)


def quantiles_over_range(
    spark: SparkSession, tables_dir: str, start: str = QUANTILES_START, end: str = QUANTILES_END, store_path: str | None = None
) -> DataFrame:
    """Store a summary per series and day, then answer percentiles over a range from the summaries.

    The summaries go to the store at `store_path`, or without one to a new store.
    """
    store = SketchStore(spark, store_path) if store_path else SketchStore(spark, new_work_dir(spark, "sketches")).create()
    quantiles.store_day_sketches(_tables(spark, tables_dir).raw(), store)
    return quantiles.quantiles_over_range(store.read(), start, end)


def aligned_readings(spark: SparkSession, tables_dir: str, parameter_id: int = ALIGNED, other_parameter_id: int = ALIGNED_WITH) -> DataFrame:
    """Each reading of one metric beside the latest reading of another on the same machine."""
    return series.aligned_readings(_tables(spark, tables_dir).raw(), parameter_id, other_parameter_id)


def chart_points(spark: SparkSession, tables_dir: str, start: str = CHART_START, end: str = CHART_END, width: int = CHART_WIDTH) -> DataFrame:
    """Every series thinned to the readings that a line chart of this width needs."""
    return series.chart_points(_tables(spark, tables_dir).raw(), start, end, width)


# -- catalog -----------------------------------------------------------------------------------


def lookup_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.lookup_project(t.raw(), t.projects())


def project_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.project_instances(t.projects(), t.instances())


def instance_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.instance_parameters(t.instances(), t.parameters())


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.series_catalog(t.projects(), t.instances(), t.parameters())


def sample_grid(spark: SparkSession, tables_dir: str, start: str = GRID_START, end: str = GRID_END) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.sample_grid(t.projects(), t.instances(), t.parameters(), start, end)


def catalog_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh snapshot of the catalog, read on every call (never cached across runs)."""
    t = _tables(spark, tables_dir)
    return catalog.catalog_snapshot(t.projects(), t.instances(), t.parameters())


def multi_project_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.multi_project_instances(_tables(spark, tables_dir).projects())


def linked_project_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return groups.linked_project_groups(_tables(spark, tables_dir).projects())


def membership_as_of(spark: SparkSession, tables_dir: str, at: str = MEMBERSHIP_AT) -> DataFrame:
    t = _tables(spark, tables_dir)
    return catalog.membership_as_of(t.projects(), t.project_updates(), at)


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a new version of a catalog table and read it back."""
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return read_table(df.sparkSession, path, SCHEMAS[name])


def apply_project_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole change feed to the project snapshot and write the merged projects table."""
    t = _tables(spark, tables_dir)
    return _written(catalog.apply_project_updates(t.projects(), t.project_updates()), "projects")


def apply_instance_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the machine change feed and write the merged instances table; retired machines stay."""
    t = _tables(spark, tables_dir)
    return _written(catalog.apply_updates(t.instances(), t.read("instance_updates"), "instance_id", "parameters"), "instances")


def apply_parameter_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the changes of metric definitions and write the merged parameters table."""
    t = _tables(spark, tables_dir)
    return _written(catalog.apply_updates(t.parameters(), t.read("parameter_updates"), "parameter_id"), "parameters")


def owner_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each machine moves to another owner project, to schedule restatements."""
    t = _tables(spark, tables_dir)
    return catalog.owner_changes(t.projects(), t.project_updates())


# -- rollups -----------------------------------------------------------------------------------


def rollup_hour(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.tier_from_raw(t.raw(), t.projects(), "1h", on_orphan)


def rollup_day(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.tier_from_raw(t.raw(), t.projects(), "1d", on_orphan)


def rollup_week(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.tier_from_raw(t.raw(), t.projects(), "1w", on_orphan)


def rollup_month(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.tier_from_raw(t.raw(), t.projects(), "1M", on_orphan)


def rollup_year(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.tier_from_raw(t.raw(), t.projects(), "1Y", on_orphan)


def rollup_cascade(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return rollup.rollup_cascade(t.raw(), t.projects(), on_orphan)


# -- scheduled tasks against the store --------------------------------------------------------


def _loaded_store(spark: SparkSession, t: Tables, store_path: str | None = None) -> RollupStore:
    """The store at `store_path`, or without one a new store with the stored rollups."""
    if store_path:
        return RollupStore(spark, store_path)
    return RollupStore(spark, new_work_dir(spark, "rollups")).create(t.aggregates())


def hour_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookback: int = 1, inclusive: bool = True, on_orphan: str = "fail", store_path: str | None = None) -> DataFrame:
    """Hourly run against a store loaded from the stored rollups; returns the store after it."""
    t = _tables(spark, tables_dir)
    store = _loaded_store(spark, t, store_path)
    tasks.hour_task(t.raw(), t.projects(), store, as_of, lookback, inclusive, on_orphan)
    return store.read()


def day_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookback: int = 1, inclusive: bool = True, store_path: str | None = None) -> DataFrame:
    store = _loaded_store(spark, _tables(spark, tables_dir), store_path)
    tasks.day_task(store, as_of, lookback, inclusive)
    return store.read()


def week_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookback: int = 1, inclusive: bool = True, store_path: str | None = None) -> DataFrame:
    store = _loaded_store(spark, _tables(spark, tables_dir), store_path)
    tasks.week_task(store, as_of, lookback, inclusive)
    return store.read()


def month_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookback: int = 1, inclusive: bool = True, store_path: str | None = None) -> DataFrame:
    store = _loaded_store(spark, _tables(spark, tables_dir), store_path)
    tasks.month_task(store, as_of, lookback, inclusive)
    return store.read()


def year_task(spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookback: int = 1, inclusive: bool = True, store_path: str | None = None) -> DataFrame:
    store = _loaded_store(spark, _tables(spark, tables_dir), store_path)
    tasks.year_task(store, as_of, lookback, inclusive)
    return store.read()


def incremental_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = RUN_AS_OF,
    lookbacks: dict[str, int] | None = None,
    inclusive: bool = True,
    on_orphan: str = "fail",
    store_path: str | None = None,
) -> DataFrame:
    t = _tables(spark, tables_dir)
    store = _loaded_store(spark, t, store_path)
    tasks.incremental_refresh(t.raw(), t.projects(), store, as_of, lookbacks, inclusive, on_orphan)
    return store.read()


def refresh_plan(
    spark: SparkSession, tables_dir: str, as_of: str = RUN_AS_OF, lookbacks: dict[str, int] | None = None, inclusive: bool = True,
    on_orphan: str = "fail",
) -> DataFrame:
    """Preview of an incremental refresh against the stored rollups: rows written per tier."""
    t = _tables(spark, tables_dir)
    return tasks.refresh_plan(t.raw(), t.projects(), t.aggregates(), as_of, lookbacks, inclusive, on_orphan)


def full_rebuild_cascade(spark: SparkSession, tables_dir: str, on_orphan: str = "fail", store_path: str | None = None) -> DataFrame:
    """Rebuild all tiers into a store that held the stored rollups, replacing them."""
    t = _tables(spark, tables_dir)
    store = _loaded_store(spark, t, store_path)
    tasks.full_rebuild(t.raw(), t.projects(), store, on_orphan)
    return store.read()


def rebuild_with_owner_history(spark: SparkSession, tables_dir: str, on_orphan: str = "fail", store_path: str | None = None) -> DataFrame:
    """Rebuild all tiers with each hour under its owner at the time, replacing the stored rollups."""
    t = _tables(spark, tables_dir)
    store = _loaded_store(spark, t, store_path)
    tasks.rebuild_with_owner_history(t.raw(), t.projects(), t.project_updates(), store, on_orphan)
    return store.read()


def archive_raw_samples(
    spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF, keep_days: int = KEEP_DAYS,
    raw_path: str | None = None, archive_path: str | None = None, store_path: str | None = None,
) -> DataFrame:
    """Move old samples from a raw store to an archive, and show where each row is.

    Works on the stores at the given paths. Without a path the raw store is a new one with all
    delivered samples, the archive a new empty one, and the rollups a new one with the stored rollups.
    """
    t = _tables(spark, tables_dir)
    raw_store = _raw_store(spark, raw_path, t.raw())
    archive = _raw_store(spark, archive_path)
    tasks.archive_samples(raw_store, archive, _loaded_store(spark, t, store_path), t.projects(), as_of, keep_days)
    archived = archive.read().withColumn("archived", F.lit(True))
    return raw_store.read().withColumn("archived", F.lit(False)).unionByName(archived)


# -- ingest and upserts ------------------------------------------------------------------------


def _raw_store(spark: SparkSession, path: str | None, rows: DataFrame | None = None) -> RawStore:
    """The raw store at `path`, or without one a new store with `rows`."""
    return RawStore(spark, path) if path else RawStore(spark, new_work_dir(spark, "raw")).create(rows)


def ingest_raw_samples(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge all delivered samples into a raw store, an empty new one by default; returns the store."""
    store = _raw_store(spark, store_path)
    store.upsert(_tables(spark, tables_dir).raw(), stage_input=False)
    return store.read()


def upsert_raw(spark: SparkSession, tables_dir: str, split: str = UPSERT_SPLIT, store_path: str | None = None) -> DataFrame:
    """Merge the samples received from `split` on into a raw store as one batch.

    By default the store is a new one with the samples received before.
    """
    raw = _tables(spark, tables_dir).raw()
    cut = F.lit(as_utc(split))
    store = _raw_store(spark, store_path, raw.where(F.col("received_at") < cut))
    store.upsert(raw.where(F.col("received_at") >= cut), stage_input=False)
    return store.read()


def convert_legacy_samples(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Turn five-minute readings into minute samples, in a raw store or in a new one with all samples."""
    store = _raw_store(spark, store_path, None if store_path else _tables(spark, tables_dir).raw())
    tasks.convert_legacy_samples(store)
    return store.read()


def expire_stored_rollups(
    spark: SparkSession, tables_dir: str, as_of: str = ARCHIVE_AS_OF, keep_1h: int = KEEP_HOURLY, keep_1d: int = KEEP_DAILY,
    store_path: str | None = None,
) -> DataFrame:
    """Retention run: remove hourly and daily rollups that coarser ones hold; returns the store after it."""
    store = _loaded_store(spark, _tables(spark, tables_dir), store_path)
    store.remove(tasks.expired_rollups(store.read(), as_of, keep_1h, keep_1d))
    return store.read()


def upsert_aggregates(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert a fresh hourly rollup into a store loaded from the stored rollups."""
    t = _tables(spark, tables_dir)
    store = _loaded_store(spark, t, store_path)
    store.upsert(rollup.tier_from_raw(t.raw(), t.projects(), "1h", "drop"))
    return store.read()


def validate_and_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every delivered row; accepted rows go to a raw store, the rest to quarantine.

    Also writes the number of rows per reason beside the quarantine table. Returns both tables
    read back, each row with its reason, so nothing delivered is lost.
    """
    t = _tables(spark, tables_dir)
    classified_rows = checks.classify_samples(t.raw(), t.projects(), t.instances(), t.parameters())
    store = RawStore(spark, new_work_dir(spark, "raw"))
    quarantine_dir = new_work_dir(spark, "quarantine")
    with staged(classified_rows, "classified") as classified:
        store.create(classified.where(F.col("reason") == "accepted").drop("reason"))
        quarantined_rows = classified.where(F.col("reason") != "accepted").hint("rebalance", "reason")
        quarantined_rows.write.partitionBy("reason").mode("errorifexists").parquet(quarantine_dir)
        checks.reason_counts(classified).write.mode("errorifexists").parquet(f"{quarantine_dir}-counts")
    q_schema = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField("reason", T.StringType())])
    quarantined = spark.read.schema(q_schema).parquet(quarantine_dir)
    return store.read().withColumn("reason", F.lit("accepted")).unionByName(quarantined)


# -- checks and reports ------------------------------------------------------------------------


def set_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.set_membership(t.raw(), t.instances())


def orphan_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.orphan_instances(t.raw(), t.projects(), t.instances())


def undeclared_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.undeclared_series(t.raw(), t.instances(), t.parameters())


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.range_violations(t.raw(), t.parameters())


def project_incidents(spark: SparkSession, tables_dir: str, hold_minutes: float = ALARM_MINUTES) -> DataFrame:
    """Readings out of range, gathered into one incident per project and unbroken period."""
    t = _tables(spark, tables_dir)
    return incidents.project_incidents(t.raw(), t.projects(), t.parameters(), timedelta(minutes=hold_minutes))


def sample_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.sample_corrections(_tables(spark, tables_dir).raw())


def late_arrivals(spark: SparkSession, tables_dir: str, grace_hours: float = 1.0) -> DataFrame:
    return checks.late_arrivals(_tables(spark, tables_dir).raw(), timedelta(hours=grace_hours))


def catalog_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.catalog_integrity_report(t.projects(), t.instances(), t.parameters())


def instance_project_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.instance_project_history(_tables(spark, tables_dir).aggregates())


def tier_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.tier_consistency_check(_tables(spark, tables_dir).aggregates())


def refresh_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.refresh_diff(t.raw(), t.projects(), t.aggregates())


def late_data_restatement(spark: SparkSession, tables_dir: str, as_of: str = RESTATE_AS_OF, lookback: int = RESTATE_LOOKBACK, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return checks.late_data_restatement(t.raw(), t.projects(), t.aggregates(), as_of, lookback, on_orphan)


def series_health_daily(spark: SparkSession, tables_dir: str, grace_hours: float = 1.0) -> DataFrame:
    """Daily quality scorecard per series: coverage, NaN, out-of-range and late samples."""
    t = _tables(spark, tables_dir)
    return checks.series_health_daily(t.raw(), t.parameters(), timedelta(hours=grace_hours))


# -- series views ------------------------------------------------------------------------------


def series_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_first_last_seen(_tables(spark, tables_dir).raw())


def latest_value_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.latest_value_per_series(_tables(spark, tables_dir).raw())


def series_gaps(spark: SparkSession, tables_dir: str, min_gap: int = 1) -> DataFrame:
    return series.series_gaps(_tables(spark, tables_dir).raw(), min_gap)


def hourly_slot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hourly_slot_coverage(_tables(spark, tables_dir).raw())


def hourly_sample_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hourly_sample_mean(_tables(spark, tables_dir).raw())


def stale_series(spark: SparkSession, tables_dir: str, as_of: str = STALE_AS_OF, threshold_minutes: int = STALE_MINUTES) -> DataFrame:
    t = _tables(spark, tables_dir)
    return series.stale_series(t.raw(), t.projects(), t.instances(), t.parameters(), as_of, threshold_minutes)


def bucket_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.bucket_starts(_tables(spark, tables_dir).raw())


def calendar_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.calendar_field_table(_tables(spark, tables_dir).raw())


def week_of_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.week_of_month_table(_tables(spark, tables_dir).raw())


def days_in_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.days_in_month_table(_tables(spark, tables_dir).raw())


def epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.epoch_millis_table(_tables(spark, tables_dir).raw())


# -- fleet views and models --------------------------------------------------------------------


def metric_cube(spark: SparkSession, tables_dir: str, on_orphan: str = "fail") -> DataFrame:
    t = _tables(spark, tables_dir)
    return cube.metric_cube(t.raw(), t.projects(), on_orphan)


def project_hourly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return fleet.project_hourly_totals(t.raw(), t.projects())


def parameter_fleet_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.parameter_fleet_daily(_tables(spark, tables_dir).raw())


def top_series_daily_max(spark: SparkSession, tables_dir: str, k: int = TOP_K) -> DataFrame:
    return fleet.top_series_daily_max(_tables(spark, tables_dir).raw(), k)


def approx_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.approx_daily_quantiles(_tables(spark, tables_dir).raw())


def approx_fleet_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.approx_fleet_daily_quantiles(_tables(spark, tables_dir).raw())


def approx_series_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return fleet.approx_series_per_project(t.raw(), t.projects())


def capacity_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.capacity_trend_forecast(t.raw(), t.parameters())


def hourly_baseline_anomalies(spark: SparkSession, tables_dir: str, train_end: str = TRAIN_END) -> DataFrame:
    return models.hourly_baseline_anomalies(_tables(spark, tables_dir).raw(), train_end)


def level_shifts(spark: SparkSession, tables_dir: str, min_days: int = 7) -> DataFrame:
    return levels.level_shifts(_tables(spark, tables_dir).raw(), min_days)


def daily_profile_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return models.daily_profile_clusters(_tables(spark, tables_dir).raw(), k)


