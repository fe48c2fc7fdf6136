"""Runnable streaming jobs over a folder of monitoring tables.

Each job streams the folder's sample deliveries (the raw table file and any later delivery
files beside it) with a checkpoint, drains what is there (`availableNow`), is started a
second time from the same checkpoint to show that a restart neither loses nor repeats work,
and returns the sink table read back. In production the same functions run with a
processing-time trigger instead. `buckets` parts each day of the raw store, so that a micro-batch
rewrites only those parts of a day that it has samples for.

What waits at the start is one micro-batch, however many files it has: each micro-batch rewrites the
days it has samples for, so the cost of one per file grows with the square of the deliveries. A job
that has to bound its micro-batches sets `max_files_per_trigger`.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from metric_rollup.operators.catalog import owners
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import AlertStore, LatestValueStore, RawStore, RollupStore, UptimeStore
from metric_rollup.sources.tables import Tables
from metric_rollup.streaming.alerts import alert_stream
from metric_rollup.streaming.cascade import cascade_stream
from metric_rollup.streaming.hourly import hourly_stream
from metric_rollup.streaming.ingest import ingest_stream
from metric_rollup.streaming.latest import latest_value_stream
from metric_rollup.streaming.sources import run_to_end, sample_stream, table_files
from metric_rollup.streaming.uptime import uptime_stream

# Lateness allowance of the hourly stream: deliveries trail by up to ten days, so this has room.
HOURLY_DELAY = "14 days"


def _run_twice(start_query) -> None:
    for _ in range(2):
        run_to_end(start_query())


def _samples(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return sample_stream(spark, table_files(tables_dir, "raw_data"), max_files_per_trigger)


def stream_ingest_raw(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, buckets: int = 1) -> DataFrame:
    store = RawStore(spark, new_work_dir(spark, "raw"), buckets).create()
    checkpoint = new_work_dir(spark, "stream-ingest")
    _run_twice(lambda: ingest_stream(_samples(spark, tables_dir, max_files_per_trigger), store, checkpoint))
    return store.read()


def stream_hourly_rollup(
    spark: SparkSession, tables_dir: str, delay: str = HOURLY_DELAY, on_orphan: str = "fail", max_files_per_trigger: int | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = RollupStore(spark, new_work_dir(spark, "hourly")).create()
    checkpoint = new_work_dir(spark, "stream-hourly")
    _run_twice(
        lambda: hourly_stream(
            _samples(spark, tables_dir, max_files_per_trigger), owners(t.projects()), store, checkpoint, delay, on_orphan
        )
    )
    return store.read()


def stream_cascade_refresh(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, buckets: int = 1) -> DataFrame:
    t = Tables(spark, tables_dir)
    raw_store = RawStore(spark, new_work_dir(spark, "raw"), buckets).create()
    rollups = RollupStore(spark, new_work_dir(spark, "rollups")).create(t.aggregates())
    checkpoint = new_work_dir(spark, "stream-cascade")
    _run_twice(
        lambda: cascade_stream(_samples(spark, tables_dir, max_files_per_trigger), t.projects(), raw_store, rollups, checkpoint)
    )
    return rollups.read()


def stream_latest_value(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, buckets: int = 1) -> DataFrame:
    raw_store = RawStore(spark, new_work_dir(spark, "raw"), buckets).create()
    latest = LatestValueStore(spark, new_work_dir(spark, "latest")).create()
    checkpoint = new_work_dir(spark, "stream-latest")
    _run_twice(lambda: latest_value_stream(_samples(spark, tables_dir, max_files_per_trigger), raw_store, latest, checkpoint))
    return latest.read()


def stream_range_alerts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    store = AlertStore(spark, new_work_dir(spark, "alerts")).create()
    checkpoint = new_work_dir(spark, "stream-alerts")
    _run_twice(lambda: alert_stream(_samples(spark, tables_dir, max_files_per_trigger), t.parameters(), store, checkpoint))
    return store.read()


def stream_uptime_sessions(
    spark: SparkSession, tables_dir: str, max_pause_minutes: int = 15, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = UptimeStore(spark, new_work_dir(spark, "uptimes"), timedelta(minutes=max_pause_minutes)).create()
    checkpoint = new_work_dir(spark, "stream-uptimes")
    _run_twice(lambda: uptime_stream(_samples(spark, tables_dir, max_files_per_trigger), store, checkpoint))
    return store.read()
