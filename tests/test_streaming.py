"""Streaming jobs over deliveries split into several files, stopped midway and restarted.

The sample table is cut, in file order, into four delivery files. Each stream first runs over
two of them (one file per micro-batch), stops, sees the other two arrive, and restarts from its
checkpoint. The final sink must equal the reference answer for the whole table.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import partial

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metric_rollup.operators.catalog import owners
from metric_rollup.plans import streams
from metric_rollup.plans.reference_sql import reference_sql
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import AlertStore, RawStore, RollupStore, UptimeStore
from metric_rollup.sources.tables import Tables
from metric_rollup.streaming.alerts import alert_stream
from metric_rollup.streaming.cascade import cascade_stream
from metric_rollup.streaming.hourly import hourly_stream
from metric_rollup.streaming.sources import run_to_end, sample_stream
from metric_rollup.streaming.uptime import uptime_stream
from tests.compare import assert_same_rows, duckdb_result, spark_result

PARTS = 4


@pytest.fixture(scope="module")
def source(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def deliveries(source):
    """The sample table in file order, as four Parquet parts with increasing file times."""
    table = pq.read_table(f"{source}/raw_data.parquet")
    n = table.num_rows
    cuts = [round(i * n / PARTS) for i in range(PARTS + 1)]
    staging = tempfile.mkdtemp(prefix="deliveries-")
    files = []
    for i in range(PARTS):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        files.append(path)
    return files


def _deliver(files, folder):
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        shutil.copy(f, target)
        st = os.stat(f)
        os.utime(target, (st.st_atime, st.st_mtime))


def _run_in_two_halves(spark, deliveries, start_query):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    checkpoint = new_work_dir(spark, "test-stream")
    _deliver(deliveries[:2], inbox)
    run_to_end(start_query(sample_stream(spark, inbox, max_files_per_trigger=1), checkpoint))
    _deliver(deliveries[2:], inbox)
    run_to_end(start_query(sample_stream(spark, inbox, max_files_per_trigger=1), checkpoint))


def _max_lateness_seconds(source) -> int:
    times = pd.to_datetime(pq.read_table(f"{source}/raw_data.parquet", columns=["time"]).to_pandas()["time"])
    running = times.cummax().shift(1)
    late = (running - times).dt.total_seconds().fillna(0)
    return int(max(late.max(), 0))


def test_hourly_stream_equals_first_received_rollup(spark, source, deliveries):
    t = Tables(spark, source)
    store = RollupStore(spark, new_work_dir(spark, "test-hourly")).create()
    delay = f"{_max_lateness_seconds(source) + 60} seconds"
    _run_in_two_halves(spark, deliveries, lambda s, c: hourly_stream(s, owners(t.projects()), store, c, delay, "drop"))
    assert_same_rows(spark_result(store.read()), duckdb_result(source, reference_sql("stream_hourly_rollup")))


def test_cascade_stream_equals_touched_bucket_refresh(spark, source, deliveries):
    t = Tables(spark, source)
    raw_store = RawStore(spark, new_work_dir(spark, "test-raw")).create()
    rollups = RollupStore(spark, new_work_dir(spark, "test-rollups")).create(t.aggregates())
    _run_in_two_halves(spark, deliveries, lambda s, c: cascade_stream(s, t.projects(), raw_store, rollups, c))
    assert_same_rows(spark_result(rollups.read()), duckdb_result(source, reference_sql("stream_cascade_refresh")))


def test_alert_stream_alerts_once(spark, source, deliveries):
    t = Tables(spark, source)
    store = AlertStore(spark, new_work_dir(spark, "test-alerts")).create()
    _run_in_two_halves(spark, deliveries, lambda s, c: alert_stream(s, t.parameters(), store, c))
    assert_same_rows(spark_result(store.read()), duckdb_result(source, reference_sql("stream_range_alerts")))


def test_uptime_stream_equals_batch(spark, source, deliveries):
    store = UptimeStore(spark, new_work_dir(spark, "test-uptimes")).create()
    _run_in_two_halves(spark, deliveries, lambda s, c: uptime_stream(s, store, c))
    assert_same_rows(spark_result(store.read()), duckdb_result(source, reference_sql("stream_uptime_sessions")))


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_cascade_refresh,
        streams.stream_ingest_raw,
        partial(streams.stream_hourly_rollup, on_orphan="drop"),
        streams.stream_latest_value,
        streams.stream_uptime_sessions,
        streams.stream_range_alerts,
    ],
)
def test_waiting_files_are_one_micro_batch(spark, source, deliveries, monkeypatch, job):
    tables = tempfile.mkdtemp(prefix="tables-")
    os.mkdir(f"{tables}/raw_data.parquet")
    _deliver(deliveries, f"{tables}/raw_data.parquet")
    for name in ("projects", "parameters", "aggregated_data"):
        shutil.copy(f"{source}/{name}.parquet", tables)
    batches = []

    def run(query):
        run_to_end(query)
        batches.append(sum(p.numInputRows > 0 for p in query.recentProgress))

    monkeypatch.setattr(streams, "run_to_end", run)
    assert job(spark, tables).count() > 0
    assert batches == [1, 0]


def test_hourly_stream_drops_rows_past_the_allowance(spark):
    inbox = tempfile.mkdtemp(prefix="inbox-")
    for i, text in enumerate(("2015-06-12 13:00", "2015-04-12 13:00", "2015-06-12 14:00")):
        time = pd.Timestamp(text, tz="UTC")
        rows = pd.DataFrame({"instance_id": [1], "parameter_id": [1], "time": [time], "time_period": ["1m"], "value": [1.0], "received_at": [time]})
        path = os.path.join(inbox, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pandas(rows, preserve_index=False), path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    owner = spark.createDataFrame([(1, 1, 1, [1])], "instance_id long, project_id long, projects long, project_ids array<long>")
    store = RollupStore(spark, new_work_dir(spark, "test-hourly")).create()
    run_to_end(hourly_stream(sample_stream(spark, inbox, max_files_per_trigger=1), owner, store, new_work_dir(spark, "test-stream"), "1 day"))
    assert sorted(r.time.strftime("%m-%d %H") for r in store.read().collect()) == ["06-12 13", "06-12 14"]
