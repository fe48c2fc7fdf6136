"""Catalog snapshot, daily value summaries, aligned readings, incidents, level shifts, up-times and existing raw stores."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from metric_rollup.operators.catalog import catalog_snapshot, owner_changes
from metric_rollup.operators.incidents import project_incidents
from metric_rollup.operators.levels import best_cuts, level_shifts
from metric_rollup.operators.quantiles import quantiles_over_range, store_day_sketches
from metric_rollup.operators.series import aligned_readings, chart_points
from metric_rollup.plans import jobs
from metric_rollup.plans.tasks import convert_legacy_samples
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import RawStore, SketchStore, UptimeStore
from metric_rollup.streaming.uptime import sample_spans
from tests import rows as R


def test_catalog_snapshot_tells_known_parameters(spark):
    projects = R.projects(spark, [(2, "b", [10, 10, 30]), (1, "a", [10]), (3, None, None)])
    instances = R.instances(spark, [(10, "x", [7, 5, 7, 99]), (20, None, None), (40, "y", [99])])
    parameters = R.parameters(spark, [(5, "cpu", "%", 0.0, None), (7, "mem", None, 0.0, 1.0), (8, "io", None, 0.0, None)])
    got = {tuple(r) for r in catalog_snapshot(projects, instances, parameters).select(
        "instance_id", "name", F.to_json("project_ids"), "owner_project_id", F.to_json("parameter_ids"), F.to_json("known_parameter_ids")).collect()}
    assert got == {
        (10, "x", "[1,2]", 1, "[5,7,99]", "[5,7]"), (20, None, "[]", None, "[]", "[]"),
        (30, None, "[2]", 2, "[]", "[]"), (40, "y", "[]", None, "[99]", "[]"),
    }


def test_quantiles_from_daily_summaries(spark):
    pick = random.Random(2)
    readings = {s: [pick.lognormvariate(3, 1) if s == 1 else pick.choice([1.0, 2.0, 50.0]) for _ in range(9000)] for s in (1, 2)}
    start = R.ts("2024-01-01")
    rows = [(10, s, start + timedelta(minutes=i), v) for s, found in readings.items() for i, v in enumerate(found)]
    rows += [(11, 1, "2024-01-02 00:00", 5), (11, 1, "2024-01-02 00:01", float("nan")), (11, 1, "2024-01-03 00:00", None)]
    raw = R.raw(spark, rows)
    store = SketchStore(spark, new_work_dir(spark, "test-sketches")).create()
    store_day_sketches(raw, store)
    store_day_sketches(raw.where("time < '2024-01-03'"), store)  # the same days again
    got = R.by_key(quantiles_over_range(store.read(), "2024-01-02", "2024-01-05"), "instance_id", "parameter_id")
    for s, found in readings.items():
        values, row = sorted(found[1440:4 * 1440]), got[10, s]
        n = len(values)
        assert row["samples"] == n and row["p50"] <= row["p95"] <= row["p99"]
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            first, last = values.index(row[name]) + 1, n - values[::-1].index(row[name])
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1
    assert got[11, 1] == {"instance_id": 11, "parameter_id": 1, "samples": 1, "p50": 5.0, "p95": 5.0, "p99": 5.0}
    # A correction leaves a day without values.
    store_day_sketches(R.raw(spark, [(11, 1, "2024-01-02 00:00", None)]), store)
    assert store.read().where("instance_id = 11").count() == 0
    with pytest.raises(ValueError):
        quantiles_over_range(store.read(), "2024-01-02 01:00:00", "2024-01-05")


def test_aligned_readings(spark):
    raw = R.raw(spark, [
        (1, 5, "2024-01-01 00:00", 1), (1, 5, "2024-01-01 00:02", 2), (1, 5, "2024-01-03 00:00", 3), (2, 5, "2024-01-01 00:00", 4),
        (1, 6, "2024-01-01 00:01:30", 10), (1, 6, "2024-01-01 00:02", float("nan")), (1, 6, "2024-01-02 00:00", None), (1, 7, "2024-01-02 00:00", 9),
    ])
    got = sorted((r.instance_id, r.value, r.other_time and r.other_time.strftime("%d %H:%M:%S"), r.other_value) for r in aligned_readings(raw, 5, 6).collect())
    assert [g[:3] for g in got] == [(1, 1.0, None), (1, 2.0, "01 00:02:00"), (1, 3.0, "01 00:02:00"), (2, 4.0, None)]
    assert got[0][3] is None and math.isnan(got[1][3]) and math.isnan(got[2][3])
    assert aligned_readings(raw, 5, 5).where("time = other_time and value = other_value").count() == 4


def test_incidents(spark):
    projects = R.projects(spark, [(1, "a", [10, 11, 12]), (2, "b", [20])])
    parameters = R.parameters(spark, [(5, "cpu", "%", 0.0, 100.0), (6, "mem", "%", 0.0, 100.0)])
    bad = [
        (10, 5, "2024-01-01 23:58", 101), (10, 6, "2024-01-01 23:59", -1), (11, 5, "2024-01-02 00:01", 200), (12, 5, "2024-01-02 00:06", 200),
        (10, 5, "2024-01-02 00:12", 101), (20, 5, "2024-01-02 00:00", 101), (99, 5, "2024-01-02 00:00", 101),
    ]
    raw = R.raw(spark, [*bad, (10, 5, "2024-01-01 12:00", 50)])
    got = sorted(
        (r.project_id, r.started_at.strftime("%d %H:%M"), r.ended_at.strftime("%d %H:%M"), r.violations, r.instances, r.parameters, r.peak_instances)
        for r in project_incidents(raw, projects, parameters).collect()
    )
    # The alarm of 12 begins when that of 11 ends: one incident, but never both at once.
    assert got == [(1, "01 23:58", "02 00:11", 4, 3, 2, 2), (1, "02 00:12", "02 00:17", 1, 1, 1, 1), (2, "02 00:00", "02 00:05", 1, 1, 1, 1)]
    assert project_incidents(raw.limit(0), projects, parameters).count() == 0


def test_ingest_into_an_existing_store(spark, sf001):
    path = new_work_dir(spark, "test-raw")
    own = R.raw(spark, [(-1, 1, "2020-01-01 00:00", 7)])
    RawStore(spark, path, buckets=3).create(own)
    whole = jobs.ingest_raw_samples(spark, sf001, store_path=path)
    assert whole.where("instance_id = -1").count() == 1
    n = whole.count()
    assert jobs.upsert_raw(spark, sf001, store_path=path).count() == n == 1 + jobs.ingest_raw_samples(spark, sf001).count()


def test_chart_points_keep_the_shape(spark):
    pick = random.Random(6)
    start = R.ts("2024-01-01")
    rows = [(1, 1, start + timedelta(minutes=i), pick.choice([1, 2, 3, 4, 5])) for i in range(600)] + [(1, 1, "2024-01-01 10:00:01", float("nan"))]
    bounds = "2024-01-01", "2024-01-01 11:00", 7
    got = chart_points(R.raw(spark, rows), *bounds).collect()
    columns: dict[int, list] = {}
    for _, _, time, value in rows[:-1]:
        columns.setdefault(int((time - start) * 7 / timedelta(hours=11)), []).append((time, float(value)))
    want = set()
    for n, points in columns.items():
        want |= {(n, *p) for p in (points[0], points[-1], min(points, key=lambda p: p[1]), max(points, key=lambda p: p[1]))}
    assert sorted((r.chart_column, r.time.astimezone(start.tzinfo), r.value) for r in got) == sorted(want)
    again = chart_points(R.raw(spark, [(1, 1, r.time.astimezone(start.tzinfo), r.value) for r in got]), *bounds)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


def test_legacy_readings_become_minutes_once(spark):
    store = RawStore(spark, new_work_dir(spark, "test-raw"), buckets=2).create(R.raw(spark, [
        (1, 1, "2024-01-01 23:58", 5, "5m"), (1, 1, "2024-01-01 23:59", 9, "1m", "2024-01-03"), (1, 1, "2024-01-01 23:58", 1, "1m "),
    ]))

    def stored():
        return sorted((r.time_period, r.time.strftime("%d %H:%M"), r.value) for r in store.read().collect())

    want = [("1m", "01 23:58", 5.0), ("1m", "01 23:59", 9.0), ("1m", "02 00:00", 5.0), ("1m", "02 00:01", 5.0), ("1m", "02 00:02", 5.0), ("1m ", "01 23:58", 1.0)]
    for _ in range(2):
        convert_legacy_samples(store)
        assert stored() == want
    store.upsert(R.raw(spark, [(1, 1, "2024-01-01 23:58", 6, "5m", "2024-01-02 12:00")]))
    convert_legacy_samples(store)
    assert stored() == [(tag, at, 6.0 if value == 5 else value) for tag, at, value in want]


def test_a_machine_listed_again_keeps_its_owner_history(spark):
    projects = R.projects(spark, [(1, "a", [10]), (2, "b", [10, 20])])
    feed = R.updates(spark, [(n, 1, "a", [10], R.ts("2024-01-01") + timedelta(minutes=n)) for n in range(3000)] + [(9000, 1, "a", [], "2024-02-01")])
    got = [(r.instance_id, r.changed_at.strftime("%m-%d"), r.from_project_id, r.to_project_id) for r in owner_changes(projects, feed).collect()]
    assert got == [(10, "02-01", 1, 2)]


def test_level_cuts_cost_least():
    pick = random.Random(4)
    for turn in range(60):
        n, least = pick.randint(2, 11), pick.randint(1, 3)
        levels = np.array([pick.choice([0, 1, 2]) + (20 if turn % 3 and i > n // 2 else 0) for i in range(n)], dtype=float)
        weight = 3 * np.log(n) * np.mean(np.diff(levels) ** 2) / 2
        ways = []
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                parts = np.split(levels, cuts)
                if min(map(len, parts)) >= least:
                    ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + weight * k, 9), k, list(cuts)))
        want = min(ways)[2] if ways else []
        assert best_cuts(levels, least) == want == best_cuts(levels + 1000, least), (levels, least)
    assert best_cuts(np.full(50, 0.1), 7) == [] == best_cuts(np.array([1.0, np.inf] * 10), 2)


def test_level_shifts(spark):
    start = R.ts("2024-01-01")
    rows = [
        (1, 5, start + timedelta(days=d, hours=h), value)
        for d in range(30) for h, value in enumerate((0, 10 + d % 2, 500) if d < 18 else (30, 40 + d % 2, 41 + d % 2))
    ]
    rows += [(1, 6, start + timedelta(days=d), 7) for d in range(30)] + [(1, 5, start + timedelta(hours=9), float("nan")), (2, 5, start, 1)]
    got = level_shifts(R.raw(spark, rows)).collect()
    assert [(r.instance_id, r.parameter_id, r.shifted_at.strftime("%m-%d %H"), r.level_before, r.level_after, r.days_before, r.days_after) for r in got] == [
        (1, 5, "01-19 00", 10.5, 40.5, 18, 12)
    ]
    assert level_shifts(R.raw(spark, rows).limit(0)).collect() == []


def test_uptimes_grow_and_join(spark):
    store = UptimeStore(spark, new_work_dir(spark, "test-uptimes"), timedelta(minutes=15)).create()

    def after(*times):
        rows = R.raw(spark, [(machine, 1, f"2024-01-01 {at}", None) for machine, at in times])
        store.upsert(sample_spans(rows, store.max_pause))
        return sorted((r.instance_id, r.started_at.strftime("%H:%M"), r.last_seen_at.strftime("%H:%M")) for r in store.read().collect())

    first = after((1, "10:00"), (1, "10:15"), (1, "10:45"), (1, "10:45"), (2, "10:20"))
    assert first == [(1, "10:00", "10:15"), (1, "10:45", "10:45"), (2, "10:20", "10:20")]
    assert after((1, "10:00"), (1, "10:15"), (1, "10:45")) == first
    assert after((1, "10:30"), (2, "09:00")) == [(1, "10:00", "10:45"), (2, "09:00", "09:00"), (2, "10:20", "10:20")]
