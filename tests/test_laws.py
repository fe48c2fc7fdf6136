"""Laws the jobs promise, checked on the real tables and on generated ones.

Refresh and upserts are idempotent; a refresh whose cutoffs precede every sample equals a full
build; ingesting in any split equals one ingest; sums and extremes are conserved across tiers;
approximate answers stay within their stated error of the exact ones.
"""

from __future__ import annotations

import math
import re

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metric_rollup.functions.time import as_utc
from metric_rollup.operators import fleet, series
from metric_rollup.operators.catalog import owners
from metric_rollup.operators.rollup import rollup_cascade
from metric_rollup.operators.samples import clean_samples
from metric_rollup.plans import jobs, tasks
from metric_rollup.schema import AGG_COLUMNS, MEASURES, RAW_COLUMNS
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import RawStore, RollupStore
from metric_rollup.sources.tables import Tables
from tests import rows as R


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def small(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_refresh_twice_changes_nothing(spark, small):
    store = RollupStore(spark, new_work_dir(spark, "law")).create(small.aggregates())
    tasks.incremental_refresh(small.raw(), small.projects(), store, "2023-11-28T00:00:00Z", on_orphan="drop")
    first = _rows(store.read(), AGG_COLUMNS)
    tasks.incremental_refresh(small.raw(), small.projects(), store, "2023-11-28T00:00:00Z", on_orphan="drop")
    assert _rows(store.read(), AGG_COLUMNS) == first


def test_refresh_from_before_the_data_equals_the_cascade(spark, small):
    store = RollupStore(spark, new_work_dir(spark, "law")).create()
    lookbacks = {"1h": 24 * 200, "1d": 200, "1w": 30, "1M": 8, "1Y": 1}
    tasks.incremental_refresh(small.raw(), small.projects(), store, "2024-04-08T00:00:00Z", lookbacks, on_orphan="drop")
    built = rollup_cascade(small.raw(), small.projects(), "drop")
    got, want = store.read().toPandas(), built.toPandas()
    key = ["project_id", "instance_id", "parameter_id", "time_period", "time"]
    merged = got.merge(want, on=key, suffixes=("_got", "_want"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    for m in ("max_value", "min_value", "avg_value", "sum_value"):
        a, b = merged[f"{m}_got"], merged[f"{m}_want"]
        same = (a.isna() & b.isna()) | ((a - b).abs() <= 1e-9 * pd.concat([a.abs(), b.abs()], axis=1).max(axis=1))
        assert same.all(), m


def test_full_rebuild_replaces_the_store(spark, small):
    store = RollupStore(spark, new_work_dir(spark, "law")).create(small.aggregates())
    tasks.full_rebuild(small.raw(), small.projects(), store, on_orphan="drop")
    assert _rows(store.read(), AGG_COLUMNS) == _rows(rollup_cascade(small.raw(), small.projects(), "drop"), AGG_COLUMNS)


def test_upserting_twice_gives_the_same_store(spark, small):
    store = RollupStore(spark, new_work_dir(spark, "law")).create(small.aggregates())
    hourly = tasks.hour_rows(small.raw(), small.projects(), R.ts("2023-11-27"), on_orphan="drop")
    store.upsert(hourly)
    once = _rows(store.read(), AGG_COLUMNS)
    store.upsert(hourly)
    assert _rows(store.read(), AGG_COLUMNS) == once


@pytest.mark.parametrize("split", ["2023-12-15T00:00:00Z", "2024-03-01T00:00:00Z"])
def test_ingest_in_two_batches_equals_one(spark, small, split):
    raw = small.raw()
    one = RawStore(spark, new_work_dir(spark, "law")).create()
    one.upsert(raw, stage_input=False)
    two = RawStore(spark, new_work_dir(spark, "law")).create(raw.where(F.col("received_at") < as_utc(split)))
    two.upsert(raw.where(F.col("received_at") >= as_utc(split)), stage_input=False)
    assert _rows(one.read(), RAW_COLUMNS) == _rows(two.read(), RAW_COLUMNS)
    assert one.read().count() == raw.select("instance_id", "parameter_id", "time_period", "time").distinct().count()


def test_sums_and_extremes_are_conserved_across_tiers(spark, small):
    out = rollup_cascade(small.raw(), small.projects(), "drop")
    nan_series = out.where(F.isnan("sum_value")).select("project_id", "instance_id", "parameter_id").distinct()
    out = out.join(nan_series, ["project_id", "instance_id", "parameter_id"], "left_anti")
    per = out.groupBy("project_id", "instance_id", "parameter_id", "time_period").agg(
        F.sum("sum_value").alias("s"), F.max("max_value").alias("mx"), F.min("min_value").alias("mn")
    )
    table = {}
    for r in per.collect():
        table.setdefault((r[0], r[1], r[2]), {})[r[3]] = (r["s"], r["mx"], r["mn"])
    for tiers in table.values():
        s, mx, mn = tiers["1h"]
        for tag in ("1d", "1w", "1M", "1Y"):
            assert tiers[tag][0] == pytest.approx(s, rel=1e-9)
            assert tiers[tag][1:] == (mx, mn)


def _rank_ok(values, q, got, slack):
    ordered = sorted(values)
    n = len(ordered)
    positions = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - q * n) <= slack * n + 1 for r in positions)


def test_daily_quantiles_within_rank_error(spark, small):
    clean = clean_samples(small.raw()).where(~F.isnan("value")).withColumn("day", F.date_trunc("day", "time"))
    exact = {}
    for r in clean.select("instance_id", "parameter_id", "day", "value").collect():
        exact.setdefault((r[0], r[1], r[2]), []).append(r[3])
    got = fleet.approx_daily_quantiles(small.raw()).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r["instance_id"], r["parameter_id"], r["day_start"])]
        assert r["samples"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col], 0.01), (r, col)


def test_fleet_quantiles_within_rank_error(spark, small):
    clean = clean_samples(small.raw()).where(~F.isnan("value")).withColumn("day", F.date_trunc("day", "time"))
    exact = {}
    for r in clean.select("parameter_id", "day", "value").collect():
        exact.setdefault((r[0], r[1]), []).append(r[2])
    for r in fleet.approx_fleet_daily_quantiles(small.raw()).collect():
        values = exact[(r["parameter_id"], r["day_start"])]
        assert r["samples"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col], 0.005), (r, col)


def test_series_estimate_within_five_percent(spark, small):
    clean = clean_samples(small.raw()).join(owners(small.projects()).select("instance_id", "project_id"), "instance_id")
    exact = {
        (r[0], r[1]): r[2]
        for r in clean.groupBy("project_id", F.date_trunc("day", "time"))
        .agg(F.count_distinct("instance_id", "parameter_id"))
        .collect()
    }
    got = fleet.approx_series_per_project(small.raw(), small.projects()).collect()
    assert len(got) == len(exact)
    for r in got:
        truth = exact[(r["project_id"], r["day_start"])]
        assert abs(r["series_estimate"] - truth) <= max(0.05 * truth, 1)


def test_top_k_matches_brute_force(spark, small):
    clean = clean_samples(small.raw()).where(~F.isnan("value"))
    daily = clean.groupBy("instance_id", "parameter_id", F.date_trunc("day", "time").alias("d")).agg(F.max("value").alias("m"))
    groups = {}
    for r in daily.collect():
        groups.setdefault((r["parameter_id"], r["d"]), []).append((-r["m"], r["instance_id"]))
    want = set()
    for (p, d), items in groups.items():
        for rank, (neg, inst) in enumerate(sorted(items)[:3], start=1):
            want.add((p, d, rank, inst, -neg))
    got = {tuple(r) for r in fleet.top_series_daily_max(small.raw(), k=3).collect()}
    assert got == want


values = st.one_of(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.just(float("nan")), st.none())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 179), values, st.integers(0, 2)), min_size=1, max_size=40))
def test_hourly_rollup_matches_a_brute_force_model(spark, samples):
    # Generated rows: instance 1, parameter 1, minute offset within three hours, value, version.
    rows = []
    for inst, minute, value, version in samples:
        t = R.ts("2024-01-01 00:00") + pd.Timedelta(minutes=minute).to_pytimedelta()
        rows.append((inst, 1, t, value, "1m", t + pd.Timedelta(seconds=version).to_pytimedelta()))
    df = R.raw(spark, rows)
    projects = R.projects(spark, [(10, "p", [0, 1, 2, 3])])
    got = {
        (r["instance_id"], r["time"]): r
        for r in rollup_cascade(df, projects).where("time_period = '1h'").collect()
    }
    winners = {}
    for inst, _, t, value, _, received in rows:
        key = (inst, t)
        rank = (received, float("inf") if value is not None and math.isnan(value) else (-float("inf") if value is None else value))
        if key not in winners or rank > winners[key][0]:
            winners[key] = (rank, value)
    hours = {}
    for (inst, t), (_, value) in winners.items():
        if value is None:
            continue
        hours.setdefault((inst, t.replace(minute=0, tzinfo=None)), []).append(value)
    assert set(got) == set(hours)
    for key, vals in hours.items():
        r = got[key]
        if any(math.isnan(v) for v in vals):
            assert all(math.isnan(r[m]) for m in ("max_value", "min_value", "avg_value", "sum_value"))
        else:
            assert r["max_value"] == max(vals) and r["min_value"] == min(vals)
            assert r["sum_value"] == pytest.approx(sum(vals), rel=1e-9, abs=1e-9)
            assert r["avg_value"] == pytest.approx(sum(vals) / 60, rel=1e-9, abs=1e-9)


def test_bucketed_raw_store_merges_like_an_unbucketed_one(spark, small):
    raw = small.raw()
    split = as_utc("2024-01-10T00:00:00Z")
    plain = RawStore(spark, new_work_dir(spark, "law")).create(raw.where(F.col("received_at") < split))
    plain.upsert(raw.where(F.col("received_at") >= split), stage_input=False)
    bucketed = RawStore(spark, new_work_dir(spark, "law"), buckets=4).create(raw.where(F.col("received_at") < split))
    bucketed.upsert(raw.where(F.col("received_at") >= split), stage_input=False)
    assert _rows(bucketed.read(), RAW_COLUMNS) == _rows(plain.read(), RAW_COLUMNS)
    assert bucketed.read_partitioned().select("bucket").distinct().count() == 4


def test_refresh_plan_predicts_what_the_refresh_writes(spark, small):
    as_of = "2023-11-28T00:00:00Z"
    plan = {r["time_period"]: (r["rows"], r["new_rows"]) for r in tasks.refresh_plan(
        small.raw(), small.projects(), small.aggregates(), as_of, on_orphan="drop").collect()}
    before = {r[0]: r[1] for r in small.aggregates().groupBy("time_period").count().collect()}
    store = RollupStore(spark, new_work_dir(spark, "law")).create(small.aggregates())
    tasks.incremental_refresh(small.raw(), small.projects(), store, as_of, on_orphan="drop")
    after = {r[0]: r[1] for r in store.read().groupBy("time_period").count().collect()}
    for tag, (_, new_rows) in plan.items():
        assert after.get(tag, 0) == before.get(tag, 0) + new_rows, tag


def test_archive_moves_rolled_up_samples_and_takes_late_ones(spark):
    projects = R.projects(spark, [(1, "p", [10])])
    store = RawStore(spark, new_work_dir(spark, "test-raw"), buckets=2).create(R.raw(spark, [
        (10, 1, "2024-01-01 00:00", 1), (10, 1, "2024-01-01 00:01", None), (10, 1, "2024-01-01 05:00", None),
        (10, 1, "2024-01-02 00:00", 4), (99, 1, "2024-01-02 00:00", 5), (10, 1, "2024-01-03 00:00", 6),
        (10, 1, "2024-01-02 00:05", 7, "5m"), (10, 1, "2023-12-31 00:00", 8),
    ]))
    archive = RawStore(spark, new_work_dir(spark, "test-archive")).create()
    rollups = RollupStore(spark, new_work_dir(spark, "test-rollups")).create()

    def run():
        tasks.archive_samples(store, archive, rollups, projects, "2024-01-04T10:00:00Z", keep_days=1)
        return [sorted((r.instance_id, r.time.strftime("%d %H:%M"), r.value) for r in s.read().collect()) for s in (store, archive)]

    stays = [(10, "01 05:00", None), (10, "02 00:05", 7.0), (10, "03 00:00", 6.0), (99, "02 00:00", 5.0)]
    moved = [(10, "01 00:00", 1.0), (10, "01 00:01", None), (10, "02 00:00", 4.0), (10, "31 00:00", 8.0)]
    assert run() == [stays, moved]
    assert run() == [stays, moved]
    # A sample that comes late for an archived hour.
    store.upsert(R.raw(spark, [(10, 1, "2024-01-01 00:02", 2)]))
    assert run() == [stays, sorted([*moved, (10, "01 00:02", 2.0)])]
    sums = {r.time.strftime("%d %H"): r.sum_value for r in rollups.read().collect()}
    assert sums == {"31 00": 8.0, "01 00": 3.0, "02 00": 4.0}


def test_range_summary_counts_each_moment_once(spark):
    stored = R.aggregates(spark, [
        (1, 10, 1, "2023-01-01", "1Y", 9, 1, 1, 100), (1, 10, 1, "2023-05-01", "1M", 99, 0, 1, 1000),
        (1, 10, 1, "2023-05-02", "1d", 99, 0, 1, 1000), (1, 10, 1, "2024-01-01", "1d", 5, 2, 1, 10),
        (1, 10, 1, "2024-01-01 03:00", "1h", 99, 0, 1, 1000), (1, 10, 1, "2024-01-02 03:00", "1h", 4, None, 1, 1),
        (1, 10, 1, "2024-01-02", "1d", 99, 0, 1, 1000), (1, 10, 1, "2023-12-25", "1w", 99, 0, 1, 1000),
        (1, 11, 1, "2024-01-01", "1d", 5, 2, float("nan"), 10),
    ])
    summary = R.by_key(series.range_summary(stored, "2023-01-01T00:00:00Z", "2024-01-02T10:00:00Z"), "instance_id")
    minutes = (366 * 24 + 10) * 60
    assert [summary[10,][m] for m in MEASURES] == [9.0, 1.0, 111 / minutes, 111.0]
    assert all(math.isnan(summary[11,][m]) for m in MEASURES)


def test_task_on_an_existing_store_updates_it(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    path = new_work_dir(spark, "test-rollups")
    RollupStore(spark, path).create()
    first = jobs.hour_task(spark, tables_dir, on_orphan="drop", store_path=path).count()
    assert first > 0 and jobs.hour_task(spark, tables_dir, on_orphan="drop", store_path=path).count() == first
    assert RollupStore(spark, path).read().count() == first


def test_rebuild_with_owner_history_splits_a_day_at_a_move(spark):
    projects = R.projects(spark, [(1, "a", [10]), (2, "b", [])])
    # At 02:00 sharp the machine moves, so the hour that ends then is the new owner's.
    updates = R.updates(spark, [(1, 1, "a", [], "2024-01-01 02:00"), (2, 2, "b", [10], "2024-01-01 02:00")])
    samples = R.raw(spark, [(10, 1, f"2024-01-01 0{h}:30", h + 1) for h in range(4)])
    store = RollupStore(spark, new_work_dir(spark, "test-rollups")).create()
    tasks.rebuild_with_owner_history(samples, projects, updates, store)
    sums = R.by_key(store.read().where("time_period = '1d'"), "project_id")
    assert {p: r["sum_value"] for p, r in sums.items()} == {(1,): 1.0, (2,): 9.0}


@pytest.fixture
def exchanges(monkeypatch):
    """For each write of samples to a raw store, how often its rows are exchanged."""
    counts, ordered = [], RawStore._sorted_for_write

    def counted(self, rows):
        out = ordered(self, rows)
        if isinstance(self, RawStore):
            plan = out._jdf.queryExecution().executedPlan().toString()
            counts.append(len(re.findall(r"Exchange hashpartitioning\([^)]*(?:day|time_period)#", plan)))
        return out

    monkeypatch.setattr(RawStore, "_sorted_for_write", counted)
    return counts


def test_converting_readings_exchanges_stored_samples_once(spark, exchanges):
    rows = R.raw(spark, [(1, 1, "2024-01-01 00:00", 1, "5m"), (1, 1, "2024-01-01 00:10", 2)])
    store = RawStore(spark, new_work_dir(spark, "test-raw")).create(rows)
    tasks.convert_legacy_samples(store)
    assert exchanges == [1, 1, 0]  # new store, minute samples merged, readings removed
    assert store.read().count() == 6


def test_archiving_exchanges_moved_samples_once(spark, exchanges):
    store = RawStore(spark, new_work_dir(spark, "test-raw")).create(R.raw(spark, [(10, 1, "2024-01-01 00:00", 1), (10, 1, "2024-01-03 00:00", 2)]))
    archive = RawStore(spark, new_work_dir(spark, "test-archive")).create()
    rollups = RollupStore(spark, new_work_dir(spark, "test-rollups")).create()
    exchanges.clear()
    tasks.archive_samples(store, archive, rollups, R.projects(spark, [(1, "p", [10])]), "2024-01-04", keep_days=1)
    assert exchanges == [1, 1]  # samples that move to the archive, samples that stay beside them
    assert (archive.read().count(), store.read().count()) == (1, 1)
