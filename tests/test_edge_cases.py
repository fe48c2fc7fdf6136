"""Rollup semantics on small hand-made tables: golden rows, each known quirk, and empty input."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from metric_rollup.operators import catalog, checks, rollup
from metric_rollup.operators.catalog import owners
from metric_rollup.operators.rollup import cascade, rollup_cascade, rollup_hour
from metric_rollup.operators.samples import clean_samples
from metric_rollup.plans import tasks
from metric_rollup.schema import AGG_COLUMNS, DAY, MONTH, RAW_SCHEMA, WEEK, YEAR
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import RawStore, RollupStore
from tests import rows as R


def naive(text: str):
    return R.ts(text).replace(tzinfo=None)


def seed_catalog(spark):
    projects = R.projects(spark, [(1, "diplom", [1, 2])])
    instances = R.instances(spark, [(1, "Acer 3830tg", [1, 2, 3]), (2, "Macbook Air", [1, 2])])
    parameters = R.parameters(
        spark,
        [(1, "Cpu utilization", "percent", 0.0, 100.0), (2, "Memory used", "Mb", 0.0, 65536.0), (3, "Temperature on CPU", "degrees", 0.0, 110.0)],
    )
    return projects, instances, parameters


SEED = {
    (1, 1): [40, 41, 42, 40],
    (1, 2): [400, 411, 429, 405],
    (2, 1): [65, 64, 69, 61],
    (2, 2): [1201, 1214, 1225, 1105],
}


def seed_raw(spark):
    out = []
    for (inst, param), values in SEED.items():
        for minute, v in zip((56, 57, 58, 59), values):
            out.append((inst, param, f"2015-04-12 13:{minute}", v))
    return R.raw(spark, out)


def test_seed_hourly_rows(spark):
    projects, _, _ = seed_catalog(spark)
    got = R.by_key(rollup_hour(clean_samples(seed_raw(spark)), owners(projects)), "instance_id", "parameter_id")
    assert len(got) == 4
    for (inst, param), values in SEED.items():
        row = got[(inst, param)]
        assert row["project_id"] == 1 and row["time_period"] == "1h"
        assert row["time"] == naive("2015-04-12 13:00")
        assert row["max_value"] == max(values) and row["min_value"] == min(values)
        assert row["sum_value"] == sum(values)
        assert row["avg_value"] == pytest.approx(sum(values) / 60, rel=1e-12)


def test_seed_cascade_has_twenty_rows_with_fixed_slot_averages(spark):
    projects, _, _ = seed_catalog(spark)
    out = rollup_cascade(seed_raw(spark), projects)
    got = R.by_key(out, "instance_id", "parameter_id", "time_period")
    assert out.count() == 20
    expected_time = {"1d": "2015-04-12", "1w": "2015-04-06", "1M": "2015-04-01", "1Y": "2015-01-01"}
    divisor = {"1d": 1440, "1w": 10080, "1M": 43200, "1Y": 518400}
    for (inst, param), values in SEED.items():
        for tag in ("1d", "1w", "1M", "1Y"):
            row = got[(inst, param, tag)]
            assert row["time"] == naive(expected_time[tag])
            assert row["sum_value"] == sum(values)
            assert row["avg_value"] == pytest.approx(sum(values) / divisor[tag], rel=1e-12)


def test_seed_series_catalog_includes_series_without_samples(spark):
    projects, instances, parameters = seed_catalog(spark)
    assert catalog.series_catalog(projects, instances, parameters).count() == 5


def test_logged_hour_to_day(spark):
    hours = R.aggregates(
        spark,
        [
            (1, 1, 1, "2015-04-20 09:00", "1h", 95, 2, 52.25, 3135),
            (1, 1, 1, "2015-04-20 10:00", "1h", 94, 1, 44.266666666666666, 2656),
            (1, 1, 1, "2015-04-20 11:00", "1h", 99, 0, 43.05, 2583),
        ],
    )
    day = R.by_key(rollup.rollup_tier(hours, DAY), "instance_id")[(1,)]
    assert (day["max_value"], day["min_value"], day["sum_value"]) == (99, 0, 8374)
    assert day["avg_value"] == pytest.approx(8374 / 1440, rel=1e-12)


def test_inclusive_cutoff_keeps_the_first_minute(spark):
    projects = R.projects(spark, [(1, "p", [1])])
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 10), (1, 1, "2015-04-12 13:01", 20)])
    cutoff = R.ts("2015-04-12 13:00")
    inclusive = tasks.hour_rows(samples, projects, cutoff, inclusive=True).first()
    strict = tasks.hour_rows(samples, projects, cutoff, inclusive=False).first()
    assert inclusive["sum_value"] == 30 and strict["sum_value"] == 20


def test_dense_year_row_counts_and_averages(spark):
    minutes = spark.range(0, 365 * 1440).selectExpr(
        "1L AS instance_id", "1L AS parameter_id",
        "timestamp_seconds(unix_seconds(TIMESTAMP'2015-01-01 00:00:00') + id * 60) AS time",
        "'1m' AS time_period", "1.0D AS value",
        "timestamp_seconds(unix_seconds(TIMESTAMP'2015-01-01 00:00:00') + id * 60 + 5) AS received_at",
    )
    projects = R.projects(spark, [(1, "p", [1])])
    out = rollup_cascade(minutes, projects)
    counts = {r["time_period"]: r["count"] for r in out.groupBy("time_period").count().collect()}
    assert counts == {"1h": 8760, "1d": 365, "1w": 53, "1M": 12, "1Y": 1}
    weeks = {r["time"]: r["avg_value"] for r in out.where("time_period = '1w'").collect()}
    assert weeks[naive("2014-12-29")] == pytest.approx(4 / 7) and weeks[naive("2015-12-28")] == pytest.approx(4 / 7)
    full = [v for t, v in weeks.items() if t not in (naive("2014-12-29"), naive("2015-12-28"))]
    assert all(v == pytest.approx(1.0, rel=1e-12) for v in full)
    for tag in ("1h", "1d", "1M", "1Y"):
        avgs = [r["avg_value"] for r in out.where(f"time_period = '{tag}'").collect()]
        assert all(v == pytest.approx(1.0, rel=1e-12) for v in avgs), tag


def test_leap_february_month_average(spark):
    day = R.aggregates(spark, [(1, 1, 1, "2016-02-10", "1d", 1, 1, 29, 41760)])
    slots = rollup.rollup_tier(day, MONTH, average="slots").first()
    closed = rollup.rollup_tier(day, MONTH, average="closed").first()
    assert slots["avg_value"] == pytest.approx(1.0) and closed["avg_value"] == pytest.approx(1.0)


def test_year_average_is_unweighted_mean_of_months(spark):
    february = spark.range(0, 28 * 1440).selectExpr(
        "1L AS instance_id", "1L AS parameter_id",
        "timestamp_seconds(unix_seconds(TIMESTAMP'2015-02-01 00:00:00') + id * 60) AS time",
        "'1m' AS time_period", "1.0D AS value",
        "timestamp_seconds(unix_seconds(TIMESTAMP'2015-02-01 00:00:00') + id * 60) AS received_at",
    )
    year = rollup_cascade(february, R.projects(spark, [(1, "p", [1])])).where("time_period = '1Y'").first()
    assert year["avg_value"] == pytest.approx(1 / 12, rel=1e-12)


def test_week_spanning_two_months_is_one_row(spark):
    days = R.aggregates(
        spark, [(1, 1, 1, f"2015-{d}", "1d", 1, 1, 1, 1440) for d in ("04-27", "04-28", "04-29", "04-30", "05-01", "05-02", "05-03")]
    )
    weeks = rollup.rollup_tier(days, WEEK, average="slots").collect()
    assert len(weeks) == 1
    assert weeks[0]["time"] == naive("2015-04-27") and weeks[0]["sum_value"] == 10080
    assert weeks[0]["avg_value"] == pytest.approx(1.0)


def test_same_day_of_year_in_two_years_stays_apart(spark):
    samples = R.raw(spark, [(1, 1, "2015-03-01 10:05", 1), (1, 1, "2016-02-29 10:05", 1)])
    out = rollup_cascade(samples, R.projects(spark, [(1, "p", [1])]))
    counts = {r["time_period"]: r["count"] for r in out.groupBy("time_period").count().collect()}
    assert counts == {"1h": 2, "1d": 2, "1w": 2, "1M": 2, "1Y": 2}


def test_orphan_fails_by_default_and_is_dropped_on_request(spark):
    projects = R.projects(spark, [(1, "p", [1])])
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 1), (9, 1, "2015-04-12 13:00", 1)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        rollup_hour(clean_samples(samples), owners(projects)).collect()
    dropped = rollup_hour(clean_samples(samples), owners(projects), "drop").collect()
    assert [r["instance_id"] for r in dropped] == [1]
    report = checks.orphan_instances(samples, projects, R.instances(spark, [(1, "a", [1])])).collect()
    assert [(r["instance_id"], r["in_catalog"], r["samples"]) for r in report] == [(9, False, 1)]


def test_instance_in_two_projects_goes_to_the_lowest(spark):
    projects = R.projects(spark, [(2, "b", [1]), (1, "a", [1])])
    instances = R.instances(spark, [(1, "m", [1])])
    parameters = R.parameters(spark, [(1, "cpu", None, 0.0, 100.0)])
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 1)])
    assert [r["project_id"] for r in rollup_cascade(samples, projects).collect()] == [1] * 5
    assert catalog.series_catalog(projects, instances, parameters).count() == 2
    grid = catalog.sample_grid(projects, instances, parameters, "2015-04-12T13:00:00", "2015-04-12T13:10:00")
    assert grid.count() == 10 and grid.distinct().count() == 10


def test_labels_drop_seconds_and_milliseconds(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:05:17.250", 1)])
    row = rollup_hour(clean_samples(samples), owners(R.projects(spark, [(1, "p", [1])]))).first()
    assert row["time"] == naive("2015-04-12 13:00")


def test_other_tags_are_ignored(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 1), (1, 1, "2015-04-12 13:05", 100, "5m"), (1, 1, "2015-04-12 13:06", 7, "1m ")])
    row = rollup_hour(clean_samples(samples), owners(R.projects(spark, [(1, "p", [1])]))).first()
    assert row["sum_value"] == 1


def test_nan_makes_all_measures_nan(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 1), (1, 1, "2015-04-12 13:01", float("nan"))])
    out = rollup_cascade(samples, R.projects(spark, [(1, "p", [1])])).collect()
    assert len(out) == 5
    for r in out:
        assert all(math.isnan(r[m]) for m in ("max_value", "min_value", "avg_value", "sum_value")), r


def test_sunday_evening_reaches_the_week_that_just_ended(spark):
    projects = R.projects(spark, [(1, "p", [1])])
    samples = R.raw(spark, [(1, 1, "2015-05-03 23:30", 6)])
    store = RollupStore(spark, new_work_dir(spark, "test-rollups")).create()
    tasks.incremental_refresh(samples, projects, store, "2015-05-04T00:10:00")
    weeks = store.read().where("time_period = '1w'").collect()
    assert [(w["time"], w["sum_value"]) for w in weeks] == [(naive("2015-04-27"), 6.0)]


def test_null_values_are_dropped_and_empty_hours_vanish(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 5), (1, 1, "2015-04-12 13:01", None), (1, 1, "2015-04-12 14:00", None)])
    out = rollup_hour(clean_samples(samples), owners(R.projects(spark, [(1, "p", [1])]))).collect()
    assert [(r["time"], r["sum_value"]) for r in out] == [(naive("2015-04-12 13:00"), 5.0)]


def test_moving_an_instance_keeps_old_rows(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 5), (1, 1, "2015-04-12 15:00", 7)])
    store = RollupStore(spark, new_work_dir(spark, "test-rollups")).create()
    tasks.incremental_refresh(samples, R.projects(spark, [(1, "a", [1]), (2, "b", [])]), store, "2015-04-12T16:00:00")
    tasks.incremental_refresh(samples, R.projects(spark, [(1, "a", []), (2, "b", [1])]), store, "2015-04-12T16:00:00", {"1h": 4})
    projects_per_tier = {}
    for r in store.read().collect():
        projects_per_tier.setdefault(r["time_period"], set()).add(r["project_id"])
    assert projects_per_tier["1h"] == {1, 2} and projects_per_tier["1d"] == {1, 2}


def test_out_of_range_values_are_aggregated_unchanged(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", 150)])
    row = rollup_hour(clean_samples(samples), owners(R.projects(spark, [(1, "p", [1])]))).first()
    assert row["max_value"] == 150
    params = R.parameters(spark, [(1, "cpu", "percent", 0.0, 100.0)])
    assert [r["kind"] for r in checks.range_violations(samples, params).collect()] == ["above"]


def test_negative_values_keep_true_extremes(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 13:00", -5), (1, 1, "2015-04-12 13:01", -2)])
    row = rollup_hour(clean_samples(samples), owners(R.projects(spark, [(1, "p", [1])]))).first()
    assert (row["max_value"], row["min_value"]) == (-2, -5)


def test_day_task_reads_only_hourly_rows(spark):
    stored = R.aggregates(
        spark,
        [
            (1, 1, 1, "2015-04-20 09:00", "1h", 10, 10, 10 / 60, 10),
            (1, 1, 1, "2015-04-20 10:00", "1h", 20, 20, 20 / 60, 20),
            (1, 1, 1, "2015-04-20 00:00", "1d", 999, 999, 999, 999),
        ],
    )
    store = RollupStore(spark, new_work_dir(spark, "test-rollups")).create(stored)
    tasks.day_task(store, "2015-04-21T00:30:00")
    day = store.read().where("time_period = '1d'").first()
    assert day["sum_value"] == 30 and day["avg_value"] == pytest.approx((10 / 60 + 20 / 60) / 24)


def test_raw_upsert_last_write_wins_and_keeps_other_keys(spark):
    store = RawStore(spark, new_work_dir(spark, "test-raw")).create(
        R.raw(spark, [(1, 1, "2015-04-12 13:00", 1, "1m", "2015-04-12 13:00:05"), (1, 1, "2015-04-12 13:01", 3)])
    )
    store.upsert(R.raw(spark, [(1, 1, "2015-04-12 13:00", 2, "1m", "2015-04-12 13:10:00")]))
    got = {(r["time"], r["value"]) for r in store.read().collect()}
    assert got == {(naive("2015-04-12 13:00"), 2.0), (naive("2015-04-12 13:01"), 3.0)}


def test_winner_ties_prefer_nan_then_numbers_then_null(spark):
    same = "2015-04-12 13:00:05"
    samples = R.raw(
        spark,
        [(1, 1, "2015-04-12 13:00", 5, "1m", same), (1, 1, "2015-04-12 13:00", float("nan"), "1m", same), (1, 1, "2015-04-12 13:00", None, "1m", same),
         (1, 1, "2015-04-12 13:01", 5, "1m", same), (1, 1, "2015-04-12 13:01", None, "1m", same)],
    )
    got = {r["time"]: r["value"] for r in clean_samples(samples).collect()}
    assert math.isnan(got[naive("2015-04-12 13:00")]) and got[naive("2015-04-12 13:01")] == 5.0


def test_unknown_ids_and_empty_sets_pair_with_nothing(spark):
    projects = R.projects(spark, [(1, "a", [1, 99]), (2, "b", []), (3, "c", None)])
    instances = R.instances(spark, [(1, "m", [1, 77]), (2, "n", [])])
    parameters = R.parameters(spark, [(1, "cpu", None, 0.0, None)])
    assert [(r["project_id"], r["instance_id"]) for r in catalog.project_instances(projects, instances).collect()] == [(1, 1)]
    assert [(r["instance_id"], r["parameter_id"]) for r in catalog.instance_parameters(instances, parameters).collect()] == [(1, 1)]


def test_late_sample_restated_only_with_a_wide_lookback(spark):
    projects = R.projects(spark, [(1, "p", [1])])
    stored = R.aggregates(spark, [(1, 1, 1, "2015-04-12 10:00", "1h", 1, 1, 1 / 60, 1)])
    samples = R.raw(
        spark,
        [(1, 1, "2015-04-12 10:00", 1, "1m", "2015-04-12 10:00:05"), (1, 1, "2015-04-12 10:30", 4, "1m", "2015-04-12 13:20:00")],
    )
    narrow = checks.late_data_restatement(samples, projects, stored, "2015-04-12T13:30:00", lookback=1).collect()
    wide = checks.late_data_restatement(samples, projects, stored, "2015-04-12T13:30:00", lookback=4).collect()
    assert narrow == []
    assert [(r["time"], r["status"], r["sum_value"]) for r in wide] == [(naive("2015-04-12 10:00"), "restated", 5.0)]


def test_empty_input_gives_empty_output_with_schema(spark):
    empty = R.raw(spark, [])
    out = rollup_cascade(empty, R.projects(spark, []))
    assert out.count() == 0 and tuple(out.columns) == AGG_COLUMNS
    hourly = rollup_hour(clean_samples(empty), owners(R.projects(spark, [])))
    assert tuple(hourly.columns) == AGG_COLUMNS
    assert [t for t in cascade(hourly)] == ["1h", "1d", "1w", "1M", "1Y"]


def test_year_tier_from_months(spark):
    months = R.aggregates(spark, [(1, 1, 1, "2015-01-01", "1M", 1, 1, 1, 44640), (1, 1, 1, "2015-02-01", "1M", 1, 1, 1, 40320)])
    year = rollup.rollup_tier(months, YEAR, average="slots").first()
    assert year["avg_value"] == pytest.approx(2 / 12) and year["sum_value"] == 84960


def test_timedelta_grace_for_late_arrivals(spark):
    samples = R.raw(spark, [(1, 1, "2015-04-12 10:00", 1, "1m", "2015-04-12 12:00:01"), (1, 1, "2015-04-12 10:01", 1, "1m", "2015-04-12 11:30:00")])
    out = checks.late_arrivals(samples, timedelta(hours=1)).collect()
    assert [(r["late_samples"], r["max_delay_seconds"]) for r in out] == [(1, 3601)]


def test_cutoff_column_matches_driver_cutoff(spark):
    from metric_rollup.functions.time import lookback_cutoff, lookback_cutoff_col

    as_of = "2024-03-31T10:20:00"
    df = spark.createDataFrame([(R.ts("2024-03-31 10:20"),)], "t timestamp")
    for unit in ("hour", "day", "week", "month", "year"):
        got = df.select(lookback_cutoff_col("t", unit, 1).alias("c")).first()["c"]
        assert got == lookback_cutoff(as_of, unit, 1).replace(tzinfo=None), unit


def test_dimension_upsert_replaces_by_id(spark):
    stored = R.projects(spark, [(1, "a", [3, 1]), (2, "b", [2])])
    new = R.projects(spark, [(2, "b2", [5, 5, 4]), (3, "c", None)])
    got = {r["project_id"]: (r["name"], r["instances"]) for r in catalog.upsert_dimension(stored, new, "project_id", "instances").collect()}
    assert got == {1: ("a", [3, 1]), 2: ("b2", [4, 5]), 3: ("c", [])}
    again = catalog.upsert_dimension(catalog.upsert_dimension(stored, new, "project_id", "instances"), new, "project_id", "instances")
    assert {r["project_id"]: (r["name"], r["instances"]) for r in again.collect()} == got


def test_set_helpers_treat_null_as_empty_and_ignore_repeats(spark):
    from pyspark.sql import functions as F

    from metric_rollup.functions.sets import as_set, set_contains

    df = spark.createDataFrame([([3, 1, 3], 1), (None, 1), ([], 2)], "ids array<bigint>, id bigint")
    got = df.select(as_set("ids").alias("s"), set_contains("ids", "id").alias("c")).collect()
    assert [(r["s"], r["c"]) for r in got] == [([1, 3], True), ([], False), ([], False)]
    conformed = catalog.conform_projects(R.projects(spark, [(1, None, [5, 2, 5])])).first()
    assert conformed["instances"] == [2, 5] and conformed["name"] is None
    assert df.where(F.size(as_set("ids")) > 0).count() == 1


def test_project_groups_follow_chains_of_shared_machines(spark):
    from metric_rollup.operators.groups import linked_project_groups

    projects = R.projects(
        spark,
        [(10, "a", [1, 2]), (11, "b", [2, 3]), (12, "c", [3, 4, 4]), (13, "d", [5]), (14, "e", []), (15, "f", None), (16, "g", [99])],
    )
    got = {r["project_id"]: (r["group_id"], r["group_size"]) for r in linked_project_groups(projects).collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 13: (13, 1), 14: (14, 1), 15: (15, 1), 16: (16, 1)}


def test_change_feed_ties_go_to_the_larger_update_and_redeliveries_count_once(spark):
    projects = R.projects(spark, [(1, "a", [1, 2]), (2, "b", [3])])
    feed = R.updates(
        spark,
        [
            (100, 1, "a1", [4, 4, 1], "2024-01-02 00:00"),
            (100, 1, "a1", [4, 4, 1], "2024-01-02 00:00"),
            (101, 1, "a2", [5], "2024-01-02 00:00"),
            (102, 3, "new", None, "2024-01-03 00:00"),
            (103, 2, "late", [9], "2024-02-01 00:00"),
        ],
    )
    merged = {r["project_id"]: (r["name"], r["instances"]) for r in catalog.apply_project_updates(projects, feed).collect()}
    assert merged == {1: ("a2", [5]), 2: ("late", [9]), 3: ("new", [])}
    at = catalog.membership_as_of(projects, feed, "2024-01-15T00:00:00")
    assert {(r["project_id"], r["instance_id"], r["owner"]) for r in at.collect()} == {(1, 5, True), (2, 3, True)}


def test_values_differ_when_only_one_is_not_finite(spark):
    from metric_rollup.operators.checks import same_measure

    nan, inf = float("nan"), float("inf")
    pairs = [(nan, nan, True), (nan, 5.0, False), (5.0, nan, False), (inf, 5.0, False), (inf, inf, True), (inf, -inf, False),
             (inf, nan, False), (None, None, True), (None, 1.0, False), (1.0, 1.0 + 1e-12, True), (1.0, 1.1, False), (0.0, 0.0, True)]
    rows = spark.createDataFrame(pairs, "a double, b double, same boolean")
    assert rows.where(same_measure(F.col("a"), F.col("b")) != F.col("same")).count() == 0


def test_long_chain_of_projects_is_one_group(spark):
    from metric_rollup.operators.groups import linked_project_groups

    chain = [(i * 7919 % 300, [i, i + 1]) for i in range(300)] + [(900, None), (901, [5000])]
    got = {r.project_id: (r.group_id, r.group_size) for r in linked_project_groups(spark.createDataFrame(chain, "project_id long, instances array<long>")).collect()}
    assert {got[i] for i in range(300)} == {(0, 300)} and got[900] == (900, 1) and got[901] == (901, 1)


def test_failed_rebuild_leaves_the_store(spark):
    time = R.ts("2024-01-01 00:00")
    raw = spark.createDataFrame([(1, 1, time, "1m", 1.0, time), (2, 1, time, "1m", 1.0, time)], RAW_SCHEMA)
    projects = spark.createDataFrame([(1, "owner", [1])], "project_id long, name string, instances array<long>")
    store = RollupStore(spark, new_work_dir(spark, "test-rebuild")).create()
    tasks.full_rebuild(raw, projects, store, on_orphan="drop")
    before = store.read().count()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with pytest.raises(Exception):
            tasks.full_rebuild(raw, projects, store)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert store.read().count() == before == 5


def test_raw_store_keeps_its_buckets(spark):
    time = R.ts("2024-01-01 00:00")
    rows = spark.createDataFrame([(i, 1, time, "1m", 1.0, time) for i in range(8)], RAW_SCHEMA)
    path = new_work_dir(spark, "test-buckets")
    RawStore(spark, path, buckets=4).create(rows)
    RawStore(spark, path).upsert(rows)
    assert RawStore(spark, path).read().count() == 8
    with pytest.raises(ValueError):
        RawStore(spark, path, buckets=3).upsert(rows)
