"""Physical plan checks: pushdown, pruning, one exchange of samples, no Python in batch jobs."""

from __future__ import annotations

import re

import pytest

from metric_rollup.plans import jobs
from metric_rollup.session import new_work_dir
from metric_rollup.sources.store import RollupStore
from metric_rollup.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


def _raw_exchanges(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "Exchange" in line and "hashpartitioning(instance_id" in line]


def test_minute_tag_filter_reaches_the_scan(spark, tables):
    plan = plan_of(jobs.rollup_hour(spark, tables, on_orphan="drop"))
    assert "PushedFilters: [IsNotNull(time_period), EqualTo(time_period,1m)" in plan


def test_cascade_shuffles_samples_once_by_series(spark, tables):
    plan = plan_of(jobs.rollup_cascade(spark, tables, on_orphan="drop"))
    sample_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(instance_id" in line and "parameter_id" in line]
    assert len(sample_exchanges) == 1, sample_exchanges
    assert "SortAggregate" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_catalog_join_is_size_checked_broadcast_on_small_catalogs(spark, tables):
    plan = plan_of(jobs.rollup_hour(spark, tables, on_orphan="drop"))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, tables):
    plan = plan_of(jobs.lookup_project(spark, tables))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    raw_schema = [s for s in schemas if "instance_id" in s and "project_id" not in s and "instances" not in s]
    assert raw_schema == ["struct<instance_id:bigint>"], schemas


def test_batch_jobs_use_no_python_udfs(spark, tables):
    for name in ("rollup_cascade", "validate_and_quarantine_plan", "series_gaps", "top_series_daily_max", "approx_fleet_daily_quantiles"):
        if name == "validate_and_quarantine_plan":
            from metric_rollup.operators.checks import classify_samples
            from metric_rollup.sources.tables import Tables

            t = Tables(spark, tables)
            df = classify_samples(t.raw(), t.projects(), t.instances(), t.parameters())
        else:
            df = getattr(jobs, name)(spark, tables)
        plan = plan_of(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def test_time_filter_is_pushed_for_incremental_reads(spark, tables):
    plan = plan_of(jobs.filter_since(spark, tables))
    assert "GreaterThanOrEqual(time," in plan


def test_aggregates_are_filtered_in_the_scan(spark, tables):
    plan = plan_of(jobs.scan_aggregates(spark, tables))
    assert "EqualTo(time_period,1h)" in plan and "GreaterThanOrEqual(time," in plan


def test_restatement_reads_only_its_window(spark, tables):
    assert "GreaterThanOrEqual(time," in plan_of(jobs.late_data_restatement(spark, tables, on_orphan="drop"))


def test_store_scan_prunes_partitions(spark, tables):
    store = RollupStore(spark, new_work_dir(spark, "test-scan")).create(Tables(spark, tables).aggregates())
    plan = plan_of(store.scan("1h", "2024-01-01T00:00:00Z"))
    assert "PartitionFilters: [" in plan and "(grain" in plan and "period" in plan


def _exchanges_above(plan: str, marker: str) -> int:
    """Number of Exchange operators on the path from the scan line containing `marker` to the root."""
    lines = plan.splitlines()
    index = next(i for i, line in enumerate(lines) if "FileScan" in line and marker in line)

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    count, current = 0, depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < current:
            current = depth(line)
            if "Exchange" in line:
                count += 1
    return count


def test_classification_shuffles_samples_once_without_broadcasts(spark, tables):
    from metric_rollup.operators.checks import classify_samples
    from metric_rollup.sources.tables import Tables

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = Tables(spark, tables)
        plan = plan_of(classify_samples(t.raw(), t.projects(), t.instances(), t.parameters()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert _exchanges_above(plan, "received_at") == 1, plan
