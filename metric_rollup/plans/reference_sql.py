"""Reference SQL for the jobs, in DuckDB's dialect, over the tables registered as views.

Each `<job>.sql` file beside the jobs states what the job returns, with the job's default
parameters. It is an independent restatement used to test the Spark jobs, not a second
engine: the jobs never run it. Shared steps (clean samples, owners, the tier chain) are
fragment files spliced in by name, and `$name` placeholders take the job defaults.

Times are handled in UTC explicitly (`timezone('UTC', ...)`) so the result does not depend on
the DuckDB session's time zone. Queries whose result is approximate or model-dependent
(quantile sketches, distinct-count sketches, clustering) have no reference SQL; their tests
check error bounds against exact results instead.
"""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from string import Template

from metric_rollup.functions.time import as_utc, lookback_cutoff
from metric_rollup.plans import jobs
from metric_rollup.plans.tasks import refresh_cutoffs

HERE = Path(__file__).parent

FRAGMENTS = ("clean_samples", "owners", "hourly_rows", "rollup_tiers", "stored_tier", "merge_rollups")

# Jobs with reference SQL, in the order of the jobs module.
QUERIES = (
    "scan_raw", "scan_aggregates", "filter_since", "filter_period", "conform_catalog",
    "series_newest_first", "series_range_read", "lookup_project", "project_instances",
    "instance_parameters", "series_catalog", "sample_grid", "catalog_reload",
    "multi_project_instances", "linked_project_groups", "membership_as_of", "apply_project_updates",
    "apply_instance_updates", "apply_parameter_updates", "owner_changes",
    "rollup_hour", "rollup_day", "rollup_week", "rollup_month", "rollup_year", "rollup_cascade",
    "hour_task", "day_task", "week_task", "month_task", "year_task", "incremental_refresh",
    "full_rebuild_cascade", "ingest_raw_samples", "upsert_raw", "upsert_aggregates",
    "validate_and_quarantine", "set_contains", "orphan_instances", "undeclared_series",
    "range_violations", "sample_corrections", "late_arrivals", "catalog_integrity_report",
    "instance_project_history", "tier_consistency_check", "refresh_diff", "late_data_restatement",
    "series_first_last_seen", "latest_value_per_series", "series_gaps", "hourly_slot_coverage",
    "hourly_sample_mean", "stale_series", "bucket_start", "calendar_fields", "week_of_month",
    "days_in_month", "epoch_millis", "project_hourly_totals", "parameter_fleet_daily",
    "top_series_daily_max", "capacity_trend_forecast", "hourly_baseline_anomalies",
    "stream_ingest_raw", "stream_hourly_rollup", "stream_cascade_refresh", "stream_latest_value",
    "stream_range_alerts", "stream_uptime_sessions", "series_health_daily", "refresh_plan",
    "metric_cube", "range_summary", "rebuild_with_owner_history", "archive_raw_samples",
    "aligned_readings", "project_incidents", "chart_points", "convert_legacy_samples", "expire_stored_rollups",
)

_MEASURES = ("max_value", "min_value", "avg_value", "sum_value")

# (tier tag, calendar unit, child tag, divisor of the summed child averages)
_STORED_TIERS = {
    "1d": ("day", "1h", "24"),
    "1w": ("week", "1d", "7"),
    "1M": ("month", "1d", "day(last_day(timezone('UTC', time)))"),
    "1Y": ("year", "1M", "12"),
}


def timestamp(value) -> str:
    """A DuckDB TIMESTAMPTZ literal for a UTC instant."""
    ts = as_utc(value)
    return f"TIMESTAMPTZ '{ts.strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def _read(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def _same_measures() -> str:
    parts = []
    for m in _MEASURES:
        a, b = f"{m}", f"stored_{m}"
        parts.append(
            f"({a} IS NOT DISTINCT FROM {b} OR coalesce(isfinite({a}) AND isfinite({b}) "
            f"AND abs({a} - {b}) <= 1e-9 * greatest(abs({a}), abs({b})), false))"
        )
    return " AND ".join(parts)


def _stored_tier(out: str, source: str, tag: str, cutoff: str, inclusive: bool = True) -> str:
    unit, child, divisor = _STORED_TIERS[tag]
    return Template(_read("stored_tier")).substitute(
        out=out, source=source, tag=tag, unit=unit, child=child, divisor=divisor,
        cutoff=cutoff, op=">=" if inclusive else ">",
    )


def _merge(out: str, stored: str, new: str) -> str:
    return Template(_read("merge_rollups")).substitute(out=out, stored=stored, new=new)


def _refresh_chain(as_of) -> str:
    cuts = refresh_cutoffs(as_of)
    steps = [_merge("store_hour", "aggregated_data", "tier_hour")]
    previous = "store_hour"
    for tag, name in (("1d", "day"), ("1w", "week"), ("1M", "month"), ("1Y", "year")):
        steps.append(_stored_tier(f"new_{name}", previous, tag, timestamp(cuts[tag])))
        steps.append(_merge(f"store_{name}", previous, f"new_{name}"))
        previous = f"store_{name}"
    return ",\n".join(steps)


def _touched_chain() -> str:
    """Tier by tier: recompute the touched buckets from the current store and upsert them."""
    steps = [
        "touched_hour AS (SELECT DISTINCT project_id, instance_id, parameter_id, "
        "timezone('UTC', date_trunc('hour', timezone('UTC', time))) AS time FROM touched)",
        "new_hour AS (SELECT h.* FROM tier_hour h JOIN touched_hour t USING (project_id, instance_id, parameter_id, time))",
        _merge("store_hour", "aggregated_data", "new_hour"),
    ]
    previous = "store_hour"
    for tag, name in (("1d", "day"), ("1w", "week"), ("1M", "month"), ("1Y", "year")):
        unit = _STORED_TIERS[tag][0]
        steps.append(
            f"touched_{name} AS (SELECT DISTINCT project_id, instance_id, parameter_id, "
            f"timezone('UTC', date_trunc('{unit}', timezone('UTC', time))) AS time FROM touched)"
        )
        steps.append(_stored_tier(f"all_{name}", previous, tag, timestamp("1970-01-01T00:00:00+00:00")))
        steps.append(
            f"new_{name} AS (SELECT a.* FROM all_{name} a JOIN touched_{name} t "
            f"USING (project_id, instance_id, parameter_id, time))"
        )
        steps.append(_merge(f"store_{name}", previous, f"new_{name}"))
        previous = f"store_{name}"
    return ",\n".join(steps)


def _values(name: str) -> dict[str, str]:
    values = {
        "scan_tag": jobs.SCAN_TAG,
        "scan_since": timestamp(jobs.SCAN_SINCE),
        "since_cutoff": timestamp(jobs.SINCE_CUTOFF),
        "period_tag": jobs.PERIOD_TAG,
        "grid_start": timestamp(jobs.GRID_START),
        "grid_end": timestamp(jobs.GRID_END),
        "stale_as_of": timestamp(jobs.STALE_AS_OF),
        "stale_minutes": str(jobs.STALE_MINUTES),
        "membership_at": timestamp(jobs.MEMBERSHIP_AT),
        "train_end": timestamp(jobs.TRAIN_END),
        "restate_as_of": timestamp(jobs.RESTATE_AS_OF),
        "restate_cutoff": timestamp(lookback_cutoff(jobs.RESTATE_AS_OF, "hour", jobs.RESTATE_LOOKBACK)),
        "range_tag": jobs.RANGE_TAG,
        "range_start": timestamp(jobs.RANGE_START),
        "range_end": timestamp(jobs.RANGE_END),
        "top_k": str(jobs.TOP_K),
        "summary_start": timestamp(jobs.SUMMARY_START),
        "summary_end": timestamp(jobs.SUMMARY_END),
        "aligned": str(jobs.ALIGNED),
        "aligned_with": str(jobs.ALIGNED_WITH),
        "alarm_minutes": str(jobs.ALARM_MINUTES),
        "chart_start": timestamp(jobs.CHART_START),
        "chart_end": timestamp(jobs.CHART_END),
        "chart_width": str(jobs.CHART_WIDTH),
        "hourly_cutoff": timestamp(as_utc(jobs.ARCHIVE_AS_OF) - timedelta(days=jobs.KEEP_HOURLY)),
        "daily_cutoff": timestamp(as_utc(jobs.ARCHIVE_AS_OF) - timedelta(days=jobs.KEEP_DAILY)),
        "archive_cutoff": timestamp(as_utc(jobs.ARCHIVE_AS_OF) - timedelta(days=jobs.KEEP_DAYS)),
        "same_measures": _same_measures(),
    }
    samples = "raw_data"
    if name == "hour_task":
        cutoff = lookback_cutoff(jobs.RUN_AS_OF, "hour", 1)
        samples = f"(SELECT * FROM raw_data WHERE time >= {timestamp(cutoff)})"
    elif name in ("incremental_refresh", "refresh_plan"):
        cutoff = refresh_cutoffs(jobs.RUN_AS_OF)["1h"]
        samples = f"(SELECT * FROM raw_data WHERE time >= {timestamp(cutoff)})"
    elif name == "late_data_restatement":
        samples = f"(SELECT * FROM raw_data WHERE received_at <= {timestamp(jobs.RESTATE_AS_OF)})"
    values["clean_samples"] = Template(_read("clean_samples")).substitute(samples=samples)
    values["owners"] = _read("owners")
    values["hourly_rows"] = _read("hourly_rows")
    values["rollup_tiers"] = _read("rollup_tiers")
    task_tiers = {"day_task": "1d", "week_task": "1w", "month_task": "1M", "year_task": "1Y"}
    if name in task_tiers:
        tag = task_tiers[name]
        unit = _STORED_TIERS[tag][0]
        cutoff = timestamp(lookback_cutoff(jobs.RUN_AS_OF, unit, 1))
        values["stored_tier"] = _stored_tier("new_rows", "aggregated_data", tag, cutoff)
        values["merge"] = _merge("merged", "aggregated_data", "new_rows")
    else:
        values["merge"] = _merge("merged", "aggregated_data", "tier_hour")
    if name in ("incremental_refresh", "refresh_plan"):
        values["refresh_chain"] = _refresh_chain(jobs.RUN_AS_OF)
        values["cutoff_rows"] = ", ".join(
            f"('{tag}', {timestamp(cut)})" for tag, cut in refresh_cutoffs(jobs.RUN_AS_OF).items()
        )
    if name == "stream_cascade_refresh":
        values["touched_chain"] = _touched_chain()
    return values


def reference_sql(name: str) -> str:
    """The reference SQL of one job, with the job's default parameters filled in."""
    return Template(_read(name)).substitute(_values(name))


def reference_sql_all() -> dict[str, str]:
    return {name: reference_sql(name) for name in QUERIES}
