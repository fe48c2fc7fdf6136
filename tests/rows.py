"""Builders for small hand-made tables with the declared schemas."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from metric_rollup.schema import AGG_SCHEMA, INSTANCES_SCHEMA, PARAMETERS_SCHEMA, PROJECTS_SCHEMA, PROJECT_UPDATES_SCHEMA, RAW_SCHEMA


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS[.fff]]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else ("%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M")
    if len(text) == 10:
        fmt = "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def raw(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (instance, parameter, time, value[, tag[, received_at]]); received defaults to time + 5 s."""
    full = []
    for r in rows:
        inst, param, t, value = r[:4]
        tag = r[4] if len(r) > 4 else "1m"
        t = ts(t) if isinstance(t, str) else t
        received = r[5] if len(r) > 5 else t + timedelta(seconds=5)
        received = ts(received) if isinstance(received, str) else received
        full.append((inst, param, t, tag, None if value is None else float(value), received))
    return spark.createDataFrame(full, RAW_SCHEMA)


def projects(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PROJECTS_SCHEMA)


def instances(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, INSTANCES_SCHEMA)


def parameters(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, PARAMETERS_SCHEMA)


def updates(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame([(u, p, n, i, ts(t) if isinstance(t, str) else t) for u, p, n, i, t in rows], PROJECT_UPDATES_SCHEMA)


def aggregates(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (project, instance, parameter, time, tag, max, min, avg, sum)."""
    return spark.createDataFrame(
        [(p, i, q, ts(t) if isinstance(t, str) else t, tag, *[None if m is None else float(m) for m in ms]) for p, i, q, t, tag, *ms in rows],
        AGG_SCHEMA,
    )


def by_key(df: DataFrame, *cols: str) -> dict:
    """Rows keyed by the given columns, as dicts."""
    out = {}
    for r in df.collect():
        d = r.asDict()
        key = tuple(d[c] for c in cols)
        assert key not in out, f"duplicate key {key}"
        out[key] = d
    return out
