"""Compare a Spark result with a DuckDB result of the same query, row for row.

Timestamps are compared as UTC instants, dates as dates, arrays as tuples, and doubles within a
relative tolerance with NaN equal to NaN (null is only equal to null).
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("raw_data", "aggregated_data", "projects", "instances", "parameters", "project_updates", "instance_updates", "parameter_updates")


class Result:
    """Column names and rows as plain Python values."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = [tuple(_cell(v) for v in r) for r in rows]

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_result(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return Result([d[0] for d in cur.description], cur.fetchall())


def spark_result(df) -> Result:
    return Result(df.columns, [tuple(r) for r in df.collect()])


def _cell(v):
    """A comparable Python value: None for nulls, UTC datetimes, tuples for arrays."""
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        return tuple(_cell(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc) if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
    if isinstance(v, np.datetime64):
        return _cell(pd.Timestamp(v))
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _order_key(row: tuple, float_cols: set[int]):
    key = []
    for i in sorted(range(len(row)), key=lambda i: (i in float_cols, i)):
        v = row[i]
        if v is None:
            key.append((2, 0))
        elif isinstance(v, float) and math.isnan(v):
            key.append((1, 0))
        elif isinstance(v, float):
            key.append((0, round(v, 6)))
        else:
            key.append((0, v))
    return tuple(key)


def _same(x, y, rel: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        x, y = float(x), float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y))
    return x == y


def assert_same_rows(got: Result, expected: Result, rel: float = 1e-9) -> None:
    assert got.columns == expected.columns, (got.columns, expected.columns)
    assert len(got) == len(expected), f"row count: spark {len(got)} vs reference {len(expected)}"
    a, b = list(got.rows), list(expected.rows)
    floats = {
        i for i in range(len(got.columns))
        if any(isinstance(r[i], float) for r in a[:50] + b[:50])
    }
    a.sort(key=lambda r: _order_key(r, floats))
    b.sort(key=lambda r: _order_key(r, floats))
    cols = got.columns
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            assert _same(x, y, rel), (
                f"column {cols[j]}, sorted row {i}: spark {x!r} vs reference {y!r}\n"
                f"spark row: {dict(zip(cols, ra))}\nreference row: {dict(zip(cols, rb))}"
            )
