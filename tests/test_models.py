"""Models checked against brute force: least-squares trend, hourly profiles and clustering."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from metric_rollup.operators import models
from tests import rows as R


def _shaped_samples(spark):
    # Made-up readings: instances 1-4 peak at 03:00 UTC, instances 5-8 at 15:00 UTC, over a week.
    out = []
    start = R.ts("2024-01-01 00:00")
    for inst in range(1, 9):
        peak = 3 if inst <= 4 else 15
        for day in range(7):
            for hour in range(24):
                t = start + timedelta(days=day, hours=hour, minutes=inst)
                level = 100.0 if hour == peak else 10.0 + inst
                out.append((inst, 101, t, level))
    return R.raw(spark, out)


def test_profiles_match_pandas(spark):
    samples = _shaped_samples(spark)
    got = models.daily_profiles(samples).toPandas().set_index("instance_id")
    pdf = samples.toPandas()
    pdf["hod"] = pd.to_datetime(pdf["time"]).dt.hour
    for inst, group in pdf.groupby("instance_id"):
        means = group.groupby("hod")["value"].mean().reindex(range(24))
        z = (means - means.mean()) / means.std(ddof=0)
        for h in range(24):
            assert got.loc[inst, f"h{h:02d}"] == pytest.approx(z[h], rel=1e-9, abs=1e-12)
        assert got.loc[inst, "hours_covered"] == 24


def test_clusters_separate_shapes_and_assign_nearest_centre(spark):
    samples = _shaped_samples(spark)
    out = models.daily_profile_clusters(samples, k=2).toPandas().set_index("instance_id")
    early = set(out.loc[[1, 2, 3, 4], "cluster"])
    late = set(out.loc[[5, 6, 7, 8], "cluster"])
    assert len(early) == 1 and len(late) == 1 and early != late
    profiles = models.daily_profiles(samples).toPandas().set_index("instance_id")
    vectors = profiles[[f"h{h:02d}" for h in range(24)]]
    centres = {c: vectors.loc[out.index[out["cluster"] == c]].mean().to_numpy() for c in set(out["cluster"])}
    for inst, row in out.iterrows():
        dists = {c: float(np.linalg.norm(vectors.loc[inst].to_numpy() - centre)) for c, centre in centres.items()}
        assert min(dists, key=dists.get) == row["cluster"]
        assert row["distance"] == pytest.approx(dists[row["cluster"]], rel=1e-6, abs=1e-9)


def test_capacity_trend_matches_least_squares(spark):
    # Made-up daily maxima rising by 2 per day from 50, one reading a day, limit 100.
    rows = [(1, 101, R.ts("2024-01-01 12:00") + timedelta(days=d), 50.0 + 2 * d) for d in range(10)]
    params = R.parameters(spark, [(101, "cpu", "percent", 0.0, 100.0)])
    got = models.capacity_trend_forecast(R.raw(spark, rows), params).first()
    t = np.arange(10.0)
    y = 50.0 + 2 * t
    b, a = np.polyfit(t, y, 1)
    assert got["days"] == 10
    assert got["slope"] == pytest.approx(b, rel=1e-9)
    assert got["level"] == pytest.approx(a + b * 9, rel=1e-9)
    assert got["days_to_limit"] == pytest.approx((100 - (a + b * 9)) / b, rel=1e-9)
    assert not math.isnan(got["days_to_limit"])
