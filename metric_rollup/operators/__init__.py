"""DataFrame-in, DataFrame-out operators: clean samples, catalog joins, rollup tiers, quality
checks, per-series and fleet views, project groups and models."""
