"""Column expressions: calendar buckets, id sets and NaN-aware measures."""

from metric_rollup.functions.measures import sample_measures
from metric_rollup.functions.sets import as_set, set_contains
from metric_rollup.functions.time import (
    bucket_start,
    calendar_fields,
    days_in_month,
    epoch_millis,
    iso_day_of_week,
    lookback_cutoff,
    lookback_cutoff_col,
    week_of_month,
)

__all__ = [
    "as_set",
    "bucket_start",
    "calendar_fields",
    "days_in_month",
    "epoch_millis",
    "iso_day_of_week",
    "lookback_cutoff",
    "lookback_cutoff_col",
    "sample_measures",
    "set_contains",
    "week_of_month",
]
