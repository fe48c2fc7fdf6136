"""Declared schemas, keys and the tier table of the monitoring store.

Every reader binds these schemas explicitly; nothing is inferred from files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("parameter_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

AGG_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("instance_id", T.LongType()),
        T.StructField("parameter_id", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("time_period", T.StringType()),
        T.StructField("max_value", T.DoubleType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("avg_value", T.DoubleType()),
        T.StructField("sum_value", T.DoubleType()),
    ]
)

PROJECTS_SCHEMA = T.StructType(
    [
        T.StructField("project_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("instances", T.ArrayType(T.LongType())),
    ]
)

INSTANCES_SCHEMA = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("parameters", T.ArrayType(T.LongType())),
    ]
)

PARAMETERS_SCHEMA = T.StructType(
    [
        T.StructField("parameter_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("min_value", T.DoubleType()),
        T.StructField("max_value", T.DoubleType()),
    ]
)

PROJECT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("instances", T.ArrayType(T.LongType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def updates_schema(table: T.StructType) -> T.StructType:
    """A feed of changes that each replace a whole row of the table."""
    fields = [T.StructField("update_id", T.LongType()), *table.fields, T.StructField("updated_at", T.TimestampType())]
    return T.StructType(fields)


SCHEMAS = {
    "raw_data": RAW_SCHEMA,
    "aggregated_data": AGG_SCHEMA,
    "projects": PROJECTS_SCHEMA,
    "instances": INSTANCES_SCHEMA,
    "parameters": PARAMETERS_SCHEMA,
    "project_updates": PROJECT_UPDATES_SCHEMA,
    "instance_updates": updates_schema(INSTANCES_SCHEMA),
    "parameter_updates": updates_schema(PARAMETERS_SCHEMA),
}

# A series is one metric on one machine.
SERIES = ("instance_id", "parameter_id")
# Primary key of the raw store: one sample per series, tag and time.
RAW_KEY = ("instance_id", "parameter_id", "time_period", "time")
# Primary key of the rollup store.
AGG_KEY = ("project_id", "instance_id", "parameter_id", "time_period", "time")
AGG_SERIES = ("project_id", "instance_id", "parameter_id")
MEASURES = ("max_value", "min_value", "avg_value", "sum_value")
AGG_COLUMNS = tuple(f.name for f in AGG_SCHEMA.fields)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Tag of a delivered minute sample; tags are compared exactly, case and spaces included.
MINUTE_TAG = "1m"
#: Tag of legacy machines, which send a reading every five minutes.
LEGACY_TAG = "5m"


@dataclass(frozen=True)
class Tier:
    """One rollup grain.

    tag:       the time_period value stored with the rows ('1M' is month, '1m' minute).
    unit:      the calendar unit its buckets are floored to.
    child:     the tag of the tier it is rolled up from (None for raw samples).
    slots:     fixed number of child slots the stored average divides by; None for months,
               whose divisor is the number of days in the month.
    minutes:   minutes per bucket for the closed-form average; None for months and years.
    folder:    spelled-out partition value in the store (tags collide on case-insensitive
               file systems, and a lone '1d' directory would be inferred as a number).
    """

    tag: str
    unit: str
    child: str | None
    slots: int | None
    minutes: int | None
    folder: str


HOUR = Tier("1h", "hour", None, 60, 60, "hour")
DAY = Tier("1d", "day", "1h", 24, 1440, "day")
WEEK = Tier("1w", "week", "1d", 7, 10080, "week")
MONTH = Tier("1M", "month", "1d", None, None, "month")
YEAR = Tier("1Y", "year", "1M", 12, None, "year")

TIERS = (HOUR, DAY, WEEK, MONTH, YEAR)
TIER_BY_TAG = {t.tag: t for t in TIERS}
