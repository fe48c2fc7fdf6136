"""Readers for the monitoring tables, always with a declared schema (never inferred).

Parquet is the default format. Any other Spark source works through `fmt` and `options`; a
Cassandra keyspace, for instance, is `fmt="org.apache.spark.sql.cassandra"` with
`options={"keyspace": ..., "table": ...}`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.schema import SCHEMAS
from metric_rollup.session import use_utc


def read_table(
    spark: SparkSession,
    path: str | None,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one table and bind its columns by name to the declared types."""
    reader = spark.read.schema(schema).format(fmt)
    if options:
        reader = reader.options(**options)
    df = reader.load(path) if path is not None else reader.load()
    return conform_schema(df, schema)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types (ANSI casts)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Tables:
    """The monitoring tables of one folder, `<root>/<name>.parquet` by default."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", suffix: str = ".parquet"):
        use_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), SCHEMAS[name], self.fmt)

    def raw(self) -> DataFrame:
        return self.read("raw_data")

    def aggregates(self) -> DataFrame:
        return self.read("aggregated_data")

    def projects(self) -> DataFrame:
        return self.read("projects")

    def instances(self) -> DataFrame:
        return self.read("instances")

    def parameters(self) -> DataFrame:
        return self.read("parameters")

    def project_updates(self) -> DataFrame:
        return self.read("project_updates")
