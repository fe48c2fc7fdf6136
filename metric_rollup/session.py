"""Session settings the jobs depend on, and where jobs keep the tables they write.

All calendar buckets are UTC. Spark resolves the time zone of `date_trunc` and friends when a
DataFrame is analysed, so every job calls `use_utc` before it builds its plan.

Stores written by a job live under the shared folder that the cluster names in
`spark.checkpoint.dir`; executors can be lost at any time, so nothing is kept on one machine.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Make calendar arithmetic of the session UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir` (or set with `setCheckpointDir`).

    A session that names none gets a subfolder of `spark.sql.warehouse.dir`, which executors
    share as well.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the written table instead of recomputing
    from inputs that may have been replaced since. Parquet is columnar and compressed, so this
    is cheaper than `DataFrame.checkpoint()`, which stores serialised rows.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/metric_rollup/{name}-{uuid.uuid4().hex}"


@contextmanager
def staged(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """Like `materialize`, for a table needed only inside the block: the folder this call
    created is removed when the block ends (after the writes that read it have committed)."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        remove_created(spark, path)


@contextmanager
def exchanges_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes in the block delete what they shuffled as soon as they end.

    Spark keeps it until the driver happens to collect garbage, so a job of many large steps would hold the
    shuffles of all of them on disk. The session's own setting holds again after the block.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder; the folder above the new name is made if need be."""
    jvm = spark.sparkContext._jvm
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, to))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.rename(source, target):
        raise OSError(f"{path} can't be renamed to {to}")


def remove_created(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the current run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
