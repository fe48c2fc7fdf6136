"""Small helpers that the corpus operators share."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that a task turns into Python objects at once; documents are never cut.
SLICE_BYTES = 1 << 20
#: Bytes of rows that go to a Python worker at once.
BATCH_BYTES = 2 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound by bytes what an executor and its Python workers exchange at once.

    Spark counts rows by default, and thousands of long texts weigh much. A bound that the session
    sets already stays. The setting holds for the rest of the session.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, BATCH_BYTES)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """The same rows with columns named by place, and those columns by their old, exact names.

    So names that differ by case alone, repeat each other or look like an operator's own can't get
    in the way. Of repeated names the first counts. `toDF(*df.columns)` gives the names back.
    """
    rows = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    return rows, {name: F.col(f"c{i}") for i, name in reversed(list(enumerate(df.columns)))}


def take(df: DataFrame, *names: str) -> DataFrame:
    """The named columns only, matched by exact name."""
    rows, column = numbered(df)
    return rows.select(*[column[n].alias(n) for n in names])


@contextmanager
def uncollected() -> Iterator[None]:
    """No garbage collection in the block: millions of small lists without cycles would set it off."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def slices(texts: pa.Array) -> Iterator[list]:
    """The values of a string or binary array as lists of about SLICE_BYTES each, in order."""
    start, size = 0, 0
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for i, length in enumerate(lengths):
        if size and size + length > SLICE_BYTES:
            yield texts[start:i].to_pylist()
            start, size = i, 0
        size += length
    if start < len(texts):
        yield texts[start:].to_pylist()


def keep_only(docs: DataFrame, kept: DataFrame, mark: Callable[[Column], Column]) -> DataFrame:
    """One row of `docs` for each doc_id and mark of its text in the two columns of `kept`.

    Null is a doc_id like any other.
    """
    rows, column = numbered(docs)
    marked = rows.withColumn("id", column["doc_id"]).withColumn("mark", mark(column["text"]))
    wanted = kept.toDF("kept_id", "kept_mark").distinct()
    found = marked.join(wanted, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("mark") == F.col("kept_mark")), "left_semi")
    return found.dropDuplicates(["id", "mark"]).select(rows.columns).toDF(*docs.columns)
