"""Mix sources to target weights by Poisson replication.

A source whose target size is r times its own gets r copies of each document on average: the number
of copies is read off the Poisson distribution with mean r at a point hashed from the doc_id. So
every document is decided alone, a rerun decides alike, and no source is ever gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.llm.frames import documents, numbered, take
from metric_rollup.session import materialize

#: Most sources whose rates are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 50_000


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(means: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The cumulative Poisson distribution of each mean, as far as a double can tell it from 1.

    The inverse at a point u is the number of steps at or below u.
    """
    for batch in means:
        found = []
        for mean in batch.to_pylist():
            k = np.arange(1, int(mean + 12 * np.sqrt(mean) + 40))
            logs = np.concatenate([[0.0], np.cumsum(np.log(mean / k))]) - mean if mean > 0 else np.zeros(1)
            found.append(np.minimum(np.cumsum(np.exp(logs)), 1.0))
        yield pa.array(found, pa.list_(pa.float64()))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, repeat: float = 1.0) -> DataFrame:
    """(source, size, rate): how often each source's documents are wanted on average.

    The mix has `repeat` times the characters of `docs`, split among the sources in proportion to
    `weights` (source, weight), where a source without a positive weight gets none; or without
    weights, to each source's size to the power `exponent`, which lifts small sources.
    """
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double")  # one more for the document's end
    sizes = take(docs, "source", "text").groupBy("source").agg(size.alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        given = take(weights, "source", "weight").groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "size", F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).cast("double").alias("weight")
        )
    sizes = materialize(sizes, "source-sizes")
    total, weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    return sizes.select("source", "size", (F.col("weight") * (repeat * (total or 0) / (weight or 1.0)) / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, exponent: float = 0.5, repeat: float = 1.0, seed: int = 0
) -> DataFrame:
    """The documents in random order, each as often as its source's rate asks for.

    Returns the columns of `docs`; copies are equal rows. Null is a source like any other. Rows
    with a repeated doc_id are copied equally often. See `source_rates` for the other arguments.
    """
    rates = materialize(source_rates(docs, weights, exponent, repeat).select(
        F.col("source").alias("_source"), poisson_steps("rate").alias("_steps")
    ), "source-rates")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows, column = numbered(docs)
    point = F.shiftrightunsigned(F.xxhash64(column["doc_id"], F.lit(f"copies {seed}")), 11) * F.lit(2.0**-53)
    copies = F.size(F.filter("_steps", lambda step: step <= point))
    copied = rows.join(rates, column["source"].eqNullSafe(F.col("_source"))).select(
        *rows.columns, F.posexplode(F.array_repeat(F.lit(0), copies)).alias("_copy", "_zero")
    )
    place = F.xxhash64(column["doc_id"], "_copy", F.lit(f"order {seed}"))
    shuffled = copied.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
    return shuffled.select(*rows.columns).toDF(*docs.columns)


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that a source counts by the square root of its size; same total size."""
    return mix_sources(documents(spark, tables_dir))
