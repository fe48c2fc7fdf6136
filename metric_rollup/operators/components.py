"""Connected components of an undirected graph, in rounds that grow with the logarithm of its size.

Alternates two steps until the edges stop changing. The large step links every larger neighbour
of a node to the node's smallest neighbour; the small step does the same for its smaller
neighbours. Both keep the components as they are and end with every node linked straight to the
smallest node of its component. A step is a min-aggregate, combined before the shuffle, and a
join, so that a node with very many edges is never gathered into one task; adaptive execution
splits its partition of the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.session import new_work_dir, remove_created


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of an edge with the smallest node of its component.

    `edges` has two columns of one ordered type, whatever their names; direction, repeats, loops
    and edges with a null end don't matter. Returns (node, component), one row per node that has
    an edge to another node; an isolated node is its own component and has no row.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    seen, turn = None, 0
    while True:
        path = f"{work}/{turn}"
        (links if turn else links.distinct()).write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if turn:
            remove_created(spark, f"{work}/{turn - 1}")
        if state == seen:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct()
            )
        seen, turn = state, turn + 1
        links = _small_step(_large_step(links))


def _large_step(links: DataFrame) -> DataFrame:
    """(u, v) with u > v: link u to the smallest neighbour of v, or to v if none is smaller."""
    smallest = (
        links.select(F.col("u").alias("n"), F.col("v").alias("m"))
        .union(links.select("v", "v"))
        .groupBy("n").agg(F.min("m").alias("m"))
    )
    return links.join(smallest, F.col("v") == F.col("n")).select("u", F.col("m").alias("v")).distinct()


def _small_step(links: DataFrame) -> DataFrame:
    """Link u and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m"))
    others = links.join(smallest, F.col("u") == F.col("n")).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.union(smallest).distinct()
