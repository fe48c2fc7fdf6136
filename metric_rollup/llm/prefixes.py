"""The tree of turns that conversations begin with, and what each branch holds.

Conversations that begin with the same turns share a path from the root. Totals over subtrees come from
parallel tree contraction: each round rakes all leaves into their parents and cuts about a quarter of the
nodes with one child out of their chains, so that a tree of any shape and depth is gone after a few
rounds. The rounds are then read back from the last to the first, which gives every node its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_rollup.llm.frames import take
from metric_rollup.llm.hashing import row_digests
from metric_rollup.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
VISIT = "conv_id long, depth long, node binary, parent binary, words long, ends boolean"
NAMES = ["conv_id", "depth", "node", "parent", "words", "ends"]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each turn leads to; a conversation's turns come together and in order."""
    conversation, node, depth = None, b"", 0
    for batch in batches:
        found = []
        for owner, turn, words, place, turns in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 1:
                conversation, node, depth = owner, b"", 0
            parent, depth = node, depth + 1
            node = hashlib.blake2b(parent + turn.encode(), digest_size=16).digest()
            found.append((conversation, depth, node, parent, words, place == turns))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], NAMES)


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and node that it passes, the root included."""
    rows = take(turns, "conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    small = rows.select(
        "conv_id", "turn", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")).alias("same"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    in_order = "partition by conv_id order by turn asc nulls first, same"
    placed = small.select(
        "conv_id", "same", "words", F.expr(f"row_number() over ({in_order})").alias("place"),
        F.expr("count(*) over (partition by conv_id)").alias("turns"),
    )
    below = placed.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_paths, VISIT)
    begun = small.select(F.col("conv_id").alias("begun")).distinct()
    ids = take(conversations, "conv_id").distinct().join(begun, F.col("conv_id").eqNullSafe(F.col("begun")), "left")
    root = ids.select(
        "conv_id", F.lit(0).cast("long"), F.lit(b""), F.lit(None).cast("binary"), F.lit(0).cast("long"), F.col("begun").isNull(),
    )
    return root.toDF(*NAMES).union(below)


def _coin(node: Column, turn: int) -> Column:
    return F.xxhash64(node, F.lit(turn)) % 2 == 0


def subtree_totals(tree: DataFrame, *values: str) -> DataFrame:
    """Sum `values` over the subtree of every node, the node included.

    `tree` has node, parent (null at a root) and whole-number values. Returns node and the sums.
    """
    children = tree.groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n"), F.min("node").alias("child"))
    alive = tree.join(children, F.col("node") == F.col("above"), "left").select(
        "node", "parent", F.coalesce("n", F.lit(0)).alias("n"), "child",
        F.array(*values).alias("own"), F.array(*[F.lit(0).cast("long") for _ in values]).alias("passed"),
    )

    def added(a: Column | str, b: Column | str) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    rounds = []
    while not (alive := materialize(alive, "tree")).isEmpty() or not rounds:
        turn = len(rounds)
        # Of two neighbours in a chain one at most is cut, as the coins of both have to differ.
        cut = F.col("parent").isNotNull() & (F.col("n") == 1) & _coin(F.col("node"), turn) & ~_coin(F.col("child"), turn)
        gaps = alive.where(cut).select(
            F.col("child").alias("below"), F.col("node").alias("gone"), F.col("parent").alias("over"), added("own", "passed").alias("extra"), F.col("own").alias("gone_own"),
        )
        moved = alive.where(~F.coalesce(cut, F.lit(False))).join(gaps, F.col("node") == F.col("below"), "left").select(
            "node", "n", "child", "own", F.coalesce("over", "parent").alias("parent"), "gone",
            # What the node cut out holds beside this one's total, and what goes up with that total.
            added("passed", "gone_own").alias("beside"),
            F.when(F.col("gone").isNull(), F.col("passed")).otherwise(added("passed", "extra")).alias("passed"),
        )
        moved = materialize(moved.withColumn("raked", (F.col("n") == 0) & F.col("gone").isNull()), "moved")
        rounds.append(moved)
        sums = [F.sum(F.when(F.col("raked"), F.col("own")[i] + F.col("passed")[i]).otherwise(0)) for i in range(len(values))]
        below = moved.where("parent is not null").groupBy(F.col("parent").alias("above")).agg(
            F.count_if(~F.col("raked")).alias("left"), F.min(F.when(~F.col("raked"), F.col("node"))).alias("heir"), F.array(*sums).alias("gain"),
        )
        alive = moved.where(~F.col("raked")).join(below, F.col("node") == F.col("above"), "left").select(
            "node", "parent", F.coalesce("left", F.lit(0)).alias("n"), F.col("heir").alias("child"),
            F.when(F.col("gain").isNull(), F.col("own")).otherwise(added("own", "gain")).alias("own"), "passed",
        )
    totals = None
    for moved in reversed(rounds):
        if totals is None:
            known = moved.withColumn("total", F.col("own"))
        else:
            later = totals.toDF("known", "found")
            known = moved.join(later, F.col("node") == F.col("known"), "left").withColumn("total", F.coalesce("found", "own"))
        both = F.array(F.struct("node", "total"), F.struct(F.col("gone").alias("node"), added("total", "beside").alias("total")))
        totals = known.select(F.inline(F.filter(both, lambda x: x["node"].isNotNull())))
    return totals.select("node", *[F.col("total")[i].alias(name) for i, name in enumerate(values)])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of a conversation as a node of a tree.

    `turns` has conv_id, turn, role and text; turns come in order of `turn`, nulls first and ties by a
    digest of role and text. Null roles and texts are empty. `conversations` may name further conv_ids,
    of conversations without turns.

    Returns per node: conv_id, the smallest that begins so; depth in turns; parent_conv_id, the parent's
    conv_id; n_convs that begin so; n_children; n_leaves, the nodes without children in its subtree;
    saved_tokens, the words that need no second reading if each node of the subtree is read once; and
    ends_sha256, of the sorted conv_ids that end there, joined by commas. An empty table has no nodes.
    """
    visits = materialize(paths(turns, turns if conversations is None else conversations), "visits")
    nodes = visits.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"),
    )
    nodes = materialize(nodes, "nodes")
    ended = visits.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ended = row_digests(ended.withColumn("conv_id", F.col("conv_id").cast("string")), ",").toDF("ended", "ends_sha256")
    children = nodes.groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, F.col("node") == F.col("above"), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    leaf, saved = F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    totals = subtree_totals(known.select("node", "parent", leaf.alias("n_leaves"), saved.alias("saved_tokens")), "n_leaves", "saved_tokens")
    parents = nodes.select(F.col("node").alias("over"), F.col("conv_id").alias("parent_conv_id"))
    told = known.join(totals, "node").join(ended, F.col("node") == F.col("ended"), "left").join(parents, F.col("parent") == F.col("over"), "left")
    return told.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
