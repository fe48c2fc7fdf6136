"""Blocks of texts that ask for totals over the corpus.

Texts are packed into blocks of a few megabytes, one row each, and written once, bucketed by block. In each
pass a block asks about its own distinct hashes; those of all blocks meet by ranges of hashes, and each
block gets its answers back, bucketed alike, so that texts never move. What a block does is a generator
that yields what it asks and is sent the answers; a pass goes through it as far as answers reach.

A hash that is everywhere comes once from each block, so no key makes a range large. Blocks and ranges
have pairs like the parts of any shuffle of this size.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Generator, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.session import exchanges_dropped, new_work_dir, remove_created

#: Text bytes of a block, and blocks' worth of hashes that meet in one group.
BLOCK_BYTES = 4 << 20
BLOCKS_A_RANGE = 4
#: Bits of a hash. Of 10 billion distinct hashes about one in 7 million is shared.
HASH_BITS = 56
#: Packs bytes by how often each occurs, which the codecs of shuffles don't by default.
ZSTD = pa.Codec("zstd", compression_level=1)

ASKED = "block long, ask int, range int, how string, keys binary, counts binary"
TOLD = "block long, ask int, range int, totals binary, distinct long, sum long"

#: Distinct hashes in order, this block's number for each, and what becomes of the numbers of all blocks:
#: "sum"; "vote", whether the sum is positive; or "least", whether another block has a smaller number.
#: Numbers that take long may come as a function: it isn't called where the answer is there already.
Ask = tuple[np.ndarray, np.ndarray | Callable[[], np.ndarray], str]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, all first bytes together, then all second ones, as far as any is filled; compressed."""
    numbers = numbers.astype(np.int64)
    folded = (numbers << 1 ^ numbers >> 63).view(np.uint64)  # small negative numbers stay short
    width = max(1, (int(folded.max(initial=0)).bit_length() + 7) // 8)
    planes = folded.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return struct.pack("<BQ", width, len(numbers)) + ZSTD.compress(planes, asbytes=True)


def unpacked(packed: bytes) -> np.ndarray:
    width, count = struct.unpack_from("<BQ", packed)
    planes = ZSTD.decompress(memoryview(packed)[9:], width * count)
    whole = np.zeros((count, 8), np.uint8)
    whole[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, count).T
    folded = whole.view(np.int64).ravel()
    return (folded >> 1 & (1 << 63) - 1) ^ -(folded & 1)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place where each stands, and the number of the key at each place."""
    order = np.argsort(keys)
    found = keys[order]
    new = np.concatenate([np.ones(min(1, len(keys)), bool), found[1:] != found[:-1]])
    of = np.empty(len(keys), np.int64)
    of[order] = np.cumsum(new) - 1
    return found[new], order[new], of


class Codes(dict):
    """Numbers words in the order they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def block_count(texts: DataFrame) -> int:
    """How many blocks the `text` column makes, to bucket them by."""
    return min(1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES, 10_000)


def replay(steps: Generator[list[Ask], list, tuple], block: dict) -> tuple[list[Ask] | None, tuple | None]:
    """Go through a block as far as the answers in its row reach: what it asks next, or the result."""
    try:
        asks = next(steps)
        for name in sorted(n for n in block if n.startswith("told")):
            parts: list[list] = [[np.zeros(0, np.int64)] for _ in asks]
            for part in sorted(block[name], key=lambda p: (p["ask"], p["range"])):
                parts[part["ask"]].append(unpacked(part["totals"]))
            asks = steps.send([(x >> 2, x & 1 > 0, x & 2 > 0) for x in map(np.concatenate, parts)])
        return asks, None
    except StopIteration as end:
        return None, end.value


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _asking(steps: Callable[[dict], Generator], ranges: int) -> Callable:
    """What each block has to know next, cut by ranges of the hashes."""
    cuts = np.array([(r << HASH_BITS) // ranges for r in range(1, ranges)], dtype=np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_rows(batches):
            rows = []
            for number, (keys, counts, how) in enumerate(replay(steps(block), block)[0]):
                counts = counts() if callable(counts) else counts
                ends = [0, *np.searchsorted(keys, cuts).tolist(), len(keys)]
                for r, (a, b) in enumerate(zip(ends, ends[1:])):
                    if a < b:
                        rows.append((block["block"], number, r, how, packed(np.diff(keys[a:b], prepend=0)), packed(counts[a:b])))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "ask", "range", "how", "keys", "counts"])

    return ask


def _meet(asked: pa.Table) -> pa.Table:
    """Answers for all keys in a range of hashes.

    Their lowest bit tells that a block speaks for the key, which one of those that ask for it does, and the
    next one that no other block asks for it.
    """
    asked = asked.sort_by("block")  # a repeated task must choose the same blocks
    parts, how = [np.cumsum(unpacked(k)) for k in asked["keys"].to_pylist()], asked["how"][0].as_py()
    counts = np.concatenate([unpacked(c) for c in asked["counts"].to_pylist()])
    keys, one, of = distinct(np.concatenate(parts))
    if how == "least":
        totals = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(totals, of, counts)
        answers = 4 * (totals[of] < counts)
    else:
        totals = np.bincount(of, counts, len(keys)).astype(np.int64)
        answers = 4 * (totals > 0 if how == "vote" else totals)[of]
    answers += 2 * (np.bincount(of) == 1)[of]
    answers[one] += 1
    ends = np.cumsum(list(map(len, parts))).tolist()
    planes = [packed(answers[a:b]) for a, b in zip([0, *ends], ends)]
    once, total = [1] + [0] * (len(parts) - 1), int(totals.sum()) if how == "sum" else 0
    columns = [asked["block"], asked["ask"], asked["range"], planes, [int((totals > 0).sum()) * i for i in once], [total * i for i in once]]
    return pa.table(dict(zip(["block", "ask", "range", "totals", "distinct", "sum"], columns)))


def answered(blocks: DataFrame, steps: Callable[[dict], Generator], turn: int, buckets: int, tables: ExitStack) -> tuple[DataFrame, DataFrame]:
    """The blocks with one more turn of answers, and a table with totals of the turn's first question.

    Its columns `distinct` and `sum` add up to the number of keys with a positive total, and to all totals.
    """
    asked = blocks.mapInArrow(_asking(steps, 1 + buckets // BLOCKS_A_RANGE), ASKED)
    answers = asked.groupBy("ask", "range").applyInArrow(_meet, TOLD).groupBy("block").agg(
        F.collect_list(F.struct("ask", "range", "totals")).alias(f"told{turn}"),
        *[F.sum(F.when(F.col("ask") == 0, F.col(c))).alias(c) for c in ("distinct", "sum")],
    )
    told = tables.enter_context(bucketed(answers, buckets))
    both = blocks.join(told.drop("distinct", "sum"), "block", "left")
    return both.withColumn(f"told{turn}", F.coalesce(f"told{turn}", F.array())), told


@contextmanager
def bucketed(rows: DataFrame, buckets: int) -> Iterator[DataFrame]:
    """Rows written in buckets by block, so that joining them by block moves none.

    What the write shuffled goes when it ends, so the disk holds the exchange of one pass at a time.
    """
    spark, name = rows.sparkSession, f"blocks_{uuid.uuid4().hex}"
    path = new_work_dir(spark, "blocks")
    with exchanges_dropped(spark):
        rows.write.bucketBy(buckets, "block").option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"drop table {name}")
        remove_created(spark, path)
