"""Near-duplicate texts by SimHash, found through one-wildcard variants of fingerprint segments.

Two fingerprints that differ in at most 4 bits, cut into 3 segments, have a segment that differs in
at most one bit. Every fingerprint is indexed under each segment with each of its bits left out in
turn, 64 keys in all, so any such pair meets under an equal key, where its distance is verified.
Under a key, only as many links are kept as hold the linked fingerprints together; connected
components then give each document its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_rollup.llm.frames import documents, take
from metric_rollup.operators.components import connected_components
from metric_rollup.session import materialize

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 15
#: Join keys that the fingerprints of one component are dealt over.
PARTS = 32
#: Groups up to this size are compared row by row in one sweep over many keys.
SMALL = 16


def fingerprint_of(text: bytes, words: int) -> int:
    """SimHash of a UTF-8 text over shingles of so many words, A-Z in lower case."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)) + 1) - 1
    width = min(words, len(found))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(found) - width + 1]
    counts, n = np.zeros(64, dtype=np.int64), len(starts)
    for at in range(0, n, BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at + width - 1:at + width - 1 + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 4) -> Column:
    """The SimHash of each text as a long, its 64 bits as they are; null counts as empty."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [fingerprint_of(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch]
            yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return simhash(text.cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """First bit and end of the segments, one of which differs in one bit at most."""
    if not 2 <= distance < 64:
        raise ValueError("the distance must be from 2 to 63 bits")
    edges = np.linspace(0, 64, distance // 2 + 2).astype(int).tolist()
    return list(zip(edges, edges[1:]))


def segment_keys(prints: np.ndarray, distance: int) -> np.ndarray:
    """Each fingerprint's keys, one for each of its 64 bits: the bit's segment without that bit."""
    keys = np.empty((len(prints), 64), dtype=np.uint64)
    for start, end in _segments(distance):
        segment = (prints >> np.uint64(start)) & np.uint64((1 << (end - start)) - 1)
        for bit in range(start, end):
            keys[:, bit] = (segment & ~np.uint64(1 << (bit - start))) | np.uint64(bit << 32)
    return keys


def _linked(a: np.ndarray, b: np.ndarray, bit: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are near enough and meet under the key of this bit first.

    A pair meets under many keys; each takes it only if it is the pair's first.
    """
    differing = a ^ b
    first = np.full(differing.shape, 64)
    for start, end in reversed(_segments(distance)):
        inside = (differing >> np.uint64(start)) & np.uint64((1 << (end - start)) - 1)
        one = np.bitwise_count(inside - np.uint64(1))  # the place of the only set bit
        first = np.where(np.bitwise_count(inside) > 1, first, start + np.where(inside == 0, 0, one))
    return (np.bitwise_count(differing) <= distance) & (first == bit)


def _forest(prints: np.ndarray, bit: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what is linked under one key, at most one per fingerprint.

    Each fingerprint reached is compared only with those not reached yet; among many near copies
    these are soon few.
    """
    links, left = [], prints
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = _linked(left, queue[-1], bit, distance)
            found, left = left[near], left[~near]
            links.append((np.full(len(found), queue.pop()), found))
            queue += list(found)
    return tuple(np.concatenate(x) if x else prints[:0] for x in zip(*links)) if links else (prints[:0], prints[:0])


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of each key; equal keys stand together."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    bits = (keys >> np.uint64(32)).astype(np.int64)
    left_of_key = np.repeat(starts + sizes, sizes) - np.arange(len(keys))
    left_of_key[np.repeat(sizes > SMALL, sizes)] = 0
    ends = [_forest(prints[s:s + n], bits[s], distance) for s, n in zip(starts[sizes > SMALL], sizes[sizes > SMALL])]
    for step in range(1, SMALL):
        a = np.flatnonzero(left_of_key > step)
        near = a[_linked(prints[a], prints[a + step], bits[a], distance)]
        ends.append((prints[near], prints[near + step]))
    return tuple(np.concatenate(x) for x in zip(*ends))


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within so many bits, directly or by a chain.

    `prints` has one column of distinct longs. Under one key lie at most a few million distinct
    fingerprints, since near copies of one text differ in a few bits only; a task holds one key's
    fingerprints, 8 bytes each, at a time.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            keys = segment_keys(own, distance).ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(own, 64).view(np.int64))], ["key", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = [], []
        for batch in batches:
            k, p = (c.to_numpy().view(np.uint64) for c in batch.columns)
            whole = int(np.searchsorted(k, k[-1])) if len(k) else 0  # the last key may go on
            keys.append(k[:whole] if whole else k)
            prints.append(p[:whole] if whole else p)
            if whole:
                yield _batch(*_links(np.concatenate(keys), np.concatenate(prints), distance))
                keys, prints = [k[whole:]], [p[whole:]]
        if keys:
            yield _batch(*_links(np.concatenate(keys), np.concatenate(prints), distance))

    keyed = prints.mapInArrow(index, "key long, print long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])


def fingerprint(text: Column, words: int = 4) -> Column:
    """The fingerprint of a text as 16 hex digits."""
    return _digits(fingerprints(text, words))


def _digits(print_: Column) -> Column:
    return F.lower(F.lpad(F.hex(print_), 16, "0"))


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """The group of near-duplicates of each document, one row per row of `docs`.

    Returns doc_id, fingerprint (16 hex digits) and component_id: the smallest doc_id that can be
    reached over fingerprints that differ in at most `distance` bits. A text without words, or
    null, has fingerprint zero and is linked like any other. Equal fingerprints are one node, so
    exact copies cost nothing more.
    """
    prints = materialize(
        take(docs, "doc_id", "text").select("doc_id", fingerprints(F.col("text"), words).alias("print")), "simhash"
    )
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("lowest"))
    joined = connected_components(near_links(nodes.select("print"), distance))
    # A component may hold most fingerprints, and most others have none: both are spread by `part`.
    spread = F.xxhash64("print")
    groups = nodes.join(joined, F.col("print") == F.col("node"), "left").select(
        "print", "lowest", "component",
        F.when(F.col("component").isNull(), spread).otherwise(F.pmod(spread, F.lit(PARTS))).alias("part"),
    )
    found = groups.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("lowest").alias("component_id"))
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    of_print = groups.join(found, ["component", "part"], "left").select(
        "print", F.coalesce("component_id", "lowest").alias("component_id")
    )
    return prints.join(of_print, "print").select(
        "doc_id", _digits(F.col("print")).alias("fingerprint"), "component_id"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents: 4-word shingles, at most 4 differing bits."""
    return near_duplicates(documents(spark, tables_dir), words=4, distance=4)
