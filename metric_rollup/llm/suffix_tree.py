"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts, the last words before a word. A context becomes a state if its next words
diverge from what the next shorter state expects: each occurrence is predicted from all the others, and
the context has to win. A state's chances are smoothed by those of the shorter state, down to the counts
of single words. Every word is scored by the longest state that fits the words before it.

The tree grows with the corpus, so no task holds it. Texts are packed into blocks of word numbers, which
are written once, bucketed by block. In each pass a block asks for the corpus totals of its own distinct
word runs; the runs of all blocks meet by hash, are summed, and each block gets its answers back, bucketed
alike. A context is followed further only where it was seen LEAST times, and a block doesn't ask about a run
that holds a shorter one which no other block has: its own count is the total. So the pairs of blocks and hash
ranges are as many as the parts of any shuffle of this size, and texts never move.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_rollup.llm.blocks import (
    BLOCK_BYTES, HASH_BITS, Ask, Codes, answered, block_count, block_rows, bucketed, distinct, packed, replay, unpacked,
)
from metric_rollup.llm.frames import documents, slices, take
from metric_rollup.session import materialize

#: Words of the longest contexts.
DEPTH = 2
#: Times that a context has to be seen in the texts learnt from.
LEAST = 2
#: A state seen n times counts the shorter state's chances like n ** SMOOTHING occurrences.
SMOOTHING = 0.9

BLOCK = "block long, ids array<long>, held array<boolean>, sizes array<int>, words binary, codes binary"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as word numbers. Each text ends with a word of its own, a space."""
    first = TaskContext.get().partitionId() << 32
    ids, held, texts, codes, size = [], [], [], Codes({b" ": 0}), 0

    def block() -> pa.RecordBatch:
        words = np.array([xxhash.xxh3_64_intdigest(w) >> 64 - HASH_BITS for w in codes])
        row = (first, ids, held, list(map(len, texts)), words.tobytes(), packed(np.concatenate(texts)))
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["block", "ids", "held", "sizes", "words", "codes"])

    for batch in batches:
        done = 0
        for part in slices(batch.column(2)):
            ids += batch.column(0)[done:done + len(part)].to_pylist()
            held += batch.column(1)[done:done + len(part)].to_pylist()
            done += len(part)
            for text in part:
                words = text.lower().split()
                texts.append(np.fromiter(map(codes.__getitem__, words + [b" "]), np.uint32, len(words) + 1))
                size += len(text)
            if size >= BLOCK_BYTES:
                yield block()
                first += 1
                ids, held, texts, codes, size = [], [], [], Codes({b" ": 0}), 0
    if ids:
        yield block()


def _longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of each run with one more word."""
    x = (run.view(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _completed(counts: np.ndarray, only: np.ndarray, answer: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The answer for all keys: those that only this block has weren't asked, and their counts are the totals."""
    whole = counts.astype(np.int64), np.ones(len(counts), bool), only.copy()
    for mine, told in zip(whole, answer):
        mine[~only] = told
    return whole


def _score_block(words: np.ndarray, codes: np.ndarray, place: np.ndarray, learnt: np.ndarray, tokens: int, known: int) -> Generator[list[Ask], list, tuple]:
    """Chances of all words of a block, first by single counts, then by the tree; and their counts.

    Yields what it must know, and is sent the totals, whether this block is the one to speak for a key, and
    whether it is the only one that has it.
    """
    # Runs of one word, then of one more each time: their hashes, and which run ends at each place.
    runs, _, rank = distinct(words)
    run_at = rank[codes]
    asks, ends = [(runs, np.bincount(run_at, learnt, len(runs)), "sum")], np.flatnonzero(place)
    only = np.zeros(len(runs), bool)
    for depth in range(1, DEPTH + 1):
        context = run_at[ends - 1]
        longer, one, longer_at = distinct(_longer(runs[context], words[codes[ends]]))
        counts, before = np.bincount(longer_at, learnt[ends], len(longer)), run_at[ends[one]]
        here = only[context[one]] | (before >= 0) & only[before]
        told = yield [*asks, (longer[~here], counts[~here], "sum")]
        if depth == 1:
            seen, _, only = told[0]
            single = seen[run_at]
            base = (single + 1) / (tokens + known + 1)
            chance = base.copy()
        else:
            smooth(told[0][0])
        total, speaks, here = _completed(counts, here, told[-1])
        weight = seen**SMOOTHING
        asked = np.zeros(len(runs), bool)
        asked[context] = True
        asked &= seen >= LEAST

        def gains(one=one, ends=ends, context=context, total=total, speaks=speaks, asked=asked, seen=seen, weight=weight) -> np.ndarray:
            spoken = speaks & (total > 0)
            mine = one[spoken]
            n, c, w, p = total[spoken], seen[context[mine]], weight[context[mine]], chance[ends[mine]]
            # Each of n occurrences, predicted from the n - 1 others among c - 1.
            gain = n * np.log((n - 1 + w * p) / ((c - 1 + w) * p))
            return np.rint(100 * np.bincount(context[mine], gain, len(asked))[asked])

        def smooth(wins: np.ndarray, ends=ends, context=context, longer_at=longer_at, total=total, asked=asked, seen=seen, weight=weight) -> None:
            state = np.zeros(len(asked), bool)
            state[asked] = wins > 0
            used = state[context]
            at, c, w = ends[used], seen[context[used]], weight[context[used]]
            chance[at] = (total[longer_at[used]] + w * chance[at]) / (c + w)

        asks = [(runs[asked], gains, "vote")]
        run_at = np.full(len(codes), -1)
        run_at[ends] = longer_at
        runs, seen, only = longer, total, here
        ends = 1 + np.flatnonzero((place[1:] > depth) & (run_at[:-1] >= 0) & (seen[run_at[:-1]] >= LEAST if len(seen) else False))
    smooth((yield asks)[0][0])
    return base, chance, single


def _steps(block: dict, tokens: int = 0, known: int = 0) -> Generator[list[Ask], list, tuple]:
    sizes, codes = np.array(block["sizes"]), unpacked(block["codes"])
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    learnt = np.repeat(~np.array(block["held"]), sizes).astype(float)
    return _score_block(np.frombuffer(block["words"], np.int64), codes, place, learnt, tokens, known)


def _scoring(tokens: int, known: int) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in block_rows(batches):
            base, chance, single = replay(_steps(block, tokens, known), block)[1]
            sizes = np.array(block["sizes"])
            sums = [np.add.reduceat(x, np.cumsum(sizes) - sizes) for x in ((single > 0).astype(np.int64), np.log10(base), np.log10(chance))]
            columns = [pa.array(block["ids"], pa.int64()), block["held"], sizes.astype(np.int64), sums[0], np.full(len(sizes), tokens), *sums[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in SCORED.split(", ")])

    return score


def score_texts(docs: DataFrame, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Log10 probability of every text, by single words and by the suffix tree.

    Words are parted by white space, without regard to the case of A to Z, and each text has an end as its
    last word. The tree learns from all documents but those whose doc_id has the CRC-32 `held_out` modulo
    `parts`; a null doc_id is learnt from. Returns doc_id, held_out, n_tokens, n_known (words that are
    in the texts learnt from), train_tokens (all words of those), base_score and score. A null text counts
    as empty, repeated rows are scored and learnt from each, and an empty table gives no rows.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))
    texts = take(docs, "doc_id", "text").select("doc_id", held.alias("held"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    buckets, tokens, known = block_count(texts), 0, 0
    with ExitStack() as tables:
        blocks = tables.enter_context(bucketed(texts.mapInArrow(_pack, BLOCK), buckets))
        for turn in range(DEPTH + 1):
            blocks, told = answered(blocks, partial(_steps, tokens=tokens, known=known), turn, buckets, tables)
            if turn == 0:
                known, tokens = (x or 0 for x in told.agg(F.sum("distinct"), F.sum("sum")).first())
        return materialize(blocks.mapInArrow(_scoring(tokens, known), SCORED), "scores")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learnt from six sevenths of them."""
    return score_texts(documents(spark, tables_dir))
