"""Remove passages that an earlier document has already.

A passage is repeated if each run of SPAN_WORDS words in it is, without regard to case, white space
and punctuation; so no word goes that wasn't compared. The document with the smallest doc_id keeps
a passage; it is cut out of the others, and its offsets stay on record. A line that is the same as one
before, but for case and white space, goes at any length. In scripts without spaces each character counts
as a word.

To compare all runs of all texts would take a hash per word. So each text first gives a few short
runs as anchors, chosen by their hashes alone: of the short runs within SPAN_WORDS words the one with
the smallest hash. Texts that share a long run thus share an anchor in it, and only the long runs
around repeated anchors are compared. Texts stay in blocks that ask the corpus about their hashes.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metric_rollup.llm.blocks import BLOCK_BYTES, HASH_BITS, Ask, Codes, answered, block_count, block_rows, bucketed, distinct, packed, replay, unpacked
from metric_rollup.llm.frames import documents, slices, take
from metric_rollup.session import materialize

#: Words that a removed passage has at least.
SPAN_WORDS = 20
#: Words of an anchor.
ANCHOR_WORDS = 8
#: Anchors that may start within a run of SPAN_WORDS words.
CHOICES = SPAN_WORDS - ANCHOR_WORDS + 1
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))
#: Thai to Tibetan, Burmese, Khmer, and Japanese and Chinese, which don't part words by spaces.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
LETTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]|[^\s{UNSPACED}]+")
POWERS = np.array([pow(0x9E3779B97F4A7C15, i, 1 << 64) for i in range(SPAN_WORDS)], dtype=np.uint64)


BLOCK = "block long, ids array<long>, texts array<string>, sizes array<int>, words binary, codes binary"
RESULT = "doc_id long, text string, removed array<struct<start: int, end: int>>"
#: Stands for a null doc_id, which comes after all others.
LAST = 1 << 61


def split(text: str) -> list[bytes]:
    """The words of a text."""
    if not text.isascii() and LETTER.search(text):
        return [w.encode("utf-8", "replace") for w in WORD.findall(text)]
    return text.encode("utf-8", "replace").split()


def word_places(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end in characters of each word that `split` gives."""
    if not text.isascii() and LETTER.search(text):
        return tuple(np.array([m.span() for m in WORD.finditer(text)]).T)
    codes = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    gaps = np.concatenate([[True], SPACE[codes], [True]])
    characters = np.concatenate([[0], np.cumsum(codes & 0xC0 != 0x80)])
    return characters[np.flatnonzero(gaps[:-1] & ~gaps[1:])], characters[np.flatnonzero(~gaps[:-1] & gaps[1:])]


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    mixed = sum((hashes[i:i + n] * POWERS[i] for i in range(length)), np.zeros(n, np.uint64))
    return (mixed >> np.uint64(64 - HASH_BITS)).view(np.int64)


def lines(text: str) -> list[tuple[int, int, int]]:
    """Hash, start and end of each line that isn't blank."""
    found, start = [], 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        if words := line.split():
            found.append((xxhash.xxh3_64_intdigest(" ".join(words).lower().encode("utf-8", "replace")) >> 64 - HASH_BITS, start, end))
        start = end
    return found


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, with their words as numbers."""
    number = TaskContext.get().partitionId() << 32
    ids, texts, words, codes, size = [], [], [], Codes(), 0

    def block() -> pa.RecordBatch:
        hashes = np.array([xxhash.xxh3_64_intdigest(w.lower().strip(b".,;:!?\"'()[]|*#-") or w) for w in codes], dtype=np.uint64)
        row = (number, ids, texts, list(map(len, words)), hashes.tobytes(), packed(np.concatenate(words)))
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], ["block", "ids", "texts", "sizes", "words", "codes"])

    for batch in batches:
        done = 0
        for part in slices(batch.column(1)):
            ids += batch.column(0)[done:done + len(part)].to_pylist()
            done += len(part)
            texts += part
            for text in part:
                found = split(text or "")
                words.append(np.fromiter(map(codes.__getitem__, found), np.int64, len(found)))
                size += len(text or "")
            if size >= BLOCK_BYTES:
                yield block()
                number += 1
                ids, texts, words, codes, size = [], [], [], Codes(), 0
    if ids:
        yield block()


def _repeated(block: dict) -> Generator[list[Ask], list, list[tuple[int, int, int]]]:
    """The row, start and end of each line and long run of a block's texts that is there before."""
    sizes, ids = np.array(block["sizes"]), np.array([LAST if i is None else i for i in block["ids"]])
    hashes = np.frombuffer(block["words"], np.uint64)[unpacked(block["codes"])]
    starts, text_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
    whole = np.repeat(starts + sizes, sizes) - np.arange(len(hashes)) >= SPAN_WORDS  # a long run begins here
    first, short = np.flatnonzero(whole), runs(hashes, ANCHOR_WORDS)
    least, smallest = first.copy(), short[first]
    for i in range(1, CHOICES):
        less = short[first + i] < smallest
        least[less], smallest[less] = first[less] + i, short[first + i][less]
    anchors = np.unique(least)
    keys, _, of = distinct(short[anchors])
    told = yield [(keys, np.bincount(of, minlength=len(keys)), "sum")]
    near = anchors[told[0][0][of] > 1]
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, np.maximum(near - CHOICES + 1, 0), 1)
    np.add.at(change, near + 1, -1)
    first = np.flatnonzero((np.cumsum(change[:-1]) > 0) & whole)
    found = [(row, *line) for row, text in enumerate(block["texts"]) for line in lines(text or "")]
    line_of, digests, line_start, line_end = np.array(found, np.int64).reshape(-1, 4).T
    row, places = np.concatenate([text_of[first], line_of]), np.concatenate([first, line_start])
    keys, _, of = distinct(np.concatenate([runs(hashes, SPAN_WORDS)[first], digests]))
    own = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(own, of, ids[row])
    told = yield [(keys, own, "least")]
    # In the text that keeps it, a unit stays where it comes first; runs that overlap that one aren't repeats.
    _, earliest, same = np.unique(of * len(sizes) + row, return_index=True, return_inverse=True)
    apart = np.concatenate([np.full(len(first), SPAN_WORDS), np.ones(len(digests), np.int64)])
    again = places - places[earliest[same]] >= apart
    gone = (told[0][0][of] > 0) | (ids[row] > own[of]) | again
    spans = list(zip(line_of[gone[len(first):]].tolist(), line_start[gone[len(first):]].tolist(), line_end[gone[len(first):]].tolist()))
    taken = first[gone[:len(first)]]
    for text, begin, end in zip(*np.unique(text_of[taken], return_index=True), [*np.unique(text_of[taken], return_index=True)[1][1:], len(taken)]):
        from_, to = word_places(block["texts"][text])
        inside = taken[begin:end] - starts[text]
        spans += zip([int(text)] * len(inside), from_[inside].tolist(), to[inside + SPAN_WORDS - 1].tolist())
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in block_rows(batches):
        removed: list[list] = [[] for _ in block["ids"]]
        for row, start, end in sorted(replay(_repeated(block), block)[1]):
            spans = removed[row]
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": start, "end": end})
        left = [
            text if not spans else "".join(text[a:b] for a, b in zip([0, *[s["end"] for s in spans]], [*[s["start"] for s in spans], len(text)]))
            for text, spans in zip(block["texts"], removed)
        ]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([pa.array(block["ids"], pa.int64()), pa.array(left, pa.string()), pa.array(removed, kind)], ["doc_id", "text", "removed"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of every text, one row per row of `docs`.

    Returns doc_id, text and removed: the spans cut out, as character offsets in the whole text.
    A null text stays null. Rows that repeat a doc_id count as one document, and a null doc_id as
    the last. An empty table gives no rows.
    """
    texts = take(docs, "doc_id", "text")
    buckets = block_count(texts)
    with ExitStack() as tables:
        blocks = tables.enter_context(bucketed(texts.mapInArrow(_pack, BLOCK), buckets))
        for turn in range(2):
            blocks, _ = answered(blocks, _repeated, turn, buckets, tables)
        return materialize(blocks.mapInArrow(_remove, RESULT), "passages")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return remove_repeated_passages(documents(spark, tables_dir))
