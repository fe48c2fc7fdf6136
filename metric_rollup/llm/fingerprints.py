"""I-Match fingerprints of documents.

The lexicon is all terms whose inverse document frequency over the whole corpus lies in a band: too
common terms say nothing, too rare ones are mostly slips. For each of several random subsets of the
lexicon, the distinct terms of a text that the subset has are sorted and hashed. Two texts are as
alike as they have equal hashes; small subsets outlast many edits, large ones only a few.

Document frequencies are counted in a table of fixed size by hashed term, so that the lexicon stays
as small for a corpus of any size. Terms that share a slot add up to about one document in 50,000,
far below the band's lower end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_rollup.llm.frames import slices, take

SLOTS = 1 << 22
#: Terms count that occur in this share of the documents: an inverse document frequency from 2.3 to 8.5.
BAND = (0.0002, 0.1)
#: A random subset has 2 ** -power of the lexicon; there are 20 of each power, the sparsest first.
POWERS = np.repeat([11, 9, 7, 5, 3, 1], 20)
#: Subsets of the same power.
ALIKE = 20
#: Texts are compared by the sparsest subsets of which so many have terms. Denser ones aren't hashed: of
#: the first so many that either text fills, none comes after the last of these.
COMPARED = 32
#: Bytes that the terms a worker remembers may take, with ENTRY bytes for each beside its text.
REMEMBERED = 200 << 20
ENTRY = 200
TERM = re.compile(r"\w+")


def terms_of(text: str) -> set[str]:
    return set(TERM.findall(text.lower()))


class Lexicon:
    """Which slots are in the band, with a memory of terms seen."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    def __getstate__(self) -> dict:
        return {"slots": self.slots}

    def _learn(self, terms: list[str]) -> None:
        """Remember hash, subsets and membership of new terms."""
        hashes = np.array([xxhash.xxh3_64_intdigest(t) for t in terms], dtype=np.uint64)
        in_band = self._in_band[hashes % np.uint64(SLOTS)]
        # Bit i of the two member words tells whether subset i has the term.
        words = []
        for start in (0, 60):
            word = np.zeros(len(terms), dtype=np.uint64)
            for turn in range(POWERS[start]):
                lasting = sum(1 << i for i, power in enumerate(POWERS[start:start + 60].tolist()) if power <= turn)
                coins = _mixed(hashes, start + turn + 1)
                word = coins if turn == 0 else word & (coins | np.uint64(lasting))
            words.append(word & np.uint64((1 << 60) - 1))
        known, new = len(self._places), len(terms)
        while known + new > len(self._known):
            self._known = np.concatenate([self._known, np.zeros_like(self._known)])
        self._known[known:known + new] = np.stack([hashes, in_band, *words], axis=1)
        self._places.update(zip(terms, range(known, known + new)))
        self._used += ENTRY * new + sum(map(len, terms))

    def fingerprints(self, texts: list[str]) -> list[bytes]:
        """For each text a 16-bit hash per subset, zero where the text has no term of the subset."""
        if not hasattr(self, "_places") or self._used > REMEMBERED:  # forget all and go on
            self._places: dict[str, int] = {}
            self._used = 0
            self._known = np.zeros((1 << 16, 4), dtype=np.uint64)
            self._in_band = np.zeros(SLOTS, dtype=np.uint64)
            self._in_band[self.slots] = 1
        split = [terms_of(t) for t in texts]
        self._learn([t for t in {t for terms in split for t in terms} if t not in self._places])
        return [self._hash(self._known[list(map(self._places.__getitem__, terms))]) if terms else bytes(2 * len(POWERS)) for terms in split]

    @staticmethod
    def _hash(terms: np.ndarray) -> bytes:
        chosen = terms[terms[:, 1] == 1]
        chosen = chosen[chosen[:, 0].argsort()]
        hashes, filled = np.zeros(len(POWERS), dtype=">u2"), 0
        for start in range(0, len(POWERS), ALIKE):
            members = chosen[:, 2 + start // 60] >> np.uint64(start % 60) & np.uint64((1 << ALIKE) - 1)
            some = np.flatnonzero(members)
            subset, term = np.nonzero(members[some] >> np.arange(ALIKE, dtype=np.uint64)[:, None] & np.uint64(1))
            ends = (8 * np.searchsorted(subset, np.arange(ALIKE + 1))).tolist()
            listed = chosen[some[term], 0].tobytes()
            for i, (a, b) in enumerate(zip(ends, ends[1:]), start):
                if a < b and filled < COMPARED:
                    hashes[i] = xxhash.xxh3_64_intdigest(listed[a:b]) % 65535 + 1
                    filled += 1
            if filled == COMPARED:
                break
        return hashes.tobytes()


def _mixed(hashes: np.ndarray, turn: int) -> np.ndarray:
    """Random bits for each hash, other ones each turn."""
    x = hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def likeness(a: bytes, b: bytes) -> float:
    """From 0 to 1: the share of equal hashes among the sparsest subsets that either text fills.

    Two texts without a term of the lexicon have the same, empty fingerprint, and a likeness of 1.
    """
    x, y = np.frombuffer(a, ">u2"), np.frombuffer(b, ">u2")
    filled = np.flatnonzero(x | y)[:COMPARED]
    return float((x[filled] == y[filled]).mean()) if len(filled) else 1.0


def learn_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> Lexicon:
    """Count the documents of every term, over all of `docs`, and keep the slots in the band."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, slot_of = np.zeros(SLOTS, dtype=np.int64), {}
        for batch in batches:
            for texts in slices(batch.column(0)):
                for terms in (terms_of(t or "") for t in texts):
                    for t in [t for t in terms if t not in slot_of]:
                        slot_of[t] = xxhash.xxh3_64_intdigest(t) % SLOTS
                    counts[np.unique(np.fromiter(map(slot_of.__getitem__, terms), np.int64, len(terms)))] += 1
                if ENTRY * len(slot_of) > REMEMBERED:
                    slot_of.clear()
        seen = np.flatnonzero(counts)
        for at in range(0, len(seen), 1 << 16):
            some = seen[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["slot", "docs"])

    total = docs.count()
    counted = take(docs, "text").mapInArrow(count, "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))
    kept = counted.where(F.col("docs").between(max(2, band[0] * total), max(2, band[1] * total))).select("slot")
    return Lexicon(kept.toPandas()["slot"].to_numpy(dtype=np.int64))


def fingerprint(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """doc_id and fingerprint, in hex, of every row of `docs`, whose texts also make the lexicon.

    Null texts count as empty. Equal texts have equal fingerprints, and an empty table gives no rows.
    """
    rows = take(docs, "doc_id", "text")
    lexicon = docs.sparkSession.sparkContext.broadcast(learn_lexicon(rows, band))

    @F.arrow_udf("string")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([p.hex() for part in slices(batch) for p in lexicon.value.fingerprints([t or "" for t in part])], pa.string())

    return rows.select("doc_id", prints("text").alias("fingerprint"))
