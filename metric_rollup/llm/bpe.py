"""Byte-level byte-pair encoding and decoding of whole texts, by speculation and verification.

For each distinct word, greedy longest match proposes tokens. A token sequence is what exact
merging gives if, and only if, each two neighbours stay apart when they are merged on their own;
all neighbours of a batch are tested together in numpy. Only words that fail are merged exactly.

The vocabulary is a `tokenizers` JSON file. The driver reads it and sends it to the executors;
its size doesn't depend on the data.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from metric_rollup.llm.frames import documents, slices, small_batches, take, uncollected

#: How byte-level vocabularies split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that the words a worker remembers may take, with ENTRY bytes for each beside its text and ids.
REMEMBERED = 16 << 20
ENTRY = 200
NEVER = 1 << 30


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself, or the next above 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens and merges of a byte-level vocabulary, with a memory of words already encoded."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        model, splitter = told["model"], told.get("pre_tokenizer") or {}
        if (model["type"], splitter.get("type"), told.get("normalizer")) != ("BPE", "ByteLevel", None) or (
            splitter.get("add_prefix_space") or not splitter.get("use_regex", True)
            or model.get("ignore_merges") or model.get("dropout")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        special = told.get("added_tokens", [])
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in special):
            raise ValueError(f"{path} has special tokens that take neighbouring text with them")
        self.special = {t["content"]: t["id"] for t in special}
        byte = _byte_of_char()
        size = 1 + max([*model["vocab"].values(), *self.special.values()])
        self.bytes_of: list[bytes] = [b""] * size
        for token, i in model["vocab"].items():
            self.bytes_of[i] = bytes(byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.byte_ids = [model["vocab"][c] for c, _ in sorted(byte.items(), key=lambda x: x[1])]
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.rank = np.full(size, -1)
        self.size, self.made = size, []
        self.due: dict[int, int] = {}  # rank of the merge of a pair (a, b), by a * size + b
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            left, right, made = (model["vocab"][t] for t in (a, b, a + b))
            if self.rank[made] >= 0:
                raise ValueError(f"{path} makes one token by two merges")
            self.left[made], self.right[made], self.rank[made] = left, right, rank
            self.due[left * size + right] = rank
            self.made.append(made)
        self.pair_keys, self.pair_ranks = np.array(sorted(self.due.items()), dtype=np.int64).reshape(-1, 2).T.copy()
        self.bytes_due = [self.due.get(a * size + b, NEVER) for a in self.byte_ids for b in self.byte_ids]
        # Only tokens that exact merging can give are ever proposed.
        self.ids = {t: i for t, i in ((self.bytes_of[i], i) for i in model["vocab"].values()) if self.merge(t) == [i]}
        self.longest: dict[bytes, int] = {}  # by a token's first four bytes
        for t in self.ids:
            if len(t) > 3:
                self.longest[t[:4]] = max(self.longest.get(t[:4], 0), len(t))
        # Letters, digits and spaces younger than Python's tables: the libraries disagree on them.
        unassigned = "".join(chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn")
        self.young = frozenset(regex.findall(r"[\p{L}\p{N}\s]", unassigned))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def merge(self, word: bytes) -> list[int]:
        """Exact encoding of a word: always the earliest merge first, from the left."""
        if len(word) > 100:
            return self._merge_long(word)
        ids, due, size = list(map(self.byte_ids.__getitem__, word)), self.due.get, self.size
        ranks = [self.bytes_due[a << 8 | b] for a, b in zip(word, word[1:])]
        while ranks and (first := min(ranks)) < NEVER:
            i = ranks.index(first)
            ids[i] = made = self.made[first]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = due(ids[i - 1] * size + made, NEVER)
            if i < len(ranks):
                ranks[i] = due(made * size + ids[i + 1], NEVER)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a heap, so that the time hardly exceeds the length."""
        ids, n = [self.byte_ids[b] for b in word], len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs = enumerate(a * self.size + b for a, b in zip(ids, ids[1:]))
        heap = [(self.due[pair], i) for i, pair in pairs if pair in self.due]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= n or self.due.get(ids[i] * self.size + ids[j]) != rank:
                continue  # one of the two has been merged with another since
            ids[i], ids[j], after[i] = self.made[rank], -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < n:
                    found = self.due.get(ids[x] * self.size + ids[after[x]])
                    if found is not None:
                        heapq.heappush(heap, (found, x))
        return [i for i in ids if i >= 0]

    def propose(self, word: bytes) -> list[int]:
        """Greedy longest match from the left."""
        found, start, n = [], 0, len(word)
        ids, longest = self.ids.get, self.longest.get
        while start < n:
            end = min(n, start + longest(word[start:start + 4], 3))
            while (token := ids(word[start:end])) is None:
                end -= 1
            found.append(token)
            start = end
        return found

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of tokens: does exact merging of both together leave them as they are?

        Goes back in time from the finished tokens. At any moment one part of `a` touches one
        part of `b`; the pair fails if those two have a merge that was due while both were there.
        """
        apart = np.ones(len(a), dtype=bool)
        rows, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            keys = x * self.size + y
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            due = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], 2 * NEVER)
            fails = (due < x_until) & (due <= y_until)
            apart[rows[fails]] = False
            x_made, y_made = self.rank[x], self.rank[y]
            go = ~fails & (np.maximum(x_made, y_made) >= 0)
            back = x_made > y_made
            x_until, y_until = np.where(back, x_made, x_until)[go], np.where(back, y_until, y_made)[go]
            x, y = np.where(back, self.right[x], x)[go], np.where(back, y, self.left[y])[go]
            rows = rows[go]
        return apart

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encode distinct words: propose, test all neighbours at once, merge those that fail."""
        raw = [w.encode() for w in words]
        found = list(map(self.propose, raw))
        ends = np.cumsum(np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        flat = np.fromiter(chain.from_iterable(found), dtype=np.int32)
        inner = np.ones(max(1, len(flat)), dtype=bool)
        inner[ends - 1] = False  # a word's last token has no neighbour after it
        left = np.flatnonzero(inner[:len(flat)])
        bad = np.searchsorted(ends, left[~self.stay_apart(flat[left], flat[left + 1])], side="right")
        listed, cuts = flat.tobytes(), (4 * ends).tolist()
        ids = [listed[a:b] for a, b in zip([0, *cuts], cuts)]
        for i in np.unique(bad).tolist():
            ids[i] = array("i", self.merge(raw[i])).tobytes()
        return ids

    def split(self, unit: str) -> list[str]:
        """The words of a piece of text without special tokens."""
        if unit.isascii() or self.young.isdisjoint(unit):
            return [unit] if unit[unit[:1] == " ":].isalpha() else self._words.findall(unit)
        return [unit[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(unit)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers in a row."""
        if not hasattr(self, "_memory"):
            self._memory: dict[str, bytes] = {}
            self._words, self._splitter = regex.compile(WORDS), pre_tokenizers.ByteLevel(add_prefix_space=False)
            longest_first = sorted(self.special, key=len, reverse=True)
            self._special = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")
        if not self._memory or self._used > REMEMBERED:  # forget all and go on
            self._memory, self._used = {t: np.int32(i).tobytes() for t, i in self.special.items()}, 0
        memory, split = self._memory, []
        for text in texts:
            if any(t in text for t in self.special):
                parts = self._special.split(text)
                split.append([u for i, p in enumerate(parts) for u in ([p] if i % 2 else _units(p))])
            else:
                split.append(_units(text))
        new = {u: self.split(u) for u in {u for units in split for u in units} if u not in memory}
        words = [w for w in {w for words in new.values() for w in words} if w not in memory]
        memory.update(zip(words, self.encode_words(words)))
        memory.update([(u, b"".join(map(memory.__getitem__, ws))) for u, ws in new.items() if len(ws) != 1])
        self._used += sum(ENTRY + len(w) + len(memory[w]) for w in {*words, *new})
        return [b"".join(map(memory.__getitem__, units)) for units in split]


def _units(text: str) -> list[str]:
    """Cut a text before white space; no word goes on across such a cut."""
    if "  " in text:
        return regex.findall(r"\s*\S+|\s+", text)
    first, *rest = text.split(" ")
    return [first, *[" " + u for u in rest]]


def load_vocabulary(spark: SparkSession, path: str | None = None):
    """Read a vocabulary file on the driver and send it to the executors.

    `path` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    return spark.sparkContext.broadcast(Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def encode(text: Column, vocabulary) -> Column:
    """The token ids of each text, special tokens in the text included; null for null."""

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = []
            for texts in slices(batch):
                with uncollected():
                    ids += vocabulary.value.encode([t or "" for t in texts])
            yield _lists(ids, batch.is_null())

    return token_ids(text)


def decode(ids: Column, vocabulary) -> Column:
    """The text of each list of token ids; bytes that are no UTF-8 become U+FFFD, null stays null."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _texts(batch, vocabulary.value)

    return text_of(ids)


def encode_and_decode(text: Column, vocabulary) -> Column:
    """A struct of each text's token ids and of the text that these decode to; null for both for null.

    Does in one Python worker what `encode` and `decode` do in two, each with a vocabulary of its own.
    """

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary.value
        for batch in batches:
            for part in slices(batch):  # each goes out at once, so that no worker holds a whole batch's results
                with uncollected():
                    found = words.encode([t or "" for t in part])
                ids = _lists(found, pa.array([t is None for t in part]))
                yield pa.StructArray.from_arrays([ids, _texts(ids, words)], ["ids", "text"])

    return both(text)


def _texts(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of token ids."""
    token = vocabulary.bytes_of.__getitem__
    ends, values = ids.offsets.to_numpy().tolist(), ids.values.to_numpy()
    return pa.array([
        b"".join(map(token, values[a:b].tolist())).decode("utf-8", "replace") if there else None
        for a, b, there in zip(ends, ends[1:], ids.is_valid().to_pylist())
    ], pa.string())


def _lists(ids: list[bytes], missing: pa.Array) -> pa.Array:
    """An array of integer lists from their bytes."""
    offsets = np.zeros(len(ids) + 1, dtype=np.int32)
    np.cumsum([len(i) // 4 for i in ids], out=offsets[1:])
    values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=missing)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: its number of tokens and digests of ids and text.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256
    (of the decoded text). A null text counts as empty: no tokens, and both digests are those of
    the empty string.
    """
    small_batches(spark)
    return digests(documents(spark, tables_dir), load_vocabulary(spark))


def digests(docs: DataFrame, vocabulary) -> DataFrame:
    """The columns that `token_digests` describes, for any documents; repeated rows stay."""
    coded = take(docs, "doc_id", "text").select("doc_id", encode_and_decode(F.coalesce("text", F.lit("")), vocabulary).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
