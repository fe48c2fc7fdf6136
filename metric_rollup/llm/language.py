"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's UTF-8 bytes in both directions and gives every byte a distribution over
the languages; a document's distribution is the mean over all its bytes. Words don't see each
other, so a task runs the network once per distinct word and remembers the result.

Training is backpropagation through time in numpy, on the driver, on a bounded sample of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.llm.frames import documents, slices, take

#: Documents of each language that the network learns from, on average.
SAMPLE = 1_000
#: Words taken from each of them.
SAMPLE_WORDS = 60
#: A longer word is read in parts of up to so many bytes, each of whole characters.
LONGEST = 24
PART = re.compile(rb".{1,%d}(?![\x80-\xbf])" % LONGEST, re.S)
HIDDEN = 16
#: Words a worker remembers; beyond that it forgets all and goes on.
REMEMBERED = 1_000_000
UNKNOWN = "und"


def word_parts(text: str) -> list[bytes]:
    """The words of a text in lower case as UTF-8, long ones in parts."""
    words = text.lower().encode("utf-8", "replace").split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [part for w in words for part in PART.findall(w)]


class Direction:
    """One gated recurrent layer that reads words from left to right."""

    def __init__(self, random: np.random.Generator):
        self.input = random.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.state = random.normal(0, HIDDEN**-0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)

    def read(self, letters: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The state after each of (steps, words) bytes; `keep` collects what `learn` needs."""
        now = np.zeros((letters.shape[1], HIDDEN), dtype=np.float32)
        states = np.empty((*letters.shape, HIDDEN), dtype=np.float32)
        for t, column in enumerate(letters):
            seen, own = self.input[column], now @ self.state
            gates = 0.5 * np.tanh(0.5 * (seen[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])) + 0.5
            stay, use = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(seen[:, 2 * HIDDEN:] + use * own[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((now, stay, use, new, own[:, 2 * HIDDEN:]))
            now = new + stay * (now - new)
            states[t] = now
        return states

    def learn(self, letters: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Slopes of the loss by `input` and `state`, from those by the states, back through time."""
        by_state, back = np.zeros_like(self.state), np.zeros_like(slopes[0])
        by_seen = np.empty((*letters.shape, 3 * HIDDEN), dtype=np.float32)
        for t in reversed(range(len(letters))):
            before, stay, use, new, own_new = kept[t]
            back = back + slopes[t]
            at_new = back * (1 - stay) * (1 - new * new)
            at_stay = back * (before - new) * stay * (1 - stay)
            at_use = at_new * own_new * use * (1 - use)
            by_seen[t] = np.concatenate([at_stay, at_use, at_new], axis=1)
            own = np.concatenate([at_stay, at_use, at_new * use], axis=1)
            by_state += before.T @ own
            back = back * stay + own @ self.state.T
        one_hot = (letters.ravel()[None, :] == np.arange(256)[:, None]).astype(np.float32)
        return [one_hot @ by_seen.reshape(-1, 3 * HIDDEN), by_state]


class LanguageModel:
    """Both directions and the layer that labels each byte."""

    def __init__(self, languages: list[str], seed: int = 5):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.forward, self.backward = Direction(random), Direction(random)
        self.label = random.normal(0, 0.2, (2 * HIDDEN + 1, len(languages))).astype(np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def _labels(self, letters: np.ndarray, sizes: np.ndarray, kept: tuple | None = None) -> tuple:
        """Distributions over languages of (steps, words) bytes, and what they were made from."""
        steps = np.arange(len(letters))[:, None]
        mirror = np.where(steps < sizes, sizes - 1 - steps, steps)  # its own inverse
        turned = np.take_along_axis(letters, mirror, axis=0)
        ahead = self.forward.read(letters, kept and kept[0])
        behind = self.backward.read(turned, kept and kept[1])
        both = np.concatenate([ahead, np.take_along_axis(behind, mirror[:, :, None], axis=0)], axis=2)
        logits = both @ self.label[:-1] + self.label[-1]
        chances = np.exp(logits - logits.max(axis=2, keepdims=True))
        return chances / chances.sum(axis=2, keepdims=True), both, mirror, turned

    def fit(self, words: list[bytes], languages: np.ndarray, steps: int = 500, batch: int = 384, rate: float = 0.01) -> None:
        """Learn to give each byte its word's language, by Adam on random batches."""
        random = np.random.default_rng(11)
        weights = [self.forward.input, self.forward.state, self.backward.input, self.backward.state, self.label]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            chosen = random.integers(len(words), size=batch)
            letters, sizes = _matrix([words[i] for i in chosen])
            kept: tuple[list, list] = ([], [])
            slopes, both, mirror, turned = self._labels(letters, sizes, kept)
            slopes[:, np.arange(batch), languages[chosen]] -= 1
            slopes *= (np.arange(len(letters))[:, None] < sizes)[:, :, None] / np.float32(sizes.sum())
            at_states = slopes @ self.label[:-1].T
            flat = slopes.reshape(-1, slopes.shape[2])
            grads = [
                *self.forward.learn(letters, kept[0], at_states[:, :, :HIDDEN]),
                *self.backward.learn(turned, kept[1], np.take_along_axis(at_states[:, :, HIDDEN:], mirror[:, :, None], axis=0)),
                np.concatenate([both.reshape(len(flat), -1).T @ flat, flat.sum(axis=0, keepdims=True)]),
            ]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def label_words(self, words: list[bytes]) -> np.ndarray:
        """For each word the distributions of all its bytes, added up."""
        totals = np.empty((len(words), len(self.languages)), dtype=np.float32)
        by_size = np.argsort(np.fromiter(map(len, words), dtype=np.int64, count=len(words)), kind="stable")
        for at in range(0, len(words), 1024):
            some = by_size[at:at + 1024]
            letters, sizes = _matrix([words[i] for i in some])
            chances = self._labels(letters, sizes)[0]
            chances *= (np.arange(len(letters))[:, None] < sizes)[:, :, None]
            totals[some] = chances.sum(axis=0)
        return totals

    def distributions(self, texts: list[str]) -> np.ndarray:
        """The distribution over languages of each text; all zero for a text without words."""
        if not hasattr(self, "_places") or len(self._places) > REMEMBERED:
            self._places: dict[bytes, int] = {}
            self._totals = np.empty((1 << 16, len(self.languages)), dtype=np.float32)
        split = [word_parts(t) for t in texts]
        new = [w for w in {w for words in split for w in words} if w not in self._places]
        known = len(self._places)
        while known + len(new) > len(self._totals):
            self._totals = np.concatenate([self._totals, np.empty_like(self._totals)])
        self._totals[known:known + len(new)] = self.label_words(new)
        self._places.update(zip(new, range(known, known + len(new))))
        found = np.zeros((len(texts), len(self.languages)))
        for i, words in enumerate(split):
            if words:
                total = self._totals[list(map(self._places.__getitem__, words))].sum(axis=0, dtype=np.float64)
                found[i] = total / total.sum()
        return found


def _matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words as a (steps, words) matrix of bytes, and their sizes."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    width = int(sizes.max())
    padded = b"".join([w.ljust(width, b"\0") for w in words])
    return np.frombuffer(padded, np.uint8).reshape(len(words), width).T.astype(np.int64), sizes


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def sample_words(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Up to SAMPLE_WORDS words from all over each text."""
    for batch in texts:
        found = []
        for text in (t for part in slices(batch) for t in part):
            words = word_parts(text or "")
            found.append([words[i] for i in np.linspace(0, len(words) - 1, min(SAMPLE_WORDS, len(words))).astype(int)])
        yield pa.array(found, pa.list_(pa.binary()))


def train(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn the languages in `lang`, leaving out nulls and the held-out quarter of the documents.

    Each language gives about `sample` documents, chosen by hash, or all if it has fewer. The shares
    to take are broadcast, one number for each language, as the network is that has an output for
    each; so texts are chosen where they are read, and no language's texts meet in one task.
    """
    known = take(docs, "doc_id", "text", "lang").where("lang is not null").where(~held_out(F.col("doc_id")))
    share = known.groupBy(F.col("lang").alias("_lang")).agg((F.lit(float(sample)) / F.count("*")).alias("_share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language")), 11) * F.lit(2.0**-53)
    chosen = known.join(F.broadcast(share), F.col("lang") == F.col("_lang")).where(place < F.col("_share"))
    rows = chosen.select("lang", sample_words("text").alias("words")).toPandas()
    model = LanguageModel(sorted(set(rows["lang"])))
    number = {lang: i for i, lang in enumerate(model.languages)}
    pairs = [(w, number[lang]) for lang, words in zip(rows["lang"], rows["words"]) for w in words]
    if pairs:
        model.fit([w for w, _ in pairs], np.array([n for _, n in pairs]))
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that the network doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_of(text: Column, model) -> Column:
    """(lang_pred, score) of each text: the likeliest language and its share of the text's bytes.

    A null text, one without letters, and any text when no language was learnt is `und` with
    score 0. `model` is a broadcast LanguageModel.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for texts in slices(batch):
                found = model.value.distributions([t or "" for t in texts]) if model.value.languages else None
                for i, text in enumerate(texts):
                    known = found is not None and any(map(str.isalpha, text or ""))
                    best = int(found[i].argmax()) if known else -1
                    names.append(model.value.languages[best] if known else UNKNOWN)
                    scores.append(float(found[i][best]) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents with a known language and label all of them.

    Returns doc_id, held_out (not learnt from), lang_pred and score, one row per row of `docs`.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs))
    found = take(docs, "doc_id", "text").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents."""
    return identify_languages(documents(spark, tables_dir))
