"""Token counts under a unigram vocabulary, computed once per shared prefix.

The distinct words of a batch, in order, are a depth-first walk of their trie: each word starts from
the scores of the prefix it shares with the one before. A prefix's score is the best of all ways to
end it with a piece of the vocabulary; where a word ends, its number of pieces is kept.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from metric_rollup.llm.frames import documents, slices, take, uncollected

#: Words a worker remembers; beyond that it forgets all and goes on.
REMEMBERED = 1_000_000
#: Marks the start of a word in the vocabulary.
START = "▁"
NEVER = float("-inf")


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece vocabulary with log-probabilities.

    Merge vocabularies list their pieces by frequency but have no probabilities; Zipf's law gives
    them: a piece's probability falls with its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = log(sum(1 / (rank + 3) for rank in range(len(plain))))
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -log(rank + 3) - total for rank, i in enumerate(ranked)}


class UnigramCounter:
    """Counts the pieces of the likeliest split of each word."""

    def __init__(self, pieces: dict[str, float]):
        # Ends of pieces have a score too, one that never wins: only past them can a search stop.
        self.scores = {p[i:]: NEVER for p in pieces for i in range(len(p))} | pieces
        self.unknown = min(pieces.values(), default=0.0) - 10
        self.seen: dict[str, int] = {}

    def count_words(self, words: list[str]) -> dict[str, int]:
        """Pieces of each distinct word; a character outside the vocabulary counts its bytes."""
        score_of, counts = self.scores.get, {}
        scores, numbers, before = [0.0], [0], ""  # of each prefix of the current word
        for word in sorted(words):
            shared = len(commonprefix((before, word))) + 1
            del scores[shared:], numbers[shared:]
            for end in range(shared, len(word) + 1):
                best, number, start = NEVER, 0, end - 1
                while start >= 0 and (score := score_of(word[start:end])) is not None:
                    score += scores[start]
                    if score >= best and score > NEVER:
                        best, number = score, numbers[start] + 1
                    start -= 1
                if score_of(word[end - 1], NEVER) == NEVER and scores[end - 1] + self.unknown > best:
                    best = scores[end - 1] + self.unknown
                    number = numbers[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
                scores.append(best)
                numbers.append(number)
            counts[word], before = numbers[-1], word
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Pieces of each text; white space only parts words."""
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        split = [t.split() for t in texts]
        new = [START + w for w in {w for words in split for w in words} if w not in self.seen]
        self.seen.update((w[1:], n) for w, n in self.count_words(new).items())
        return [sum(map(self.seen.__getitem__, words)) for words in split]


def token_count(text: Column, counter) -> Column:
    """The number of tokens of each text; null counts as empty. `counter` is broadcast."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            with uncollected():
                counts = [n for texts in slices(batch) for n in counter.value.count([t or "" for t in texts])]
            yield pa.array(counts, pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every document, one row per row of `docs`.

    `path` names a SentencePiece vocabulary, by default piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names. It is read on the driver.
    """
    pieces = read_pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    counter = docs.sparkSession.sparkContext.broadcast(UnigramCounter(pieces))
    return take(docs, "doc_id", "text").select("doc_id", token_count(F.col("text"), counter).alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, tables_dir))
