"""Scores of the suffix tree against the same model kept in dictionaries. All texts are made up."""

from __future__ import annotations

import math
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from metric_rollup.llm import blocks
from metric_rollup.llm.suffix_tree import DEPTH, LEAST, SMOOTHING, _steps, score_texts

COLUMNS = "doc_id long, text string, DOC_ID string, score int, block long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefgh" for b in "ouie"]
    passages = [" ".join(pick.choices(words, k=12)) for _ in range(6)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 25)) + [pick.choice(passages)]) for _ in range(80)]
    texts += [None, "", " \n\t", "Ab ab É é ab", texts[0], texts[0].upper(), "same " * 5000]
    return [*enumerate(texts), (3, texts[7]), (None, texts[8])]


def expected(rows: list) -> list[tuple]:
    """Counts, states and scores, straight from the definition."""
    texts = [(i, i is not None and zlib.crc32(str(i).encode()) % 7 == 2, (t or "").encode().lower().split() + ["end"]) for i, t in rows]
    counts = Counter(tuple(w[a:a + n]) for _, held, w in texts if not held for n in range(1, DEPTH + 2) for a in range(len(w) - n + 1))
    single = {run: n for run, n in counts.items() if len(run) == 1}
    tokens, known = sum(single.values()), len(single)
    states: set = set()

    def chance(context: tuple, word) -> float:
        if not context:
            return (counts[(word,)] + 1) / (tokens + known + 1)
        shorter = chance(context[1:], word)
        if context not in states:
            return shorter
        n = counts[context]
        return (counts[(*context, word)] + n**SMOOTHING * shorter) / (n + n**SMOOTHING)

    for depth in range(1, DEPTH + 1):
        gains: dict = defaultdict(float)
        for (*context, word), n in counts.items():
            if len(context) == depth and (c := counts[tuple(context)]) >= LEAST:
                p, weight = chance(tuple(context[1:]), word), c**SMOOTHING
                gains[tuple(context)] += n * math.log((n - 1 + weight * p) / ((c - 1 + weight) * p))
        states |= {context for context, gain in gains.items() if gain > 0}
    assert {len(s) for s in states} == set(range(1, DEPTH + 1))
    return [
        (i, held, len(w), sum((x,) in single for x in w), tokens, sum(math.log10(chance((), x)) for x in w),
         sum(math.log10(chance(tuple(w[max(0, a - DEPTH):a]), x)) for a, x in enumerate(w)))
        for i, held, w in texts
    ]


def by_value(rows: list) -> list:
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[2], round(r[5], 6)))


@pytest.mark.parametrize("block_bytes", [4000, blocks.BLOCK_BYTES])
def test_scores_equal_the_definition(spark, monkeypatch, block_bytes):
    rows = made_up_texts()
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)  # small ones make many ranges of hashes
    docs = spark.createDataFrame([(*r, "other", 1, 2) for r in rows], COLUMNS).repartition(3)
    got, want = by_value(score_texts(docs).collect()), by_value(expected(rows))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [x for r in got for x in r[5:]] == pytest.approx([x for r in want for x in r[5:]], rel=1e-9)


def test_no_texts(spark):
    assert score_texts(spark.createDataFrame([], COLUMNS)).count() == 0


def test_shuffled_data_goes_when_a_pass_ends(spark):
    def shuffled() -> set[str]:
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {b for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_") and b.endswith(".data")}

    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    earlier, setting = shuffled(), spark.conf.get(name)
    with blocks.bucketed(spark.range(1000).toDF("block").repartition(4, "block"), 2) as rows:
        until = time.time() + 20
        while (left := shuffled() - earlier) and time.time() < until:
            time.sleep(0.1)
        assert not left
        assert rows.count() == 1000
    assert spark.conf.get(name) == setting


def test_runs_that_no_other_block_has_are_not_asked_for():
    """A made-up block of one text: a b a b a b, and its end."""
    codes = np.array([1, 2, 1, 2, 1, 2, 0])
    block = {"sizes": [7], "held": [False], "words": np.array([5, 6, 7]).tobytes(), "codes": blocks.packed(codes)}
    asked = {}
    for alone in (False, True):
        steps = _steps(block, 7, 3)
        asks, asked[alone] = next(steps), []
        with pytest.raises(StopIteration) as scored:
            while True:
                asked[alone].append([len(keys) for keys, _, _ in asks])
                numbers = [n() if callable(n) else n for _, n, _ in asks]
                asks = steps.send([(n.astype(int) if how == "sum" else n > 0, np.ones(len(n), bool), np.full(len(n), alone)) for n, (_, _, how) in zip(numbers, asks)])
        asked[alone, "scores"] = scored.value.value[1].tolist()
    assert asked[False] == [[3, 3], [2, 3], [2]]
    assert asked[True] == [[3, 3], [2, 0], [2]]
    assert asked[True, "scores"] == asked[False, "scores"]
