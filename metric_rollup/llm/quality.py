"""A quality classifier learnt from trusted good texts and unlabelled ones.

Minimises the non-negative unbiased risk of learning from positives (P) and unlabelled texts (U):
with the share of good texts `prior`, prior * E_P[loss(+)] + max(0, E_U[loss(-)] - prior * E_P[loss(-)]).
The maximum keeps the estimated risk on bad texts from going below zero, where it would overfit.

The model sees numbers that describe a text's form: how often each byte occurs and how much words
and lines repeat. It is fitted on the driver on a bounded sample and applied to every whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metric_rollup.llm.frames import documents, slices, take

#: Fitted on so many documents with a label, and as many taken without regard to labels.
SAMPLE = 8_000
#: Scores from here on count as good.
GOOD = 0.7


def text_features(text: str) -> np.ndarray:
    """Form of a text: square roots of byte shares, and how words and lines are built and repeat."""
    raw = text.encode("utf-8", "replace")
    bytes_seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    words, lines = text.split(), text.splitlines()
    n = max(1, len(words))
    seen = Counter(words)
    in_row = sum(map(str.__eq__, words, words[1:]))
    plain = sum(map(str.isalpha, words))
    shape = [
        np.log1p(len(raw)) / 10, np.log1p(len(words)) / 10, len(raw) / n / 20, plain / n, in_row / n,
        len(seen) / n, len(seen) / n**0.75, max(seen.values(), default=0) / n,
        sum(c for c in seen.values() if c > 1) / n, len(set(lines)) / max(1, len(lines)),
    ]
    return np.concatenate([np.sqrt(bytes_seen), np.minimum(shape, 5)]).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer; `score` gives the chance that a text is good."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        w, b, v, c = self.layers
        return np.tanh((features - self.mean)[:, :len(w)] / self.scale @ w + b) @ v + c

    def score(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.raw(features) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float,
    hidden: int = 16, steps: int = 1500, batch: int = 512, rate: float = 0.01, seed: int = 7,
) -> QualityModel:
    """Minimise the non-negative risk with the sigmoid loss, by Adam on random batches."""
    random = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    width = unlabelled.shape[1]
    layers = [random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers]
    p, u = ((x - mean) / scale for x in (positive, unlabelled))
    for step in range(1, steps + 1):
        x = np.concatenate([p[random.integers(len(p), size=batch)], u[random.integers(len(u), size=batch)]])
        w, b, v, c = layers
        inner = np.tanh(x @ w + b)
        good = _sigmoid(inner @ v + c)  # the loss as a bad text; as a good one it is 1 - good
        bad_risk = good[batch:].mean() - prior * good[:batch].mean()
        slope = good * (1 - good) / batch
        to_bad = np.concatenate([-prior * slope[:batch], slope[batch:]])
        to_good = np.concatenate([-prior * slope[:batch], np.zeros(batch)])
        out = to_good + to_bad if bad_risk >= 0 else -to_bad
        back = np.outer(out, v) * (1 - inner**2)
        grads = [x.T @ back + 1e-4 * w, back.sum(axis=0), inner.T @ out + 1e-4 * v, out.sum(keepdims=True)]
        for i, g in enumerate(grads):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.001 * (g * g - second[i])
            layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, layers)


def calibrate(model: QualityModel, features: np.ndarray, good: np.ndarray, steps: int = 300) -> QualityModel:
    """Set slope and shift so that scores are chances, by logistic regression on labelled texts.

    The slope stays positive, so that labels never turn the model's order of texts around.
    """
    if len(set(good.tolist())) < 2:
        return model
    raw = model.raw(features)
    centre, spread = raw.mean(), raw.std() + 1e-9
    x = np.stack([(raw - centre) / spread, np.ones(len(raw))], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        chance = _sigmoid(x @ weights)
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x / len(x) + 1e-3 * np.eye(2)
        weights -= np.linalg.solve(curve, x.T @ (chance - good) / len(x) + 1e-3 * weights * [1, 0])
        weights[0] = max(weights[0], 1e-3)
    model.slope = weights[0] / spread
    model.shift = weights[1] - weights[0] * centre / spread
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Learn from `labels` (doc_id, quality 0 or 1), leaving out the held-out quarter.

    Trusted positives and the share of good texts come from `sample` labelled documents; the
    unlabelled texts are `sample` documents whatever their label. Both are chosen by hash.
    The bad labels among the former only set the share and where scores stand, not the risk.
    Without any text labelled good, all scores are 0.
    """
    order = F.xxhash64("doc_id", F.lit("fit"))
    known = take(labels, "doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.orderBy(order, "doc_id").limit(sample).select("doc_id", "quality")
    texts = take(docs, "doc_id", "text").where(~held_out(F.col("doc_id")))
    any_text = texts.select("doc_id").orderBy(order, "doc_id").limit(sample).select("doc_id", F.lit(-1).alias("quality"))
    chosen = texts.join(F.broadcast(known.union(any_text)), "doc_id").select("quality", features("text").alias("seen"))
    rows = chosen.toPandas()
    quality = rows["quality"].to_numpy()
    if not (quality == 1).any():
        return QualityModel(np.zeros(1), np.ones(1), [np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 0.0, -50.0)
    seen = np.stack(rows["seen"])
    labelled, good = seen[quality >= 0], quality[quality >= 0].astype(float)
    return calibrate(fit(labelled[good == 1], seen[quality < 0], good.mean()), labelled, good)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """`text_features` of each text; null counts as empty."""
    for batch in texts:
        yield pa.array([text_features(t or "") for part in slices(batch) for t in part], pa.list_(pa.float32()))


def quality_score(text: Column, model: QualityModel) -> Column:
    """The chance that each text is good; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [model.score(np.stack([text_features(t or "") for t in part])) for part in slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *scores]))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents and score all of them, one row per row of `docs`.

    Returns doc_id, held_out (not learnt from), score (0 to 1) and predicted (1 from GOOD on).
    """
    scored = take(docs, "doc_id", "text").select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        quality_score(F.col("text"), train(docs, labels)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels table."""
    return score_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
