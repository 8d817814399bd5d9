"""Document quality by a linear classifier with naive Bayes features.

N-gram indicators are scaled by the log ratio of their frequencies in the two
classes, then a hinge-loss model is fitted by dual coordinate descent.  N-grams are
taken over words and over word shapes, so that unseen words still tell noise from
prose.  A logistic curve, fitted on rows set aside, turns margins into scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame, functions as F, types as T

from paddock.llm.texts import Memo, map_texts

BUCKETS = 1 << 18
TRAINING_ROWS = 12_000  # labelled documents that the model is fitted on, at most
PIECE = 40  # longer runs without white space count as several words of this length
FEATURE = np.uint64(0x9E3779B97F4A7C15)


def _word(word: str) -> int:
    """Two hashes in one number: of the word and of its shape."""
    shape = re.sub(r"(.)\1+", r"\1", "".join(
        "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word))
    return xxhash.xxh32_intdigest(word) << 32 | xxhash.xxh32_intdigest(shape)


_WORDS = Memo(_word)


def features(text: str) -> np.ndarray:
    """The distinct n-grams of a text as sorted bucket numbers: words, and one to
    three shapes in a row.  A word equal to the one before it has a shape of its own."""
    words = text.split()
    if max(map(len, words), default=0) > PIECE:
        words = [word[i:i + PIECE] for word in words for i in range(0, len(word), PIECE)]
    both = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    shape = both & np.uint64(0xFFFFFFFF)
    shape[1:][both[1:] == both[:-1]] = 1
    grams = [both >> np.uint64(32), shape * FEATURE]
    for _ in range(2):
        grams.append((grams[-1][:-1] + shape[len(shape) - len(grams[-1]) + 1:]) * FEATURE)
    return np.unique(np.concatenate(grams) * FEATURE >> np.uint64(64 - 18)).astype(np.int32)


class Classifier:
    """Weights for the buckets, and the curve from margin to score."""

    def __init__(self, weights: np.ndarray, bias: float, slope: float, shift: float):
        self.weights, self.bias, self.slope, self.shift = weights, bias, slope, shift

    def margin(self, found: np.ndarray) -> float:
        # Indicators of a text are scaled to length 1, so that long texts count alike.
        return float(self.weights[found].sum()) / max(1, len(found)) ** 0.5 + self.bias

    def score(self, text: str) -> float:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.shift, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12) -> Classifier:
    """Fit on feature lists and 0/1 labels; every fifth row is set aside for the curve.
    With one class only, every text gets that class."""
    if not 0 < labels.sum() < len(labels):
        return Classifier(np.zeros(BUCKETS), 0.0, 0.0, 5.0 if labels.all() else -5.0)
    aside = np.arange(len(rows)) % 5 == 4
    if len(set(labels[~aside])) < 2 or len(set(labels[aside])) < 2:
        aside[:] = False
    sign = np.where(labels > 0, 1.0, -1.0)
    seen = [np.ones(BUCKETS), np.ones(BUCKETS)]  # one added to every count
    for found, label in zip(rows, labels):
        seen[int(label)][found] += 1
    ratio = np.log(seen[1] / seen[1].sum()) - np.log(seen[0] / seen[0].sum())

    weights, bias = np.zeros(BUCKETS), 0.0
    fitted = np.flatnonzero(~aside)
    scaled = {i: ratio[rows[i]] / max(1, len(rows[i])) ** 0.5 for i in fitted}
    square = {i: float(v @ v) + 1 for i, v in scaled.items()}
    dual = np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(fitted):
            found, values = rows[i], scaled[i]
            gradient = sign[i] * (weights[found] @ values + bias) - 1
            new = min(max(dual[i] - gradient / square[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[found] += step * values
                bias += step
                dual[i] = new

    model = Classifier(weights * ratio, bias, 1.0, 0.0)
    held = np.flatnonzero(aside) if aside.any() else fitted
    margins = np.array([model.margin(rows[i]) for i in held])
    model.slope, model.shift = _curve(margins, labels[held])
    return model


def _curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through softened labels, by Newton steps."""
    good = labels.sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.c_[margins, np.ones(len(margins))]
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * line), -5, 5)
    return float(line[0]), float(line[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, key: str = "doc_id",
          text: str = "text", label: str = "quality") -> Classifier:
    """Fit on labelled documents: all of them, or ``rows`` chosen by a hash of the key.

    Rows without a key or label are left out; a key with several rows counts with each.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    chosen = known.select(key, F.col(label).cast("int").alias("_label")).orderBy(F.xxhash64(key), key).limit(rows)
    found = map_texts(
        docs.select(key, text).join(F.broadcast(chosen), key).select(F.struct(key, "_label").alias("row"), text),
        "row", text, [T.StructField("features", T.BinaryType())],
        lambda texts: [[features(t).tobytes() for t in texts]]).orderBy(F.xxhash64(f"row.{key}"), "features")
    found = found.limit(2 * rows).select("row._label", "features").toPandas()
    return fit([np.frombuffer(f, np.int32) for f in found.features], found["_label"].to_numpy())


def scores(docs: DataFrame, model: Classifier, threshold: float, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """``key``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from
    ``threshold`` on) per input row.  NULL and empty texts get the score of no n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: list[str]) -> Iterable[list[float]]:
        yield [float(shared.value.score(t)) for t in texts]

    scored = map_texts(docs, key, text, [T.StructField("score", T.DoubleType())], compute)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
