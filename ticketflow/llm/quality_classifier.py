"""A text quality score learned from trusted positives and unlabelled text.

Known good texts are positives; the rest of the corpus is unlabelled and holds both kinds. With the
share of good texts p as class prior, the risk over negatives is that of all unlabelled texts less p
times that of the positives. A flexible model can push this estimate below zero, which is
overfitting, so training keeps it from falling there: a batch with a negative estimate is stepped
back instead.

Inputs are measures of the text alone. The model has one small hidden layer, is fitted on a bounded
sample on the driver, and scores every text in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.session import table

_CLASSES = {
    "letters": b"abcdefghijklmnopqrstuvwxyz",
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "closers": b".,;:?",
    "shouts": b"!",
    "bars": b"|<>",
    "symbols": b"#*$%&=~^_",
    "quotes": b"\"'()[]{}/\\",
    "breaks": b"\n",
}
_TABLE = np.zeros((256, len(_CLASSES)), np.float64)
for _i, _chars in enumerate(_CLASSES.values()):
    _TABLE[list(_chars), _i] = 1.0


def text_measures(text: str | None) -> np.ndarray:
    """Character class shares and word repetition of a text; zeros for an empty or null one."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return np.zeros(len(_CLASSES) + 6)
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _TABLE / n
    stutter = sum(map(bytes.__eq__, words, words[1:])) / n
    pairs = len(set(zip(words, words[1:]))) / max(n - 1, 1)
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 1 - len(set(lines)) / len(lines)
    return np.array([*np.sqrt(shares), stutter, 1 - pairs, repeated, len(set(words)) / n, np.log(n), len(data) / n / 10])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """A fitted scorer: standardised measures, one hidden layer, a logistic output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(x @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3][0]

    def standard(self, measures: np.ndarray) -> np.ndarray:
        return np.clip((measures - self.mean) / self.scale, -8, 8)

    def score(self, measures: np.ndarray) -> np.ndarray:
        return _sigmoid(self._forward(self.standard(measures))[1])

    def gradient(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients for inputs with the given slopes of the risk by the output."""
        hidden, _ = self._forward(x)
        back = np.outer(slope, self.weights[2]) * (1 - hidden**2)
        return [x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]


def fit_positive_unlabelled(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 60, hidden: int = 16, seed: int = 0
) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss by Adam."""
    rng = np.random.default_rng(seed)
    every = np.vstack([positives, unlabelled])
    size = every.shape[1]
    model = QualityModel(
        every.mean(0), every.std(0) + 1e-6,
        [rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)],
    )
    good, mixed = model.standard(positives), model.standard(unlabelled)
    first, second, step = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights], 0
    batches = max(1, len(mixed) // 512)
    for _ in range(epochs):
        for g, u in zip(np.array_split(rng.permutation(good), batches), np.array_split(rng.permutation(mixed), batches)):
            if not len(g) or not len(u):
                continue
            step += 1
            out_g, out_u = model._forward(g)[1], model._forward(u)[1]
            negative = np.logaddexp(0, out_u).mean() - prior * np.logaddexp(0, out_g).mean()
            as_negative = [
                a - b for a, b in zip(model.gradient(u, _sigmoid(out_u) / len(u)), model.gradient(g, prior * _sigmoid(out_g) / len(g)))
            ]
            if negative < 0:
                slopes = [-a for a in as_negative]
            else:
                as_positive = model.gradient(g, prior * (_sigmoid(out_g) - 1) / len(g))
                slopes = [a + b for a, b in zip(as_positive, as_negative)]
            for i, slope in enumerate(slopes):
                slope = slope + 1e-4 * model.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.005 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                model.weights[i] = model.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return model


def _held_out(doc_id: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel | None:
    """Fit on at most `sample` positives and `sample` unlabelled texts, chosen by the hash of their id.

    Rows whose id is held out (crc32 of the id as text, modulo 5, is 0) take no part. The class prior
    is the share of positives among the remaining labels. Without a positive label, or without its
    text, there is nothing to learn, and None comes back.
    """
    known = labels.where(~_held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    total, good = known.agg(F.count(F.lit(1)), F.sum((F.col("quality") == 1).cast("int"))).first()
    if not good:
        return None
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    usable = docs.where(~_held_out()).select("doc_id", "text")
    chosen = known.where("quality = 1").select("doc_id").distinct().orderBy(*by_hash).limit(sample)
    texts = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    mixed_ids = usable.select("doc_id").where("doc_id is not null").distinct().orderBy(*by_hash).limit(sample)
    mixed = usable.join(F.broadcast(mixed_ids), "doc_id", "left_semi").select("text")

    def gathered(frame: DataFrame) -> np.ndarray:
        rows = with_measures(frame, "text", "m").select("m").limit(2 * sample).toPandas()["m"]
        return np.array(rows.tolist())

    positives = gathered(texts)
    return fit_positive_unlabelled(positives, gathered(mixed), good / total) if len(positives) else None


def with_measures(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add the text measures as an array."""

    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_measures(t) for t in texts])

    return docs.withColumn(out, measure(F.col(text)))


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a text is good. Empty and null texts get the score of no words.

    Without a model nothing is known of any text, and all get 0.5.
    """
    if model is None:
        return docs.withColumn(out, F.lit(0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(np.array([text_measures(t) for t in texts]))) if len(texts) else pd.Series([], dtype=float)

    return docs.withColumn(out, score(F.col(text)))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, with the fold that took no part in training marked."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
