"""Text quality by regularised quadratic discriminant analysis.

A text is described by a few statistics (lengths, shares of letters, capitals and symbols, repetition),
transformed to be roughly normal. Each class has a mean and a covariance, shrunk towards a diagonal one so
that it can be inverted from few examples. A text's score comes from the difference of the two
log-densities, that is, of Mahalanobis distances, for which the Cholesky factors are computed once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, is_held_out, strings, training_sample
from mirrorline.llm.toxicity import calibrated
from mirrorline.sources import read_parquet_table

TRAINING_TEXTS = 1000  # of each label
SHRINKAGE = 0.1
THRESHOLD = 0.3

byte = np.arange(256)
UPPER = (byte >= 0x41) & (byte <= 0x5A)
LETTER = UPPER | (byte >= 0x61) & (byte <= 0x7A) | (byte >= 0x80)
DIGIT = (byte >= 0x30) & (byte <= 0x39)
BLANK = np.isin(byte, [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20])
STOP = np.isin(byte, [0x21, 0x2C, 0x2E, 0x3A, 0x3B, 0x3F])
SYMBOL = ~(LETTER | DIGIT | BLANK | STOP)


def statistics(text: str) -> np.ndarray:
    """The text's statistics; shares become log-odds, kept finite by half a count."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    letters, solid = int(counts[LETTER].sum()), int(counts[~BLANK].sum())

    def odds(part: int, whole: int) -> float:
        return math.log((part + 0.5) / (whole - part + 0.5))

    return np.array(
        [
            math.log1p(len(words)),
            math.log1p(letters / (len(words) + 1)),
            math.log1p(len(words) / (len(lines) + 1)),
            odds(int(counts[UPPER].sum()), letters),
            odds(int(counts[DIGIT].sum()), solid),
            odds(int(counts[STOP].sum()), solid),
            odds(int(counts[0x21]), solid),
            odds(int(counts[SYMBOL].sum()), solid),
            odds(len(words) - len(set(words)), len(words)),
            odds(len(lines) - len(set(lines)), len(lines)),
        ]
    )


@dataclass(frozen=True)
class Density:
    """A normal density; ``factor`` is the inverse of the covariance's lower Cholesky factor."""

    mean: np.ndarray
    factor: np.ndarray
    log_scale: float

    @staticmethod
    def fit(rows: np.ndarray, pooled: np.ndarray) -> Density:
        mean = rows.mean(axis=0)
        covariance = (rows - mean).T @ (rows - mean) / len(rows)
        weight = SHRINKAGE + (1 - SHRINKAGE) * rows.shape[1] / (rows.shape[1] + len(rows))  # more for few examples
        covariance = (1 - weight) * covariance + weight * np.diag(pooled)
        lower = np.linalg.cholesky(covariance)
        return Density(mean, np.linalg.inv(lower), float(np.log(np.diag(lower)).sum()))

    def log(self, rows: np.ndarray) -> np.ndarray:
        return -0.5 * (((rows - self.mean) @ self.factor.T) ** 2).sum(axis=1) - self.log_scale


@dataclass(frozen=True)
class QualityModel:
    good: Density | None
    bad: Density | None
    scale: float = 1.0
    offset: float = 0.0

    def difference(self, rows: np.ndarray) -> np.ndarray:
        return np.clip(self.good.log(rows) - self.bad.log(rows), -10, 10)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Probability, from 0 to 1, that each text is of good quality."""
        if self.good is None or not len(texts):
            return np.full(len(texts), 0.5)
        return 1 / (1 + np.exp(-(self.scale * self.difference(np.array([statistics(t) for t in texts])) + self.offset)))


def train(rows: Sequence[tuple[str, int]], share: float | None = None) -> QualityModel:
    """Fit both densities on labelled texts (1: good). Without texts of both labels every score is 0.5.

    ``share`` is the share of good texts at large, if the rows hold another.
    """
    labels = np.array([int(y) for _, y in rows])
    if len(set(labels.tolist())) < 2:
        return QualityModel(None, None)
    inputs = np.array([statistics(t or "") for t, _ in rows])
    spread = inputs.var(axis=0) + 1e-3
    model = QualityModel(Density.fit(inputs[labels == 1], spread), Density.fit(inputs[labels == 0], spread))
    return replace(model, **calibrated(model.difference(inputs), labels, share))


def quality(model: QualityModel, text: Column) -> Column:
    """The model's score of each whole text; null is scored like an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(strings(texts)), pa.float64())

    return scored(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> QualityModel:
    """Train on up to ``rows`` documents of each value of ``labels.quality``, leaving out the held-out fifth."""
    labels = labels.where(~is_held_out(F.col("doc_id"), 5, 0))
    share = labels.agg(F.avg("quality")).first()[0]
    sample = training_sample(docs, labels, "quality", rows).collect()
    return train([(r.text, r.label) for r in sample], share)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``score``, and ``predicted`` 1 from a score of 0.3 on."""
    docs = documents(spark, folder)
    model = fit(docs, read_parquet_table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id"), 5, 0).alias("held_out"), quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
