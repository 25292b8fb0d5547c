"""Toxicity by compression distance.

Text is cut into windows of eight words. Each window is compressed by zstandard twice: with a
dictionary of ordinary prose, and with the same dictionary extended by what training found typical of
toxic text: words and beginnings of words that turn up in too many toxic texts, and too few others, for that to be
chance. Each language adds its own once some 30 of the toxic texts are in it. Where the second result is shorter by
some bytes, the window holds toxic wording. How much each saving counts is calibrated on labelled documents, so
one window that is shorter by chance does not condemn a long text. A text counts as toxic as a whole or for its most toxic run of windows, however much
ordinary text surrounds that.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, is_held_out, strings, training_sample
from mirrorline.sources import read_parquet_table

WINDOW_WORDS = 8
DICTIONARY_BYTES = 8192
TRAINING_TEXTS = 1000  # of each label
LONGEST = 12  # bytes of a word's beginning
# How surprising a wording's share of toxic texts must be if it had nothing to do with toxicity, in nats. Some 100,000
# wordings are looked at, and similar texts share many, so odds of one in 500 million are asked for.
SURPRISE = 20.0
LARGEST_SAVING = 12
RUN_HANDICAP = 8.0  # log-odds taken off the most toxic run, as the best of thousands of runs has some by chance
THRESHOLD = 0.3
WORDING = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]{4,}")


def windows(text: str) -> list[bytes]:
    words = text.lower().encode().split()
    return [b" ".join((b"", *words[i : i + WINDOW_WORDS], b"")) for i in range(0, len(words), WINDOW_WORDS)]


@functools.lru_cache(maxsize=8)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Compression that uses matches from six bytes on, as shorter ones say little, and adds no headers it can omit."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        window_log=15,
        hash_log=14,
        chain_log=14,
        search_log=3,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def lengths(dictionary: bytes, chunks: Sequence[bytes]) -> np.ndarray:
    compress = compressor(dictionary).compress
    return np.fromiter((len(compress(c)) for c in chunks), np.int64, len(chunks))


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the weight of a window by the bytes saved, and how evidence becomes log-odds."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    scale: float = 1.0
    offset: float = 0.0

    def evidence(self, text: str) -> float:
        """The sum of all windows' weights, or that of the run with the largest sum less a handicap, if that is more."""
        chunks = windows(text)
        if not chunks:
            return 0.0
        sums = np.concatenate([[0.0], np.take(self.weights, savings(self.ordinary, self.toxic, chunks)).cumsum()])
        strongest = (sums[1:] - np.minimum.accumulate(sums[:-1])).max()
        return float(max(sums[-1], strongest - RUN_HANDICAP))

    def score(self, text: str) -> float:
        """Probability, from 0 to 1, that the text is toxic."""
        odds = self.scale * self.evidence(text) + self.offset
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def savings(ordinary: bytes, toxic: bytes, chunks: Sequence[bytes]) -> np.ndarray:
    return np.clip(lengths(ordinary, chunks) - lengths(toxic, chunks), 0, LARGEST_SAVING)


def extended(ordinary: bytes, wordings: Sequence[bytes]) -> tuple[bytes, bytes]:
    """``ordinary`` followed by nothing of use, and by ``wordings``, of equal length.

    Distances to the shared part are thus equal in both. zstandard does not index a dictionary's last
    eight bytes, hence the padding.
    """
    tail = b" ".join((b"", *wordings, b""))
    return ordinary + bytes(len(tail) + 8), ordinary + tail + bytes(8)


def beginnings(chunks: Sequence[bytes]) -> set[bytes]:
    """All words of a text, cut to every length from four bytes on."""
    words = {w[:LONGEST] for chunk in chunks for w in WORDING.findall(chunk)}
    return {w[:size] for w in words for size in range(4, len(w) + 1)}


def surprise(toxic: int, plain: int, share: float) -> float:
    """How unlikely it is to find so many toxic texts among ``toxic + plain`` when each is toxic with chance ``share``.

    A lower bound of the probability's negative logarithm (Chernoff).
    """
    among = toxic / (toxic + plain)
    if among <= share:
        return 0.0
    rest = (1 - among) * math.log((1 - among) / (1 - share)) if plain else 0.0
    return (toxic + plain) * (among * math.log(among / share) + rest)


def toxic_wordings(toxic: list[list[bytes]], plain: list[list[bytes]]) -> list[bytes]:
    """Beginnings of words that only toxicity explains, the most telling last. Of those in the same texts, the longest."""
    inside, outside = (Counter(w for chunks in texts for w in beginnings(chunks)) for texts in (toxic, plain))
    share = len(toxic) / (len(toxic) + len(plain))
    telling = {w: surprise(n, outside[w], share) for w, n in inside.items()}
    found = {w for w, nats in telling.items() if nats >= SURPRISE}
    found -= {w[:size] for w in found for size in range(4, len(w)) if inside[w[:size]] == inside[w]}
    return sorted(found, key=lambda w: (telling[w], w))


def train(rows: Sequence[tuple[str, int]], share: float | None = None) -> ToxicityModel:
    """Fit dictionaries and weights on labelled texts (1: toxic). Without texts of both labels, every score is 0.

    ``share`` is the share of toxic texts at large, if the rows hold another.
    """
    cut = sorted({(t, int(y)) for t, y in rows if t and t.strip()})  # copies count once
    toxic, plain = ([windows(t) for t, y in cut if y == label] for label in (1, 0))
    if not toxic or not plain:
        return ToxicityModel(b"", b"", (0.0,) * (LARGEST_SAVING + 1), offset=-500.0)
    flat = [c for chunks in plain for c in chunks]
    try:
        ordinary = zstandard.train_dictionary(DICTIONARY_BYTES, flat).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from
        ordinary = b" ".join(flat)[-DICTIONARY_BYTES:]
    ordinary, typical = extended(ordinary, toxic_wordings(toxic, plain))
    counts = [
        np.bincount(savings(ordinary, typical, [c for chunks in texts for c in chunks]), minlength=LARGEST_SAVING + 1) + 0.5
        for texts in (toxic, plain)
    ]
    weights = np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())
    weights[1:] = np.maximum.accumulate(weights[1:])  # a larger saving never counts less
    model = ToxicityModel(ordinary, typical, tuple(weights.tolist()))
    evidence = np.array([model.evidence(t) for t, _ in cut])
    return replace(model, **calibrated(np.clip(evidence, -10, 10), np.array([y for _, y in cut]), share))


def calibrated(evidence: np.ndarray, labels: np.ndarray, share: float | None) -> dict[str, float]:
    """Scale and offset of the logistic curve through the labels, the scale slightly held down (Newton's method).

    If label 1 has another ``share`` at large than here, the offset is moved by the difference in log-odds.
    """
    odds = math.log(labels.sum() / (1 - labels).sum())
    at = np.array([0.0, odds])
    inputs = np.column_stack([evidence, np.ones(len(evidence))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (labels - p) - at * [1.0, 0.0]
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + np.diag([1.0, 1e-9])
        at = at + np.linalg.solve(bend, slope)
    moved = math.log(share / (1 - share)) - odds if share and share < 1 else 0.0
    return {"scale": float(at[0]), "offset": float(at[1]) + moved}


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each whole text; null is scored like an empty text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in strings(texts)], pa.float64())

    return scored(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_TEXTS) -> ToxicityModel:
    """Train on up to ``rows`` documents of each value of ``labels.toxic``, leaving out the held-out quarter."""
    labels = labels.where(~is_held_out(F.col("doc_id"), 4, 2))
    share = labels.agg(F.avg("toxic")).first()[0]
    return train([(r.text, r.label) for r in training_sample(docs, labels, "toxic", rows).collect()], share)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``score``, and ``predicted`` 1 from a score of 0.3 on."""
    docs = documents(spark, folder).select("doc_id", "text")
    model = fit(docs, read_parquet_table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents whose score stays below the threshold, with all their columns."""
    return docs.where(toxicity(model, F.col("text")) < THRESHOLD)
