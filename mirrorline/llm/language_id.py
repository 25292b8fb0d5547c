"""Language identification with error-correcting output codes.

Each language gets a codeword of bits. For every bit, one linear classifier over letter n-grams predicts
whether the text's language has it set. A text gets the language whose codeword loses least against the
predictions, each bit counting by how reliable its classifier proved. One wrong bit does not change the
answer; a text whose two best languages are close is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, is_held_out, strings, training_sample

FEATURES = 2048
TRAINING_TEXTS = 1000  # of each language
AMBIGUOUS = 0.75  # share of the best language below which a text is flagged
UNDETERMINED = "und"
SPACE = 0x20


def features(text: str) -> np.ndarray | None:
    """Hashed counts of the text's byte pairs and triples, letters only, scaled to length 1; None without letters."""
    data = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    letter = (data >= 0x61) & (data <= 0x7A) | (data >= 0x80)
    if not letter.any() or not any(c.isalpha() for c in text):
        return None
    data = np.where(letter, data, SPACE)
    data = np.concatenate([[SPACE], data[letter | np.concatenate([[True], letter[:-1]])], [SPACE]]).astype(np.uint32)
    pairs = data[:-1] * np.uint32(0x9E3779B1) + data[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + data[2:] * np.uint32(0x27D4EB2F)
    counts = np.bincount(pairs >> np.uint32(21), minlength=FEATURES) + np.bincount(triples >> np.uint32(21), minlength=FEATURES)
    scaled = np.sqrt(counts)
    return scaled / np.linalg.norm(scaled)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 for each language: all ways to split up to five of them in two, else random splits far apart."""
    if languages <= 5:
        splits = np.arange(1, max(2, 2**languages // 2))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1, -1)
    rng, bits = np.random.default_rng(0), 8 * int(np.ceil(np.log2(languages)))

    def nearest(code: np.ndarray) -> int:
        return int(((bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)).min())

    return max((rng.choice([-1, 1], (languages, bits)) for _ in range(200)), key=nearest)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    code: np.ndarray
    classifiers: np.ndarray  # features (and a constant) by bits
    weights: np.ndarray  # of bits

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its share of the belief (0 to 1), and whether the choice is ambiguous."""
        found = features(text)
        if found is None or not self.languages:
            return UNDETERMINED, 0.0, True
        margins = self.code * (np.append(found, 1.0) @ self.classifiers)
        losses = np.exp(-2 * margins) @ self.weights
        share = np.exp(-(losses - losses.min()) * 4)
        best = int(share.argmax())
        score = float(share[best] / share.sum())
        return self.languages[best], score, score < AMBIGUOUS


def train(rows: Sequence[tuple[str, str]]) -> LanguageModel:
    """Fit one ridge classifier per bit on texts and their languages, and weigh it by its errors."""
    known = [(f, lang) for text, lang in rows if (f := features(text or "")) is not None]
    languages = tuple(sorted({lang for _, lang in known}))
    code = codewords(len(languages))
    if not known:
        return LanguageModel((), code, np.zeros((FEATURES + 1, code.shape[1])), np.ones(code.shape[1]))
    inputs = np.column_stack([np.array([f for f, _ in known]), np.ones(len(known))])
    names = np.array([languages.index(lang) for _, lang in known])
    balance = 1 / np.bincount(names)[names]
    balance *= len(known) / balance.sum()
    wanted = code[names]
    classifiers = np.linalg.solve(
        (inputs * balance[:, None]).T @ inputs + 0.1 * np.eye(FEATURES + 1), (inputs * balance[:, None]).T @ wanted
    )
    errors = ((inputs @ classifiers) * wanted <= 0).mean(axis=0)
    weights = np.log((1 - errors + 0.01) / (errors + 0.01)).clip(0.01)
    return LanguageModel(languages, code, classifiers, weights / weights.sum())


def fit(docs: DataFrame, rows: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on up to ``rows`` documents of each ``lang``, leaving out the held-out quarter."""
    labelled = docs.where(~is_held_out(F.col("doc_id"), 4, 2))
    return train([(r.text, r.label) for r in training_sample(docs, labelled, "lang", rows).collect()])


def language(model: LanguageModel, text: Column) -> Column:
    """STRUCT of ``lang``, ``score`` and ``ambiguous`` for each whole text; ``und`` for null or without letters."""

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def identified(texts: pa.Array) -> pa.Array:
        found = list(zip(*(model.predict(t) for t in strings(texts)))) or [[], [], []]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(found, kinds)], ["lang", "score", "ambiguous"])

    return identified(text)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents whose language is known."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"), language(fit(docs), F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"), "l.ambiguous")
