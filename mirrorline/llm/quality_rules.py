"""Quality rules whose cutoffs keep the rate of wrongly rejected documents below a promised limit.

Fixed base rules drop fragments and looping text. Further rules each compare one ratio with a cutoff. The
cutoffs are chosen per stratum (by default per language) from documents labelled as good: from the loosest
on, a cutoff is accepted while an exact binomial test shows that it rejects fewer good documents than
allowed. Testing stops at the first failure, so the cutoffs of one rule need no correction among
themselves; the error probability is divided by the number of rules and strata (Bonferroni). A stratum
with too few labelled documents gets no cutoff and is left to the base rules.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, stored, strings
from mirrorline.sources import read_parquet_table

FALSE_REJECTIONS = 0.05  # of good documents in a stratum, all rules together
ERROR_PROBABILITY = 0.05  # that any stratum's promise fails
REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
#: Numerator, denominator and the cutoffs tried, loosest first.
RULES = {
    "symbols": ("n_symbols", "n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "capitals": ("n_capitals", "word_chars", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "duplicate_lines": ("n_dup_lines", "n_words", (0.2, 0.1, 0.05, 0.03, 0.02, 0.01)),
    "word_length": ("word_chars", "n_words", (40.0, 30.0, 20.0, 15.0, 12.0)),
}


def repeated_words(words: list[bytes], size: int = REPEAT_WORDS) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    single = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    windows = single
    for i in range(1, size):  # number the windows of i + 1 words, so that no two different ones are ever mixed up
        pairs = windows[: len(words) - i] * len(numbers) + single[i:]
        windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
        if counts.max() == 1:
            return 0
    change = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(counts[windows] > 1)
    change[found] += 1
    change[found + size] -= 1
    return int((change.cumsum() > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The text's COUNTS."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    blanks = int(histogram[0x09:0x0E].sum() + histogram[0x20])
    symbols, capitals = int(histogram[list(SYMBOLS)].sum()), int(histogram[0x41:0x5B].sum())
    return len(words), len(text) - blanks, symbols, len(lines) - len(set(lines)), repeated_words(words), capitals


def counts(text: Column) -> Column:
    """STRUCT of COUNTS for each whole text; null has none of anything."""

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ">")
    def measured(texts: pa.Array) -> pa.Array:
        table = np.array([measure(t) for t in strings(texts)], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(COUNTS))

    return measured(text)


def rejects_few(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether so few rejections would have a probability of at most ``error`` if the true rate were ``limit``."""
    if rejected >= good * limit:
        return False
    logs = (
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(limit) + (good - k) * math.log1p(-limit)
        for k in range(rejected + 1)
    )
    return math.fsum(map(math.exp, logs)) <= error


def ratio(rule: str) -> Column:
    part, whole, _ = RULES[rule]
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def cutoffs(measured: DataFrame, good: DataFrame, limit: float = FALSE_REJECTIONS, error: float = ERROR_PROBABILITY) -> list[tuple]:
    """Per stratum the accepted cutoff of each rule, or None: (stratum, cutoff, ...).

    ``measured`` has ``doc_id``, ``stratum`` and the counts; ``good`` the ``doc_id`` of documents labelled as good.
    """
    tried = [(rule, cutoff) for rule, (_, _, values) in RULES.items() for cutoff in values]
    rejected = [F.count_if(ratio(rule) > cutoff).alias(f"{rule}_{i}") for i, (rule, cutoff) in enumerate(tried)]
    sound = measured.join(good.select("doc_id").distinct(), "doc_id", "left_semi").where(~F.col("base_failed"))
    strata = sound.groupBy("stratum").agg(F.count("*").alias("good"), *rejected).collect()
    chosen = []
    for row in strata:
        found: dict[str, float | None] = dict.fromkeys(RULES)
        stopped: set[str] = set()
        for i, (rule, cutoff) in enumerate(tried):
            few = rejects_few(row[f"{rule}_{i}"], row.good, limit / len(RULES), error / (len(RULES) * len(strata)))
            if few and rule not in stopped:
                found[rule] = cutoff
            elif not few:
                stopped.add(rule)
        chosen.append((row.stratum, *found.values()))
    return chosen


def apply_rules(docs: DataFrame, good: DataFrame, stratum: Column) -> DataFrame:
    """Per document: ``doc_id``, the counts, ``base_failed``, ``kept`` and ``stratum``. A null stratum is one of its own."""
    found = docs.select("doc_id", F.coalesce(stratum.cast("string"), F.lit("")).alias("stratum"), counts(F.col("text")).alias("c"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(found.select("doc_id", "stratum", "c.*").withColumn("base_failed", failed), "quality-counts")
    schema = "stratum string, " + ", ".join(f"most_{rule} double" for rule in RULES)
    limits = docs.sparkSession.createDataFrame(cutoffs(measured, good), schema)
    passed = ~F.col("base_failed")
    for rule in RULES:
        passed &= F.coalesce(ratio(rule) <= F.col(f"most_{rule}"), F.lit(True))
    return measured.join(limits, "stratum", "left").select("doc_id", *COUNTS[:5], "base_failed", passed.alias("kept"), "stratum", COUNTS[5])


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs per language from ``labels.quality``."""
    good = read_parquet_table(spark, folder, "labels").where("quality = 1")
    return apply_rules(documents(spark, folder), good, F.col("lang"))
