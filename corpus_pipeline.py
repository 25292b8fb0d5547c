"""From raw documents to token ids: filter, remove duplicates at three levels, and encode.

Each stage takes the documents that the one before it kept and returns those that it keeps, with the
columns of ``documents``; the last one adds token ids. ``run`` writes every stage's result as Parquet in
the shared folder and reads it back, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm import bpe, decontamination, simhash, suffix_dedup, toxicity
from mirrorline.llm.texts import documents, stored, use_text_batches
from mirrorline.sources import read_parquet_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labelled ones takes for toxic."""
    use_text_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read_parquet_table(spark, sf_dir, "labels")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one of the smallest id, of each group of near copies."""
    use_text_batches(spark)
    return simhash.drop_near_duplicates(docs)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of the texts; ``n_chars`` follows."""
    use_text_batches(spark)
    return suffix_dedup.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    use_text_batches(spark)
    return decontamination.drop_contaminated(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    use_text_batches(spark)
    codec = bpe.Codec(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.withColumn("token_ids", codec.encode(F.col("text")))
    return ids.withColumn("decoded", codec.decode(F.col("token_ids")))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_strings),
    ("benchmark_decontamination", without_benchmarks),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
