"""The corpus pipeline on the small tables: each stage's decisions hold for what it returns."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from mirrorline.llm import simhash


def test_stages_in_order(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = first = spark.read.parquet(f"{folder}/documents.parquet")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = corpus_pipeline.stored(stage(spark, docs, folder), name)
            assert kept.dtypes == docs.dtypes
            assert 0.5 * docs.count() < kept.count() <= docs.count()
            if name == "simhash_near_dedup":
                assert simhash.near_duplicates(kept).where("doc_id <> component_id").isEmpty()
            docs = kept
        last = corpus_pipeline.encoded(spark, docs, folder)
        assert last.columns == [*first.columns, "token_ids", "decoded"]
        assert last.where("size(token_ids) > 0").count() > 0


def test_run_on_an_empty_table(spark, sf0001, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
