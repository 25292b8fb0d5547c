"""Language, quality and quality-rule verdicts: held-out accuracy, exact counts and edge cases."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from mirrorline.llm import language_id, quality_classifier, quality_rules
from mirrorline.llm.texts import training_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [(1, None), (2, ""), (3, "123 !!"), (None, "word " * 40000), (5, "été"), (5, "été")]


def plain_counts(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed


def test_quality_counts_are_exact(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = {r.doc_id: r for r in quality_rules.check_quality(spark, folder).collect()}
        for doc in spark.read.parquet(f"{folder}/documents.parquet").collect():
            row = got[doc.doc_id]
            assert tuple(row)[1:7] == plain_counts(doc.text)
            assert not (row.base_failed and row.kept)


def test_cutoffs_hold_their_promise(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = quality_rules.apply_rules(docs, labels.where("quality = 1"), F.lit(None)).join(labels, "doc_id").where("not base_failed")
    good, bad = (judged.where(f"quality = {q}") for q in (1, 0))
    assert good.where("not kept").count() <= quality_rules.FALSE_REJECTIONS * good.count()
    assert quality_rules.rejects_few(0, 300, 0.01, 0.05) and not quality_rules.rejects_few(0, 298, 0.01, 0.05)
    assert bad.count() > 0


def test_language_of_held_out_documents(spark, sf001):
    found = language_id.identify_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    tested = found.where("held_out and lang is not null and lang_pred <> 'und'")
    assert tested.where("lang_pred = lang").count() >= 0.98 * tested.count() > 0
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    model = language_id.fit(spark.read.parquet(f"{sf001}/documents.parquet"))
    named = docs.select("doc_id", language_id.language(model, F.col("text")).alias("l")).collect()
    assert [r.l.lang == "und" for r in named] == [True, True, True, False, False, False]
    assert language_id.fit(docs.withColumn("lang", F.lit(None).cast("string"))).predict("text")[0] == "und"


def test_many_languages_have_distant_codewords():
    for n in (2, 4, 5, 6, 40):
        code = language_id.codewords(n)
        assert len({tuple(row) for row in code.tolist()}) == n


def test_quality_of_held_out_documents(spark, sf001):
    found = quality_classifier.score_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert found.where("predicted = quality").count() >= 0.95 * found.count() > 0
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id long, text string")
    none = quality_classifier.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality_classifier.quality(none, F.col("text"))).collect()} == {0.5}


def test_training_samples_are_cut_before_the_shuffle(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    sample = training_sample(docs, labels, "toxic", toxic_rows := 20)
    assert sample.groupBy("label").count().where(F.col("count") > toxic_rows).isEmpty()
    assert "WindowGroupLimit" in sample._jdf.queryExecution().executedPlan().toString()
