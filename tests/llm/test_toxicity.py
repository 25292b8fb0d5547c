"""Toxicity scores on invented prose with invented insults, and on edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from mirrorline.llm import toxicity
from mirrorline.llm.texts import is_held_out

INSULTS = ["blockhead", "nitwit", "dimwit"]  # made up for the test


def prose(rng: random.Random, words: int, insults: int = 0) -> str:
    syllables = ["ta", "re", "min", "lo", "ser", "van", "ti", "ous", "en", "ka"]
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    for place in rng.sample(range(words), insults):
        made[place] = rng.choice(INSULTS)
    return " ".join(made)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(7)
    return toxicity.train([(prose(rng, 80), 0) for _ in range(300)] + [(prose(rng, 80, 5), 1) for _ in range(80)])


def test_held_out_texts(model):
    rng = random.Random(8)
    assert sum(model.score(prose(rng, 90, 5)) >= toxicity.THRESHOLD for _ in range(50)) >= 47
    assert sum(model.score(prose(rng, 90)) >= toxicity.THRESHOLD for _ in range(100)) <= 3


def test_a_toxic_passage_counts_however_long_the_rest_is(model):
    rng = random.Random(10)
    for words in (1000, 20_000):
        before, after = prose(rng, words), prose(rng, words)
        assert model.score(f"{before} {after}") < toxicity.THRESHOLD
        assert model.score(f"{before} {prose(rng, 90, 12)} {after}") >= toxicity.THRESHOLD


def test_documents_keep_their_columns_and_odd_texts_are_kept(spark, model):
    rng = random.Random(9)
    rows = [(1, prose(rng, 60), "a"), (2, prose(rng, 60, 8), "b"), (3, None, None), (4, "", "c"), (None, prose(rng, 5000), "d"), (1, "word", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(kept.select("score").toPandas()["score"].fillna("-")) == ["-", "a", "c", "d", "e"]


def test_labels_of_one_kind_give_zero(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert docs.select(toxicity.toxicity(model, F.col("text"))).first()[0] == pytest.approx(0)
    assert toxicity.drop_toxic(docs.limit(0), model).count() == 0


def test_labelled_texts_of_every_language(spark, sf01):
    """Trained on the labels outside the held-out quarter, the model finds toxic texts of each language in it.

    Only 22 of the toxic texts to learn from are Spanish, too few to tell their wording from chance.
    """
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    held_out = docs.join(labels.where("toxic is not null").where(is_held_out(F.col("doc_id"), 4, 2)), "doc_id")
    hits = held_out.withColumn("hit", (toxicity.toxicity(model, F.col("text")) >= toxicity.THRESHOLD).cast("int"))
    found = {(r.toxic, r.lang): r.share for r in hits.fillna("?", "lang").rollup("toxic", "lang").agg(F.avg("hit").alias("share")).collect()}
    print("judged toxic, by label and language:", found)
    assert min(found[1, lang] for lang in ("en", "fr", "de")) >= 0.6
    assert found[0, None] <= 0.02
