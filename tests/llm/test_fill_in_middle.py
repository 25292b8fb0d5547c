"""Fill-in-the-middle texts against a plain version, and exact round trips."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from mirrorline.llm import fill_in_middle as fim

TEXTS = ["", None, "one line", "a\nb\nc\n", "\n\n\n", "no end\nat last", "東京\n🙂🙂\nx", "holds <M> a mark\n", "same\n", "same\n", "w x. y! z\n" * 3_000]
PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "word": r"[^\s]*\s|[^\s]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def plainly(doc_id, text, unit, rates):
    """The definition: split by a pattern, join the parts."""
    units, (h1, h2, h3, h4) = re.findall(PATTERNS[unit], text), fim.draws(7, doc_id)
    n = len(units)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or "<M>" in text or h3 % 100 >= rates.rearranged:
        return n, "plain", None, None, text
    if h4 % 100 < rates.suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", PATTERNS)
@pytest.mark.parametrize("rates", [fim.Rates(), fim.Rates(rearranged=60, suffix_first=20)])
def test_equals_the_plain_version_and_can_be_undone(spark, unit, rates):
    rows = [(None if i == 3 else i, t, "other") for i, t in enumerate(TEXTS * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    made = docs.select("doc_id", "text", fim.fill_in_middle(F.col("doc_id"), F.col("text"), unit, rates=rates).alias("r"))
    got = made.select("doc_id", "text", "r.*", fim.restore(F.col("r.output"), F.col("r.form")).alias("restored")).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[2:7] == plainly(r.doc_id, r.text or "", unit, rates)
        assert r.restored == (r.text or "")


def test_digests_of_every_document(spark, odd):
    rows = fim.rearranged_digests(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert sorted((r.doc_id, r.restored_sha256) for r in rows) == sorted(map(tuple, docs))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert docs.select(fim.fill_in_middle(F.col("doc_id"), F.col("text"))).count() == 0
