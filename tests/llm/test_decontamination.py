"""Benchmark hits against a plain search, in one broadcast and in parts."""

from __future__ import annotations

import hashlib
import re

import pytest

from mirrorline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items):
    mine, hit, found = plain_words(text), set(), set()
    for item, item_text in items:
        theirs = plain_words(item_text)
        size = min(10, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(mine) - size + 1 if size else 0):
            if tuple(mine[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(mine), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("characters", [64_000_000, 2000])
def test_every_document_of_the_small_tables(spark, sf0001, odd, characters, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_CHARACTERS", characters)
    for folder in (sf0001, odd)[: 2 if characters > 2000 else 1]:
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
        got = {r.doc_id: tuple(r)[1:] for r in decontamination.benchmark_hits(spark, folder).collect()}
        assert got == {d.doc_id: plain_search(d.text, items) for d in docs}
        assert any(r[4] for r in got.values())


def test_odd_texts_and_short_items(spark):
    items = [(3, "Short ITEM here"), (10, "short item"), (None, "naïve Ärger"), (5, ""), (6, None)]
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, found int")
    texts = ["a short-item, here!", "short", None, "", "NAÏVE naïve Ärger", "short item " * 20000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, doc string")
    for row in decontamination.with_hits(docs, benchmark).collect():
        n, hit, named, _, _ = plain_search(row.doc.text, items)
        spans = row.found.spans
        assert (n, hit, named) == (row.found.n_words, sum(s.end - s.start for s in spans), len(row.found["items"]))
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)
    assert decontamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
