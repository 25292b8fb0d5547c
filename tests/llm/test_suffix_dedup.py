"""Repeated strings against a plain count of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from mirrorline.llm import suffix_dedup


def plain_result(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    results = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        rest = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        results.append((len(d), sum(gone), runs, hashlib.sha256(rest).hexdigest()))
    return results


def made_texts() -> list[str | None]:
    rng = random.Random(3)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefgh é\n", k=n))

    passage, long = prose(450), prose(9000)
    edited = [long[:i] + rng.choice("xyz") + long[i + 1 :] for i in rng.sample(range(9000), 12)]
    around = [prose(rng.randint(0, 300)) + passage + prose(rng.randint(0, 300)) for _ in range(30)]
    cut = [prose(99) + passage[: rng.randint(150, 260)] + "!" for _ in range(10)]
    odd = ["", None, "ab" * 5000, "a" * 1000, passage, passage, long[100:299], long[100:300], prose(200_000) + passage]
    passages = [prose(rng.randint(60, 190)) for _ in range(12)]
    recombined = [prose(120) + "".join(rng.sample(passages, 4)) + prose(120) for _ in range(30)]
    return [long, *edited, *around, *cut, *odd, prose(150), *recombined]


def test_recombined_passages():
    """Texts that share passages of 60 to 190 bytes in new combinations, around one anchor."""
    rng, length, before = random.Random(4), 200, 200 - suffix_dedup.GRAM
    width = before + length
    for _ in range(400):
        sources = [bytes(rng.choices(b"abcdefgh", k=width)) for _ in range(rng.randint(2, 4))]
        anchor = bytes(rng.choices(b"abcdefgh", k=suffix_dedup.GRAM))
        sources = [s[:before] + anchor + s[length:] for s in sources]
        regions = set(sources)
        for _ in range(rng.randint(1, 3)):
            made = bytearray(rng.choices(b"abcdefgh", k=width))
            left, right = (rng.randint(60, 190) for _ in range(2))
            made[length - left : length] = rng.choice(sources)[length - left : length]
            made[before : before + right] = rng.choice(sources)[before : before + right]
            made[before:length] = anchor
            regions.add(bytes(made))
        regions = rng.sample(sorted(regions), len(regions))
        ones, none = np.ones(len(regions), np.int64), np.zeros(len(regions), np.int64)
        got = suffix_dedup.repeated_windows(none, none, regions, ones, length)
        counts = Counter((i, r[i : i + length]) for r in regions for i in range(before + 1))
        assert got.tolist() == [[counts[i, r[i : i + length]] > 1 for i in range(before + 1)] for r in regions]


@pytest.mark.parametrize("crowded", [50_000, 5])
def test_every_byte(spark, tmp_path, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeated_text(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_result(texts, 200)


def test_columns_and_edge_cases(spark):
    rows = [(1, "x" * 300, "a"), (1, "x" * 300, "a"), (None, None, "b"), (2, "plain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = suffix_dedup.drop_repeats(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in kept.collect()))) == sorted(
        map(str, [(1, "", "a"), (1, "", "a"), (None, None, "b"), (2, "plain", None)])
    )
    assert suffix_dedup.drop_repeats(docs.limit(0)).count() == 0


def test_small_tables(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    got = {r.doc_id: tuple(r)[1:] for r in suffix_dedup.repeated_text(spark, sf0001).collect()}
    assert [got[d.doc_id] for d in docs] == plain_result([d.text for d in docs], 200)


def test_equal_rows_are_looked_at_once(spark, monkeypatch):
    counted, keep = [], suffix_dedup.stored

    def stored(df, job):
        result = keep(df, job)
        if job == "regions":
            counted.append(result.count())
        return result

    monkeypatch.setattr(suffix_dedup, "stored", stored)
    text = "".join(random.Random(6).choices("abcdefgh", k=2000))
    for copies in (2, 200):
        docs = spark.createDataFrame([(None, text)] * copies + [(1, text[500:900] + "!"), (2, "plain")], "doc_id long, text string")
        kept = [r.text for r in suffix_dedup.drop_repeats(docs).collect()]
        assert sorted(kept) == [""] * copies + ["!", "plain"]
    assert counted[0] == counted[1]
