"""Fingerprints, complete candidate keys, and components against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from mirrorline.llm import simhash
from mirrorline.llm.components import components, towards_smallest


def brute_force(prints: dict[int, int]) -> dict[int, int]:
    """Smallest id reachable over links of three bits or fewer."""
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_equals_the_sql_hash(spark):
    text = "One two THREE four\tfive two three"
    words = text.lower().split()
    shingles = [(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] % 2**64 for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Two words") == simhash.fingerprint("two  words") != 0


def test_all_pairs_within_three_bits_are_found(spark):
    rng = np.random.default_rng(5)
    values = set()
    for start in rng.integers(0, 2**63, 40, dtype=np.int64).tolist():
        values.add(start)
        for _ in range(15):
            flipped = start
            for bit in rng.choice(63, rng.integers(1, 6), replace=False).tolist():
                flipped ^= 1 << bit
            values.add(flipped)
    values = sorted(values)
    want = {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    got = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"))
    assert {(r.a, r.b) for r in got.collect()} == want
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()  # the keys are many times the input


def test_documents(spark, sf0001):
    rows = [(3, "a b c d"), (7, "a b c d"), (5, None), (9, ""), (11, "word " * 30000), (None, "a b c d"), (9, "")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fp string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(3, 3), (7, 3), (5, 5), (9, 5), (11, 11), (None, 3)}
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [3, 5, 11]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = simhash.document_components(spark, sf0001).collect()
    prints = {r.doc_id: simhash.fingerprint(r.text or "") for r in docs.collect()}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == brute_force(prints)


def test_one_row_stays_of_repeated_rows_and_of_copies_without_an_id(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "other words under one id"), (None, "no id here"), (None, "no id here"), (None, "NO ID here"), (2, "e f g")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, key string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect()) == [(0, "no id here"), (1, "a b c d"), (1, "other words under one id"), (2, "e f g")]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    rng = np.random.default_rng(1)
    order = rng.permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001), (5000, 5000)], "x long, y long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {**{n: 0 for n in range(1, 300)}, 1001: 1000}


def test_links_are_not_broadcast(spark):
    one_round = towards_smallest(spark.createDataFrame([(2, 1), (3, 1), (4, 3)], "node long, root long"))
    assert {(r.node, r.root) for r in one_round.collect()} == {(2, 1), (3, 1), (4, 1)}
    assert "Broadcast" not in one_round._jdf.queryExecution().executedPlan().toString()
