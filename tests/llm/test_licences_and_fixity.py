"""Licence notices against a plain comparison, and damage found in replicas."""

from __future__ import annotations

from pyspark.sql import functions as F

from mirrorline.llm import licences, warc_fixity


def dice(a: str, b: str) -> float:
    x, y = (licences.bigrams(licences.words(t)) for t in (a, b))
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 0.0


def test_every_line_against_every_template(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    got = {r.doc_id: r for r in licences.scan_licences(spark, odd).collect()}
    assert sum(r.licence is not None for r in got.values()) > 5
    for doc in docs:
        best = {i: max((dice(line, t), name) for name, t in licences.TEMPLATES.items()) for i, line in enumerate((doc.text or "").split("\n"))}
        want = {i: round(score, 9) for i, (score, _) in best.items() if score >= licences.SIMILARITY}
        assert {n.first_line: round(n.similarity, 9) for n in got[doc.doc_id].notices if n.first_line == n.last_line} == want


def test_notice_over_several_lines_and_odd_texts(spark):
    rows = [(1, "text\n\nLicensed under the\nApache License,\nVersion 2.0\n\nmore"), (2, None), (3, ""), (4, "released under the mit licence"), (5, "a " * 50000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, licence int")
    got = {r.doc_id: [(n.licence, n.first_line, n.last_line) for n in r.n] for r in docs.select("doc_id", licences.licences(F.col("text")).alias("n")).collect()}
    assert got == {1: [("Apache-2.0", 2, 4)], 2: [], 3: [], 4: [], 5: []}


def test_full_texts_headers_and_notices_within_passages():
    known = licences.Templates([*licences.TEMPLATES.items(), *licences.HEADERS, *licences.full_texts()], licences.SIMILARITY)
    other = "\n".join(f"line {i} holds word{i} and word{i + 1}" for i in range(300))
    for licence, text in [*licences.HEADERS, *licences.full_texts()]:
        for whole in (text, f"{other}\n{text}\n{other}", f"{other} {' '.join(text.split())} {other}"):
            found = known.scan(whole)
            assert max(found, key=lambda m: m[1])[0] == licence, (licence, found)
    assert known.scan(f"{other}\nsome words before it. Released under the\nMIT License. And many more words that follow\n{other}") == [("MIT", 1.0, 300, 301)]
    assert known.scan(other) == []


def test_audit_finds_exactly_the_damage(spark, sf0001):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet")
    records = warc_fixity.stored(warc_fixity.warc_records(pages, 20), "records")
    rows = sorted((r.file, r.start, r.record) for r in records.collect())
    assert all(b[1] == a[1] + len(a[2].encode()) for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    changed, lost = rows[3], rows[17]
    replica = [(f, s, r.replace("html", "HTML") if (f, s, r) == changed else r) for f, s, r in rows if (f, s, r) != lost]
    replica = spark.createDataFrame([*replica, (99, 0, None)], "file long, start long, record string")
    for range_bytes in (1 << 20, 512):
        found = {(r.file, r.start): r.damage for r in warc_fixity.audit(records, replica, range_bytes).collect()}
        assert found == {changed[:2]: "changed", lost[:2]: "missing", (99, 0): "added"}
    assert warc_fixity.audit(records, records, 512).count() == 0
    assert warc_fixity.audit(records.limit(0), records.limit(0)).count() == 0
