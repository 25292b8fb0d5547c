"""Removing benchmark passages from training text.

Every window of ten consecutive words of a benchmark item goes into a hash set that is broadcast to
the workers; an item of fewer words is one window. Documents are scanned window by window. The set is
keyed by the words themselves, so a hit is an exact match and needs no second look.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.texts import documents, stored, strings
from mirrorline.sources import read_parquet_table

WINDOW_WORDS = 10
BROADCAST_CHARACTERS = 64_000_000  # of benchmark text in one broadcast set
#: Digits, letters in lower case and bytes above ASCII are kept, all other bytes become spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOUND = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class WindowSet:
    """The windows of some benchmark items, as numbered words, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window_words: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for item, text in items:
            found = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text or "")], np.int32)
            size = min(window_words, len(found))
            for i in range(len(found) - size + 1 if size else 0):
                holders = self.windows[size].setdefault(found[i : i + size].tobytes(), set())
                if item is not None:
                    holders.add(str(item))

    def scan(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, maximal runs of hit words (start, end), and the items found."""
        mine = words(text)
        numbers = np.fromiter(map(self.numbers.get, mine, repeat(0)), np.int32, len(mine))
        foreign = np.concatenate([[0], np.cumsum(numbers == 0)])
        change, items = np.zeros(len(mine) + 1, np.int64), set()
        for size, known in self.windows.items():
            for i in np.flatnonzero(foreign[size:] == foreign[:-size]).tolist():
                holders = known.get(numbers[i : i + size].tobytes())
                if holders is not None:
                    change[i] += 1
                    change[i + size] -= 1
                    items |= holders
        if not change.any():
            return len(mine), [], items
        edges = np.flatnonzero(np.diff(np.concatenate([[0], change.cumsum() > 0, [0]])))
        return len(mine), edges.reshape(-1, 2).tolist(), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, as maximal runs."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def with_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc`` (all columns of ``docs``) and ``found``: the number of words, hit word spans and items of each text.

    ``benchmark`` holds ``item_id`` and ``text``. Its size is measured first. Beyond one broadcast it is
    taken in parts, each scanned against all documents, with the rows kept in the shared folder between.
    Words of an item without an id are hit, but the item is not named. Null texts have no words.
    """
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / BROADCAST_CHARACTERS) or 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    rows = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for i in range(parts):
        chosen = items.where(part == i).toLocalIterator()
        shipped = docs.sparkSession.sparkContext.broadcast(WindowSet(((r.item_id, r.text) for r in chosen), window_words))

        @F.arrow_udf(FOUND)
        def scanned(texts: pa.Array, before: pa.Array) -> pa.Array:
            found = []
            for text, earlier in zip(strings(texts), before):
                n, spans, names = shipped.value.scan(text)
                if earlier.is_valid:
                    known = earlier.as_py()
                    spans = merged([*spans, *((s["start"], s["end"]) for s in known["spans"])])
                    names |= set(known["items"])
                found.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(names)})
            kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
            return pa.array(found, kind)

        rows = rows.select("doc", scanned("doc.text", "found").alias("found"))
        if i < parts - 1:
            rows = stored(rows, "decontamination")
    return rows


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    return with_hits(docs, benchmark, window_words).where(F.size("found.spans") == 0).select("doc.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the ``benchmark`` table, and a digest of the items found there."""
    rows = with_hits(documents(spark, folder).select("doc_id", "text"), read_parquet_table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select(
        "doc.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
