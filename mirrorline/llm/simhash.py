"""Near-duplicate documents by SimHash, found through the binary Golay code.

Two documents are linked if their 64-bit fingerprints differ in at most three bits. Candidates share a
key. The four quarters of two such fingerprints cannot all differ, and of the other 48 bits one half
differs in at most one. A key is therefore an equal quarter plus a Golay codeword near 23 bits of one
half. The code is perfect: each 23-bit word has one nearest codeword, and a word one bit away finds the
same codeword among those of its own neighbours, of which there are at most six.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.components import components
from mirrorline.llm.texts import documents, stored, strings

SEED = 42
SHINGLE_WORDS = 3
MOST_BITS = 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK_BITS = 23, 11


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    words = text.encode().lower().split()  # as bytes, only A-Z change case and only ASCII white space splits
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint as BIGINT; null counts as empty."""

    @F.arrow_udf("long")
    def computed(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint(t, shingle_words) for t in strings(texts)), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return computed(text)


@functools.cache
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper 12 bits, remainder of each single bit, and the error that each remainder stands for."""

    def remainder(word: int) -> int:
        for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - CHECK_BITS)
        return word

    upper = np.array([remainder(high << CHECK_BITS) for high in range(1 << (LENGTH - CHECK_BITS))], np.int64)
    single = np.array([remainder(1 << bit) for bit in range(LENGTH)], np.int64)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            errors[functools.reduce(np.bitwise_xor, single[list(bits)])] = sum(1 << b for b in bits)
    return upper, single, errors


def codewords(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word, the number of the codeword nearest to it, then to each word one bit away (24 columns)."""
    upper, single, errors = golay_tables()
    remainders = (words & ((1 << CHECK_BITS) - 1)) ^ upper[words >> CHECK_BITS]
    flips = np.concatenate([[0], 1 << np.arange(LENGTH)])
    changed = np.concatenate([[0], single])
    return (words[:, None] ^ flips ^ errors[remainders[:, None] ^ changed]) >> CHECK_BITS


def segment_words(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each quarter and each half of the rest: the quarter (with a number for the pair) and 23 bits of the half."""
    quarters = [(prints >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(np.int64) for i in range(4)]
    found = []
    for i in range(4):
        a, b, c = (quarters[j] for j in range(4) if j != i)
        rest = a | b << 16 | c << 32
        for half in range(2):
            found.append((quarters[i] | (2 * i + half) << 16, rest >> 24 * half & ((1 << LENGTH) - 1)))
    return found


def keys(prints: Column, neighbours: bool) -> Column:
    """Keys of a fingerprint: of its own codewords, or also of its neighbours'."""

    @F.arrow_udf("array<int>")
    def computed(column: pa.Array) -> pa.Array:
        values = column.to_numpy(zero_copy_only=False).view(np.uint64)
        parts = []
        for quarter, word in segment_words(values):
            numbers = codewords(word)
            numbers = np.sort(numbers, axis=1) if neighbours else numbers[:, :1]
            new = np.ones(numbers.shape, bool)
            new[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
            parts.append(np.where(new, quarter[:, None] << 12 | numbers, -1))
        table = np.concatenate(parts, axis=1) if parts else np.empty((0, 0), np.int64)
        kept = table >= 0
        ends = np.concatenate([[0], kept.sum(axis=1).cumsum()])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(table[kept].astype(np.int32)))

    return computed(prints)


def linked_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs of distinct fingerprints (column ``fp``) that differ in 1 to ``most_bits`` bits: ``a``, ``b``.

    Each fingerprint has up to 56 keys, but Spark judges their table by the size of the fingerprints and would broadcast it.
    So the join is told to sort and merge.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys are complete for up to {MOST_BITS} differing bits")
    own = prints.select(F.col("fp").alias("a"), F.explode(keys(F.col("fp"), neighbours=False)).alias("key"))
    near = prints.select(F.col("fp").alias("b"), F.explode(keys(F.col("fp"), neighbours=True)).alias("key"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return own.join(near.hint("merge"), "key").where((F.col("a") < F.col("b")) & (differing <= most_bits)).select("a", "b").distinct()


def keyed(docs: DataFrame) -> DataFrame:
    """``doc`` (all columns of ``docs``) and a ``key`` that only rows with equal id and text share."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("doc"))


def linked_groups(docs: DataFrame, shingle_words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``key`` and ``fp`` per document, and per fingerprint its first document and its component's.

    The first document (``unnamed``, ``doc_id``, ``key``) is the one of the smallest id, any id coming before none.
    """
    prints = keyed(docs).select("doc.doc_id", "key", fingerprints(F.col("doc.text"), shingle_words).alias("fp"))
    prints = stored(prints, "fingerprints")
    identity = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "key")
    first = stored(prints.groupBy("fp").agg(F.min(identity).alias("first")), "distinct-fingerprints")
    links = linked_fingerprints(first.select("fp"), most_bits)
    named = first.hint("merge")  # it grows with the documents
    links = links.join(named.toDF("a", "first_a"), "a").join(named.toDF("b", "first_b"), "b").select("first_a", "first_b")
    roots = components(links).toDF("first", "root")
    return prints, first.join(roots.hint("merge"), "first", "left").select("fp", "first", F.coalesce("root", "first").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (hex), ``component_id``, the smallest id linked to it, directly or not.

    ``docs`` needs ``doc_id`` and ``text``. Equal fingerprints count as one throughout, so large groups
    of copies cost one row. A document without an id is in its component but never names it.
    """
    prints, groups = linked_groups(docs, shingle_words, most_bits)
    named = groups.select("fp", F.when(~F.col("root.unnamed"), F.col("root.doc_id")).alias("component_id"))
    return prints.join(named, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` for each group of linked documents: that of the smallest id, or any if none has an id."""
    prints, groups = linked_groups(docs, shingle_words, most_bits)
    kept = groups.where("first = root").select("first.key")
    copied = prints.groupBy("key").count().where("count > 1").select("key")
    copied = stored(kept.join(copied, "key", "left_semi"), "kept-copies")
    rows = keyed(docs)
    if copied.isEmpty():
        return rows.join(kept, "key", "left_semi").select("doc.*")
    single = rows.join(kept.join(copied, "key", "left_anti"), "key", "left_semi")
    return single.union(rows.join(copied, "key", "left_semi").dropDuplicates(["key"])).select("doc.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(documents(spark, folder))
