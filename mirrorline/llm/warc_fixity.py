"""Comparing replicas of web archives by Merkle trees over offset ranges.

Each record of a WARC file is hashed. The hashes of the records that start within one range of offsets, in
order, are hashed together, those of sixteen neighbouring ranges again, and so on up to one root per file.
Equal roots mean equal files. Below a differing root only the differing branches are followed down, so
finding a few damaged records among billions joins little more than the top of the trees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.llm.texts import stored

RANGE_BYTES = 1 << 20
BRANCHES = 16
PAGES_PER_FILE = 1000


def warc_records(pages: DataFrame, pages_per_file: int = PAGES_PER_FILE) -> DataFrame:
    """Pages (``page_id``, ``url``, ``html``) as WARC resource records: ``file``, ``start`` (byte offset), ``record``.

    A file holds the pages of one range of ids, in order. A null url or html is written as empty, a null id goes
    with id 0.
    """
    html, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"),
    )
    number = F.coalesce("page_id", F.lit(0))
    rows = pages.select(
        F.floor(number / pages_per_file).alias("file"), number.alias("page"), F.concat(head, html, F.lit("\r\n\r\n")).alias("record")
    )
    before = Window.partitionBy("file").orderBy("page", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("start"), "record")


def joint_hash(order: str, digest: str) -> Column:
    """One hash for the hashes of a group, each with its place."""
    parts = F.array_sort(F.collect_list(F.struct(order, digest)))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p[order].cast("string"), p[digest])), ","), 256)


def record_hashes(records: DataFrame) -> DataFrame:
    """``file``, ``start`` and ``digest`` of each record; a null record has the digest of an empty one."""
    return records.select("file", "start", F.sha2(F.coalesce("record", F.lit("")), 256).alias("digest"))


def tree(hashes: DataFrame, levels: int, range_bytes: int = RANGE_BYTES) -> list[DataFrame]:
    """The tree's levels from the lowest ranges up to one root per file: ``file``, ``span``, ``digest``."""
    rows = hashes.groupBy("file", F.floor(F.col("start") / range_bytes).alias("span")).agg(joint_hash("start", "digest").alias("digest"))
    found = [stored(rows, "fixity")]
    for _ in range(levels):
        above = found[-1].groupBy("file", F.floor(F.col("span") / BRANCHES).alias("up")).agg(joint_hash("span", "digest").alias("digest"))
        found.append(stored(above.withColumnRenamed("up", "span"), "fixity"))
    return found


def differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or which only one side has, with both digests."""
    both = left.withColumnRenamed("digest", "left").join(right.withColumnRenamed("digest", "right"), keys, "full")
    return both.where(~F.col("left").eqNullSafe(F.col("right")))


def audit(original: DataFrame, replica: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records that differ between two sets of WARC records (``file``, ``start``, ``record``).

    Returns ``file``, ``start``, ``damage`` (``changed``, ``missing`` from the replica, or ``added`` to it) and both
    digests. Repeated rows count: a record that one side holds twice is ``changed``.
    """
    sides = [stored(record_hashes(side), "record-hashes") for side in (original, replica)]
    sides = [side.groupBy("file", "start").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest")) for side in sides]
    last = max(side.agg(F.max("start")).first()[0] or 0 for side in sides)
    levels, spans = 0, last // range_bytes
    while spans:
        levels, spans = levels + 1, spans // BRANCHES
    trees = [tree(side, levels, range_bytes) for side in sides]
    suspects = differing(trees[0][-1], trees[1][-1], ["file", "span"])
    for level in range(levels - 1, -1, -1):
        above = suspects.select("file", F.col("span").alias("up"))
        below = [t[level].withColumn("up", F.floor(F.col("span") / BRANCHES)).join(above, ["file", "up"], "left_semi").drop("up") for t in trees]
        suspects = stored(differing(*below, ["file", "span"]), "fixity")
    places = suspects.select("file", "span")
    below = [s.withColumn("span", F.floor(F.col("start") / range_bytes)).join(places, ["file", "span"], "left_semi").drop("span") for s in sides]
    damage = F.when(F.col("right").isNull(), "missing").when(F.col("left").isNull(), "added").otherwise("changed")
    return differing(*below, ["file", "start"]).select("file", "start", damage.alias("damage"), "left", "right").toDF(
        "file", "start", "damage", "original_sha256", "replica_sha256"
    )
