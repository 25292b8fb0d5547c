"""Removing every byte covered by a string of 200 bytes that also starts elsewhere in the corpus.

Equal strings are brought together by content. Of the short byte runs in a 200-byte window, the one with
the smallest hash is its anchor, so equal windows have equal anchors. Anchors that occur once are done
with. Around each other anchor a region is cut out that holds every window it can stand for, and equal
regions are counted as one. The regions of one anchor are lined up on it. A suffix array over their
symbols, one for each run of columns that tell them apart alike, gives for each region and column the
longest agreement with any other region, and hence which windows repeat. Windows that hold eight bytes
which no other region has in that place are left out of it beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.llm.suffix_array import shared_prefixes, suffix_array
from mirrorline.llm.texts import documents, stored, strings

LENGTH = 200
GRAM = 32  # bytes hashed for an anchor; a power of two
BLOCK_BITS = 17
BLOCK = 1 << (BLOCK_BITS - 1)  # windows looked at together
CHUNK_REGIONS = 1024  # regions sorted together, more only if one anchor has more
CROWDED = 10_000  # distinct regions of one anchor beyond which its windows are counted across the cluster; bounds a task's memory
SPANS = "array<struct<start:int,end:int>>"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each place on; arithmetic wraps around."""
    hashes = (data.astype(np.uint64) + np.uint64(0x9E37)) * np.uint64(0x9E3779B97F4A7C15)
    size = 1
    while size < GRAM:
        hashes = (hashes[:-size] ^ hashes[:-size] >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0xD6E8FEB86659FD93)


def anchors(text: bytes, length: int = LENGTH) -> np.ndarray:
    """Rows of anchor hash, its place, and the first and last start of the windows it stands for."""
    data, width = np.frombuffer(text, np.uint8), length - GRAM + 1
    found = []
    for at in range(0, len(data) - length + 1, BLOCK):
        hashes = gram_hashes(data[at : at + BLOCK + length - 1])
        low = np.uint64((1 << BLOCK_BITS) - 1)
        lowest, size = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
        while size * 2 <= width:
            lowest, size = np.minimum(lowest[:-size], lowest[size:]), size * 2
        if size < width:
            lowest = np.minimum(lowest[: size - width], lowest[width - size :])
        first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        last = np.append(first[1:], len(lowest)) - 1
        chosen = lowest[first]
        found.append(np.stack([(chosen >> np.uint64(BLOCK_BITS)).astype(np.int64), (chosen & low).astype(np.int64) + at, first + at, last + at]))
    if not found:
        return np.empty((4, 0), np.int64)
    rows = np.concatenate(found, axis=1)
    new = np.concatenate([[True], rows[1, 1:] != rows[1, :-1]])  # one anchor may have windows in two blocks
    ends = np.append(np.flatnonzero(new)[1:], rows.shape[1]) - 1
    return np.stack([*rows[:3, new], rows[3, ends]])


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """All anchors of all texts (``key``, ``text``)."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [anchors(t.encode(), length) for t in strings(batch.column(1))]
            keys = np.repeat(batch.column(0).to_numpy(), [m.shape[1] for m in marks])
            rows = np.concatenate([np.empty((4, 0), np.int64), *marks], axis=1)
            columns = [keys, rows[0], *(r.astype(np.int32) for r in rows[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "anchor", "place", "first", "last"])

    return docs.select("key", "text").mapInArrow(mark, "key long, anchor long, place int, first int, last int")


def region_rows(docs: DataFrame, length: int) -> DataFrame:
    """The region around each anchor in ``marks``, from ``start`` on; ``missing`` bytes lie before the text.

    ``rows`` is how many equal rows a text stands for.
    """
    before = length - GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, marks, rows in zip(batch.column(0).to_pylist(), strings(batch.column(1)), batch.column(2), batch.column(3).to_pylist()):
                data = text.encode()
                anchor, place, first, last = (marks.values.field(i).to_numpy() for i in range(4))
                start = place - before
                regions = [data[max(0, s) : s + before + length] for s in start.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(anchor), key, np.int64)),
                        pa.array(anchor),
                        pa.array(start),
                        pa.array(first - start),
                        pa.array(last - start),
                        pa.array(np.maximum(0, -start)),
                        pa.array(regions, pa.binary()),
                        pa.array(np.full(len(anchor), rows, np.int64)),
                    ],
                    ["key", "anchor", "start", "first", "last", "missing", "region", "rows"],
                )

    return docs.mapInArrow(cut, "key long, anchor long, start int, first int, last int, missing int, region binary, rows long")


def repeated_windows(anchor: np.ndarray, missing: np.ndarray, regions: list[bytes], copies: np.ndarray, length: int) -> np.ndarray:
    """For each region and each window start in it, whether the window occurs again. Rows come sorted by anchor."""
    width, starts = 2 * length - GRAM, np.arange(length - GRAM + 1)
    sizes = np.array([len(r) for r in regions])
    padded = b"".join((bytes(m) + r).ljust(width, b"\0") for m, r in zip(missing.tolist(), regions))
    data = np.frombuffer(padded, np.uint8).reshape(-1, width)
    column = np.arange(width)
    outside = (column < missing[:, None]) | (column >= (missing + sizes)[:, None])

    heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    number = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(anchor))))
    alone = np.zeros((len(data), width), bool)  # by the first of eight bytes
    alone[:, : width // 8 * 8 : 8] = only_ones(data[:, : width // 8 * 8].copy().view(np.uint64), number)
    open_windows = (within(alone, starts, length - 7) == 0) & (within(outside, starts, length) == 0)

    covered = np.zeros((len(data), width + 1), np.int32)
    covered[:, starts] += open_windows
    covered[:, starts + length] -= open_windows
    live = covered.cumsum(axis=1)[:, :-1] > 0
    live &= np.logical_or.reduceat(live & (copies[:, None] == 1), heads, axis=0)[number]  # copies need no proof
    new = new_columns(data, live, heads, number)
    telling = live & new[number]  # also where live rows agree: a row that is live alone there has no partner
    row, at = np.nonzero(np.pad(telling, ((0, 0), (0, 1)), constant_values=True))
    values = (number[row] * width + at) << 8 | data[row, np.minimum(at, width - 1)]
    symbols = np.unique(np.where(at < width, values, -1 - row), return_inverse=True)[1]  # each row ends in a symbol of its own
    order = suffix_array(symbols)
    shared = np.append(shared_prefixes(symbols, order), 0)
    longest = np.zeros(len(symbols), np.int64)
    longest[order] = np.maximum(shared[:-1], shared[1:])

    passed = np.concatenate([np.zeros((len(data), 1), np.int64), telling.cumsum(axis=1)], axis=1)
    begins = np.maximum.accumulate(np.where(new, column, 0), axis=1)[:, starts][number]  # of the run that a start is in
    skipped = np.take_along_axis(passed, begins, axis=1)
    offset = np.concatenate([[0], (passed[:-1, -1] + 1).cumsum()])
    agreed = longest[offset[:, None] + skipped]
    return (copies[:, None] > 1) | open_windows & (passed[:, starts + length] - skipped <= agreed)


def new_columns(data: np.ndarray, live: np.ndarray, heads: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Per group, the columns that may tell live rows apart in another way than the column before.

    Where live rows have no more than two values, a column repeats the one before if the same rows are live and
    the same rows have the first live row's value. One symbol then stands for both.
    """
    leading = np.minimum.reduceat(np.where(live, np.arange(len(data))[:, None], len(data) - 1), heads, axis=0)
    first = data == np.take_along_axis(data, leading, axis=0)[number]
    other = live & ~first
    low = np.minimum.reduceat(np.where(other, data, 255), heads, axis=0)
    plain = low >= np.maximum.reduceat(np.where(other, data, 0), heads, axis=0)
    alike = (live[:, 1:] == live[:, :-1]) & (~live[:, 1:] | (first[:, 1:] == first[:, :-1]))
    new = np.ones(low.shape, bool)
    new[:, 1:] = ~(np.logical_and.reduceat(alike, heads, axis=0) & plain[:, 1:] & plain[:, :-1])
    return new


def within(marked: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """How many of ``length`` columns from each start on are marked, for every row."""
    passed = np.concatenate([np.zeros((len(marked), 1), np.int32), marked.cumsum(axis=1, dtype=np.int32)], axis=1)
    return passed[:, starts + length] - passed[:, starts]


def only_ones(words: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Whether no other row of the same group has an entry's value in its column."""
    mixed = (words ^ words >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) + number[:, None].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(mixed, axis=0)
    same = np.diff(np.take_along_axis(mixed, order, axis=0), axis=0) == 0
    paired = np.zeros(words.shape, bool)
    paired[1:] |= same
    paired[:-1] |= same
    result = np.empty(words.shape, bool)
    np.put_along_axis(result, order, ~paired, axis=0)
    return result


def sorted_repeats(kinds: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in each distinct region, by suffix arrays over the regions of a few anchors at a time."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= CHUNK_REGIONS:
                table = pa.Table.from_batches(waiting)
                names = table.column(0).to_numpy()
                whole = int(np.searchsorted(names, names[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield table.slice(0, whole)
                    waiting = table.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield pa.Table.from_batches(waiting)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in chunks(batches):
            anchor, missing, copies = (table.column(n).to_numpy() for n in ("anchor", "missing", "copies"))
            again = repeated_windows(anchor, missing, table.column("region").to_pylist(), copies, length)
            edges = np.diff(np.pad(again.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            row, first = np.nonzero(edges == 1)
            last = np.nonzero(edges == -1)[1] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[row]), pa.array(table.column("id").to_numpy()[row]), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                ["anchor", "id", "from", "to"],
            )

    rows = kinds.repartition("anchor").sortWithinPartitions("anchor")
    return rows.mapInArrow(compare, "anchor long, id long, from int, to int")


def counted_repeats(kinds: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many regions for one task: windows are counted by digest across the cluster."""
    start = F.explode(F.sequence("missing", F.least(F.lit(length - GRAM), F.col("missing") + F.length("region") - length)))
    windows = kinds.where(F.length("region") >= length).select("anchor", "id", "copies", "missing", "region", start.alias("from"))
    window = F.substring("region", F.col("from") - F.col("missing") + 1, F.lit(length))
    windows = windows.select("anchor", "id", "copies", "from", F.md5(window).alias("digest"))
    again = windows.groupBy("anchor", "from", "digest").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    found = windows.join(again, ["anchor", "from", "digest"]).select("anchor", "id", "from")
    place = F.row_number().over(Window.partitionBy("anchor", "id").orderBy("from"))  # a region has no more windows than an anchor can be in
    runs = found.withColumn("run", F.col("from") - place).groupBy("anchor", "id", "run")
    return runs.agg(F.min("from").alias("from"), F.max("from").alias("to")).drop("run")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key`` and the byte ``spans`` of each text (``key``, ``text``) to remove; texts that keep everything have no row.

    Texts count as documents of their own unless both key and text are equal; those are copies.
    """
    if length < 2 * GRAM:
        raise ValueError(f"the length must be at least {2 * GRAM} bytes")
    marks = stored(anchor_rows(docs, length), "anchors")
    again = marks.groupBy("anchor").count().where("count > 1").select("anchor")
    mark = F.struct("anchor", "place", "first", "last")
    wanted = marks.join(again, "anchor", "left_semi").groupBy("key").agg(F.collect_set(mark).alias("marks"), F.count("*").alias("n"))
    # Equal rows have equal marks; they are looked at once, and count as often as they occur.
    wanted = wanted.select("key", "marks", (F.col("n") / F.size("marks")).cast("long").alias("rows"))
    regions = region_rows(docs.select("key", "text").join(wanted, "key").dropDuplicates(["key"]), length)
    regions = stored(regions.withColumn("id", F.xxhash64("missing", "region")), "regions")

    kinds = regions.groupBy("anchor", "missing", "region", "id").agg(F.sum("rows").alias("copies"))
    many = F.col("count") > CROWDED
    crowded = stored(regions.groupBy("anchor").count().where(many).select("anchor"), "busy-anchors")
    if not crowded.isEmpty():  # copies do not count
        distinct = regions.join(crowded, "anchor", "left_semi").select("anchor", "id").distinct()
        crowded = stored(distinct.groupBy("anchor").count().where(many).select("anchor"), "crowded-anchors")
    if crowded.isEmpty():
        repeats = sorted_repeats(kinds, length)
    else:
        kinds = stored(kinds, "distinct-regions")
        repeats = sorted_repeats(kinds.join(crowded, "anchor", "left_anti"), length).union(
            counted_repeats(kinds.join(crowded, "anchor", "left_semi"), length)
        )
    hits = regions.drop("region", "missing", "rows").join(repeats, ["anchor", "id"]).where("from <= last and to >= first")
    start = F.col("start") + F.greatest("from", "first")
    end = F.col("start") + F.least("to", "last") + length
    spans = hits.groupBy("key").agg(F.collect_list(F.struct(start.alias("start"), end.alias("end"))).alias("spans"))
    return stored(spans, "repeated-spans")


def with_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc`` (all columns of ``docs``, which needs ``doc_id`` and ``text``) and the ``spans`` to remove from it."""
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", F.struct("*").alias("doc"))
    return rows.select("key", "doc").join(repeated_spans(rows, length), "key", "left").select("doc", "spans")


def without(data: bytes, spans: pa.Scalar) -> tuple[bytes, int]:
    """``data`` without the union of ``spans``, and the number of maximal runs removed."""
    if not spans.is_valid:
        return data, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, spans.values.field(0).to_numpy(), 1)
    np.add.at(change, spans.values.field(1).to_numpy(), -1)
    gone = change.cumsum()[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings removed from ``text``. Characters cut in half go as well; null stays null."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rest = (without(t.encode(), s)[0].decode(errors="ignore") if s.is_valid else t for t, s in zip(strings(texts), spans))
        return pa.array([r if t.is_valid else None for r, t in zip(rest, texts)], pa.string())

    rows = with_spans(docs, length).withColumn("kept", kept("doc.text", "spans"))
    return rows.select(*(F.col("kept" if c == "text" else f"doc.`{c}`").alias(c) for c in docs.columns))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What removing strings of 200 bytes that occur twice leaves of every document."""

    @F.arrow_udf("struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>")
    def outcome(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(strings(texts), spans):
            data = text.encode()
            rest, runs = without(data, found)
            rows.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = with_spans(documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc.doc_id", outcome("doc.text", "spans").alias("o")).select("doc_id", "o.*")
