"""Bulk changes to a source table: serial-id inserts and ``UPDATE ... SET ... WHERE id BETWEEN``.

Both stay parallel at any size. Serial ids come from row counts per segment of a batch and their
running sums, never from one window over all rows of a batch.

Rows are never paired with the ranges that hold them. A range is cut into aligned blocks of 1, 16, 256, ...
ids: at most 30 of a size, however wide the range. Requests that share a block are reduced to the latest,
and each row then looks up the one block of each size that it lies in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.functions.temporal import timestamp_to_epoch_micros
from mirrorline.operators import ordered

SEGMENT_ROWS = 65_536
BITS = 4  # each size of block is 2**BITS times the one below
SIZES = 64 // BITS
DAY_MICROS = 86_400_000_000


def insert_rows(base: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str]) -> DataFrame:
    """Append ``rows`` to ``base``, giving the k-th row in ``order`` the id ``max(base id) + k``.

    An empty ``rows`` changes nothing. ``order`` names the batch column and an integral row number:
    rows are numbered within ranges of it, and range and batch sizes are summed in order.
    """
    batch, row = order
    start = F.coalesce(base.select(F.max(id_col)).scalar(), F.lit(0))  # the current largest id
    segments = rows.withColumns({ordered.HOT: F.lit(True), ordered.SEG: F.floor(F.col(row) / SEGMENT_ROWS)})
    numbered = ordered.row_numbers(segments, [batch], [row], "_k")
    sizes = rows.groupBy(F.col(batch).cast("long").alias(ordered.SEG)).count()
    before = ordered.rows_before_segments(sizes, []).toDF("_batch", "_earlier")
    placed = numbered.join(before, numbered[batch] == before["_batch"])
    inserted = placed.withColumn(id_col, (start + F.col("_earlier") + F.col("_k")).cast(base.schema[id_col].dataType))
    return base.unionByName(inserted.select(*base.columns))


def _bits(size: Column) -> Column:
    return (size * BITS).cast("int")


def _block(value: Column, size: Column) -> Column:
    return F.call_function("shiftright", value, _bits(size))


def _blocks_inside(lo: Column, hi: Column, size: Column) -> tuple[Column, Column]:
    """First and last block of a size that lie within lo to hi; the first is larger if none does."""
    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), _bits(size)) - 1
    first = _block(lo, size) + (lo.bitwiseAND(low_bits) != 0).cast("long")
    last = _block(hi, size) - (hi.bitwiseAND(low_bits) != low_bits).cast("long")
    return first, last


def _between(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def with_blocks(ranges: DataFrame, table: DataFrame, id_col: str) -> DataFrame:
    """One row per range and block (``_size``, ``_block``) of its ids; the blocks of a range never overlap.

    Ranges are first cut to the ids that the table has, so open-ended ones cost no more than others.
    """
    ends = table.agg(F.min(id_col), F.max(id_col)).first()
    lo, hi = F.greatest(F.col("id_lo"), F.lit(ends[0]).cast("long")), F.least(F.col("id_hi"), F.lit(ends[1]).cast("long"))
    cut = ranges.withColumns({"_lo": lo, "_hi": hi}).where("id_lo <= id_hi and _lo <= _hi")

    def of_size(size: Column) -> Column:
        first, last = _blocks_inside(F.col("_lo"), F.col("_hi"), size)
        wider = _blocks_inside(F.col("_lo"), F.col("_hi"), size + 1)
        has_wider = (size < SIZES - 1) & (wider[0] <= wider[1])
        left = _between(first, F.when(has_wider, wider[0] * 2**BITS - 1).otherwise(last))
        right = F.when(has_wider, _between((wider[1] + 1) * 2**BITS, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(F.concat(left, right), lambda block: F.struct(size.alias("_size"), block.alias("_block")))

    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(SIZES - 1)), of_size))
    return cut.withColumn("_b", F.explode(blocks)).select("*", "_b._size", "_b._block").drop("_b", "_lo", "_hi")


def ids_by_block(table: DataFrame, id_col: str, blocks: DataFrame) -> DataFrame:
    """Each id (``_id``) with its block of every size that occurs in ``blocks``, at most 16 sizes."""
    sizes = [r[0] for r in blocks.select("_size").distinct().collect()]
    mine = [F.struct(F.lit(s).alias("_size"), _block(F.col(id_col).cast("long"), F.lit(s)).alias("_block")) for s in sizes]
    own = F.explode(F.array(*mine) if mine else F.array().cast("array<struct<_size:int,_block:bigint>>"))
    return table.select(F.col(id_col).alias("_id"), own.alias("_b")).select("_id", "_b.*")


def update_where(
    table: DataFrame,
    requests: DataFrame,
    id_col: str,
    converters: Mapping[str, callable],
) -> DataFrame:
    """Apply ``SET column = value WHERE id BETWEEN lo AND hi`` requests in order.

    ``requests`` has ``column`` (lower case), ``set_value`` (text or NULL), ``id_lo``, ``id_hi``
    and an ordering struct ``_order``; a later request wins. Both bounds NULL means every row.
    ``converters`` turn the text value into each column's type. No row is added or removed.
    """
    order = F.col("_order")
    winner = F.struct(F.col("set_value").alias("v"), order.alias("o"))
    ranged = requests.where(F.col("id_lo").isNotNull() & F.col("id_hi").isNotNull())
    latest = with_blocks(ranged, table, id_col).groupBy("column", "_size", "_block").agg(F.max_by(winner, order).alias("w"))
    matched = ids_by_block(table, id_col, latest).join(latest, ["_size", "_block"])

    def latest_for(c: str) -> Column:
        mine = F.col("column") == F.lit(c)
        return F.max_by(F.when(mine, F.col("w")), F.when(mine, F.col("w.o"))).alias(c)

    per_row = matched.groupBy("_id").agg(*[latest_for(c) for c in converters])
    # Requests without bounds touch every row: per column, their latest is one scalar subquery.
    unbounded = requests.where(F.col("id_lo").isNull() & F.col("id_hi").isNull())
    everywhere = {
        c: unbounded.where(F.col("column") == F.lit(c)).select(F.max_by(winner, order)).scalar() for c in converters
    }
    updated = table.join(per_row, table[id_col] == per_row["_id"], "left")
    out = []
    for c in table.columns:
        if c not in converters:
            out.append(F.col(c) if c != id_col else table[id_col])
            continue
        ranged_w = per_row[c]
        global_w = everywhere[c]
        best = F.when(ranged_w.isNull() | (ranged_w["o"] < global_w["o"]), global_w).otherwise(ranged_w)
        out.append(F.when(best.isNull(), table[c]).otherwise(converters[c](best["v"])).alias(c))
    return updated.select(*out)


def every_change(
    table: DataFrame, requests: DataFrame, id_col: str, converters: Mapping[str, callable], max_group_rows: int = 1_000_000
) -> DataFrame:
    """Every state that a row goes through while the requests run, as log-based capture would report them.

    ``table`` holds the rows before any request and, in ``op``, how each came about. The result has these rows as
    ``version`` 1 and, for each request and row that it matches, an update (``op`` 'u') with the row after it, even if no
    value changes. ``requests`` are those of :func:`update_where`, with ``requested_at`` and ``request_id`` for order.
    An id with very many changes is followed in several tasks, each over a day's requests.
    """
    everywhere = F.col("id_lo").isNull() & F.col("id_hi").isNull()
    least, most = F.lit(-(2**62)), F.lit(2**62)
    bounds = {"id_lo": F.when(everywhere, least).otherwise(F.col("id_lo")), "id_hi": F.when(everywhere, most).otherwise(F.col("id_hi"))}
    blocks = with_blocks(requests.withColumns(bounds), table, id_col)
    matched = ids_by_block(table, id_col, blocks).join(blocks, ["_size", "_block"])
    at = timestamp_to_epoch_micros(F.col("requested_at"))
    set_by = {c: F.when(F.col("column") == c, F.struct(convert(F.col("set_value")).alias("v"))) for c, convert in converters.items()}
    updates = matched.select(F.lit("u").alias("op"), F.col("_id").alias(id_col), at.alias("_at"), "request_id", *[v.alias(c) for c, v in set_by.items()])
    first = [F.lit(-(2**62)).alias("_at"), F.lit(0).cast("bigint").alias("request_id")]
    states = table.select("op", id_col, *first, *[F.struct(F.col(c).alias("v")).alias(c) for c in converters]).unionByName(updates)
    segments = ordered.mark_segments(states, [id_col], ["_at"], max_group_rows, segment_width=DAY_MICROS)
    followed = ordered.last_values(segments, [id_col], ["_at", "request_id"], list(converters))
    numbered = ordered.row_numbers(followed, [id_col], ["_at", "request_id"], "version")
    return numbered.select("op", id_col, "version", *[F.col(c)["v"].alias(c) for c in table.columns if c in converters])


def rows_affected(table: DataFrame, requests: DataFrame, id_col: str) -> DataFrame:
    """Rows each request matches: ids in ``[id_lo, id_hi]``, or every row when both are NULL.

    Counted once per distinct range, from the number of ids in each of its blocks.
    """
    ranges = requests.where(F.col("id_lo").isNotNull() & F.col("id_hi").isNotNull()).select("id_lo", "id_hi").distinct()
    blocks = with_blocks(ranges, table, id_col)
    filled = ids_by_block(table, id_col, blocks).groupBy("_size", "_block").agg(F.count("*").alias("_n"))
    per_range = blocks.join(filled, ["_size", "_block"]).groupBy("id_lo", "id_hi").agg(F.sum("_n").alias("_matched"))
    total = table.select(F.count(F.lit(1))).scalar()  # rows matched by a request without bounds
    with_counts = requests.join(per_range, ["id_lo", "id_hi"], "left")
    everything = F.col("id_lo").isNull() & F.col("id_hi").isNull()
    return with_counts.select(
        "request_id",
        F.when(everything, total).otherwise(F.coalesce("_matched", F.lit(0))).cast("bigint").alias("rows_affected"),
    )
