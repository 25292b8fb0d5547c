"""Per-group sequence computations that stay parallel when one group holds most of the rows.

Row numbers, the previous or next row, and the maximum over earlier rows are window functions.
A plain ``Window.partitionBy(group)`` sends each group to a single task, so a key carrying a third
of all changes (or a topic partition, of which there are few) would run as one straggler task.

Here, groups with more than ``max_group_rows`` rows are detected with one aggregation (at most
``rows / max_group_rows`` of them exist, so that list is small by construction and is broadcast).
Rows of such hot groups are cut into segments by ranges of the leading order column, each segment
is its own window partition, and one small summary row per segment carries counts, boundary rows
or maxima to the following segments. Rows of ordinary groups form one segment each and need no
carry. Every result equals the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEG = "_seg"
HOT = "_hot"
_DEFAULT_MAX_GROUP_ROWS = 1_000_000


def mark_segments(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    max_group_rows: int = _DEFAULT_MAX_GROUP_ROWS,
    segment_width: int | None = None,
) -> DataFrame:
    """Add ``_hot`` (the row's group is large) and ``_seg`` (its segment within the group).

    ``order[0]`` must be an integral column; segments are ranges of ``segment_width`` of its values
    (``max_group_rows`` by default), which bounds a segment's rows when those values are unique
    within the group, as offsets are within a topic partition.
    """
    width = segment_width or max_group_rows
    hot = (
        df.groupBy(*group)
        .count()
        .where(F.col("count") > F.lit(max_group_rows))
        .select(*[F.col(g).alias(f"_k_{g}") for g in group], F.lit(True).alias(HOT))
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group]
    joined = df.join(hot, cond, "left").drop(*[f"_k_{g}" for g in group])
    is_hot = F.coalesce(F.col(HOT), F.lit(False))
    lead_col = F.col(order[0]).cast("long")
    return joined.withColumns(
        {HOT: is_hot, SEG: F.when(is_hot, F.floor(lead_col / F.lit(width))).otherwise(F.lit(0)).cast("long")}
    )


def _seg_window(group: Sequence[str], order: Sequence) -> Window:
    return Window.partitionBy(*group, SEG).orderBy(*order)


def _carry_join(rows: DataFrame, carry: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach per-segment carries to the rows of hot groups; other rows get NULL carries.

    Only rows of hot groups meet the join; the rest bypass it. Both branches read the same
    window output, whose shuffle Spark reuses.
    """
    keys = [*group, SEG]
    values = [c for c in carry.columns if c not in keys]
    renamed = carry.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in carry.columns])
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in keys]
    hot = rows.where(F.col(HOT)).join(renamed, cond, "left").drop(*[f"_k_{g}" for g in keys])
    cold = rows.where(~F.col(HOT)).withColumns(
        {c: F.lit(None).cast(carry.schema[c].dataType) for c in values}
    )
    return hot.unionByName(cold)


def row_numbers(seg: DataFrame, group: Sequence[str], order: Sequence, out: str, block: int = 1024) -> DataFrame:
    """``row_number()`` over ``group`` in ``order``, on rows marked by :func:`mark_segments`."""
    local = seg.withColumn("_local_rn", F.row_number().over(_seg_window(group, order)))
    counts = seg.where(F.col(HOT)).groupBy(*group, SEG).count()
    joined = _carry_join(local, rows_before_segments(counts, group, block), group)
    numbered = F.col("_local_rn") + F.coalesce(F.col("_rows_before"), F.lit(0))
    return joined.withColumn(out, numbered.cast("long")).drop("_local_rn", "_rows_before")


def rows_before_segments(counts: DataFrame, group: Sequence[str], block: int = 1024) -> DataFrame:
    """Rows in earlier segments of the same group, from per-segment counts.

    A two-level running sum: within blocks of ``block`` consecutive segments, then over block
    totals, so no window holds more than one row per segment of a block or per block of a group.
    """
    blocks = counts.withColumn("_block", F.floor(F.col(SEG) / F.lit(block)))
    before_in_block = F.sum("count").over(
        Window.partitionBy(*group, "_block").orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    )
    within = blocks.withColumn("_in_block", F.coalesce(before_in_block, F.lit(0)))
    totals = blocks.groupBy(*group, "_block").agg(F.sum("count").alias("_total"))
    before_block = F.sum("_total").over(
        Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = totals.select(
        *[F.col(g).alias(f"_b_{g}") for g in group],
        F.col("_block").alias("_b_block"),
        F.coalesce(before_block, F.lit(0)).alias("_block_before"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_b_{g}")) for g in group] + [F.col("_block") == F.col("_b_block")]
    joined = within.join(block_offsets, cond, "left")
    return joined.select(*group, SEG, (F.col("_in_block") + F.col("_block_before")).alias("_rows_before"))


def neighbour_values(
    seg: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    out: str,
    direction: str = "previous",
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous (or next) row of the group, or NULL.

    ``order`` names columns, compared in turn; ``direction`` is ``"previous"`` or ``"next"``.
    """
    packed = F.struct(*values)
    ordering = F.struct(*order)
    w = _seg_window(group, list(order))
    if direction == "previous":
        local = F.lag(packed).over(w)
        edge = F.lag(F.lit(1)).over(w).isNull()
        boundary = F.max_by(packed, ordering)  # last row of each segment
        pick = F.lag("_boundary")
    elif direction == "next":
        local = F.lead(packed).over(w)
        edge = F.lead(F.lit(1)).over(w).isNull()
        boundary = F.min_by(packed, ordering)  # first row of each segment
        pick = F.lead("_boundary")
    else:
        raise ValueError("direction must be 'previous' or 'next'")
    local_df = seg.withColumns({"_local": local, "_edge": edge})
    summary = seg.where(F.col(HOT)).groupBy(*group, SEG).agg(boundary.alias("_boundary"))
    carry = summary.withColumn("_carry", pick.over(Window.partitionBy(*group).orderBy(SEG))).drop("_boundary")
    joined = _carry_join(local_df, carry, group)
    value = F.when(F.col("_edge"), F.col("_carry")).otherwise(F.col("_local"))
    return joined.withColumn(out, value).drop("_local", "_edge", "_carry")


def max_before(seg: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among strictly earlier rows of the group, or NULL."""
    w = _seg_window(group, list(order)).rowsBetween(Window.unboundedPreceding, -1)
    local_df = seg.withColumn("_local", F.max(value).over(w))
    summary = seg.where(F.col(HOT)).groupBy(*group, SEG).agg(F.max(value).alias("_seg_max"))
    carry = summary.withColumn(
        "_carry",
        F.max("_seg_max").over(
            Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_seg_max")
    joined = _carry_join(local_df, carry, group)
    return joined.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_local", "_carry")


def last_values(seg: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``values`` with the latest value of the same column among earlier rows of the group."""
    so_far = _seg_window(group, list(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = seg.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in values})
    place = F.struct(*order)
    at_end = [F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(c) for c in values]
    ends = seg.where(F.col(HOT)).groupBy(*group, SEG).agg(*at_end)
    earlier = Window.partitionBy(*group).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(*group, SEG, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_before_{c}") for c in values])
    joined = _carry_join(filled, carry, group)
    carried = joined.withColumns({c: F.coalesce(c, f"_before_{c}") for c in values})
    return carried.drop(*[f"_before_{c}" for c in values])


def strip_segments(df: DataFrame) -> DataFrame:
    return df.drop(SEG, HOT)
