"""Applying a changelog to a keyed table: latest change per key, upserts and deletes.

The last change to arrive wins: the larger offset within the key's topic partition, and when a
key value occurs in several topic partitions, the larger topic, then partition. Callers may pass
another order. Nothing is ever ordered by ``updated_at`` or by broker time.

``latest_per_key`` is a grouped maximum of (order, values). Spark computes it in two phases:
each map task keeps one row per key before the shuffle, so a key holding a third of all changes
still sends only one row per task across the network, and the reduce side merges those few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.spec import DELETE, LATEST_ORDER

_WINNER = "_winner"


def latest_per_key(
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """For every key value, the change latest in ``order``; deletes and late arrivals included.

    Grouping columns that are functions of the key (such as the day of a key timestamp) may be
    added to ``keys``; they change no result but let filters on them reach the scan of a
    day-partitioned changelog.
    """
    keys = list(keys)
    values = [c for c in changes.columns if c not in keys and c not in order]
    # One struct, order columns first: its maximum is the latest change, and every column is
    # carried once through the shuffle. Fields after the order only break ties between copies.
    winner = changes.groupBy(*keys).agg(F.max(F.struct(*order, *values)).alias(_WINNER))
    return winner.select(*keys, f"{_WINNER}.*").select(*changes.columns)


def current_state(
    changes: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """The table a changelog describes: the latest change per key, without DELETE winners.

    Deletes are removed after the latest change is found, never before, or a deleted version would
    come back.
    """
    latest = latest_per_key(changes.select(*set_order(columns, keys), *order, "row_kind"), keys, order)
    return latest.where(F.col("row_kind") != F.lit(DELETE)).select(*columns)


def set_order(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*keys, *columns]))


def upsert_by_key(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """Apply changes to a table by equality key: the latest change per key decides.

    A DELETE removes the base row with that key, if any; any other kind replaces it or inserts
    it. Keys without changes keep their base row. One join on the key, which is unique on each side
    once the changes are reduced, so no key can skew it.
    """
    columns = base.columns
    latest = latest_per_key(changes.select(*set_order(columns, keys), *order, "row_kind"), keys, order)
    rest = [c for c in columns if c not in keys]
    changed = latest.select(*keys, "row_kind", *[F.col(c).alias(f"_new_{c}") for c in rest])
    both = base.join(changed, list(keys), "full_outer").where(~F.col("row_kind").eqNullSafe(F.lit(DELETE)))
    now = [F.when(F.col("row_kind").isNull(), F.col(c)).otherwise(F.col(f"_new_{c}")).alias(c) for c in rest]
    return both.select(*keys, *now).select(*columns)


def delete_by_key(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = LATEST_ORDER,
) -> DataFrame:
    """Remove base rows whose key's latest change is a DELETE."""
    latest = latest_per_key(changes.select(*keys, *order, "row_kind"), keys, order)
    deleted = latest.where(F.col("row_kind") == F.lit(DELETE)).select(*keys)
    return base.join(deleted, list(keys), "left_anti").select(*base.columns)


def range_query(table: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= column <= hi``, both bounds included."""
    return table.where(F.col(column).between(lo, hi))


def preview(table: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 in ``rank``; values are never shortened.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each task keeps its best ``n`` rows and one
    task merges them, so no full sort or shuffle of the table happens.
    """
    top = table.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(_global_order(order)).cast("int"))
    return ranked.select("rank", *table.columns)


def _global_order(order: Sequence[str]):
    from pyspark.sql import Window

    # Applied to at most n rows, after the top-k limit.
    return Window.orderBy(*order)
