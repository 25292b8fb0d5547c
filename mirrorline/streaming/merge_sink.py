"""Merging micro-batches into tables of a format that supports ``MERGE INTO``, such as Delta Lake or Iceberg.

Plain Parquet has no merge. There, the change pipeline with ``merge=True`` stores the latest change per key of each
micro-batch, and the table's view resolves them on reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mirrorline.operators.apply import latest_per_key
from mirrorline.operators.catalog import quoted
from mirrorline.spec import DELETE, LATEST_ORDER, POSITION


def merge_into_sql(target: str, source_view: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """``MERGE INTO`` for table formats that support it: latest change per key, deletes applied."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"t.{c} = s.{c}" for c in columns)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {quoted(target)} t USING {source_view} s ON {on} "
        f"WHEN MATCHED AND s.row_kind = '{DELETE}' THEN DELETE "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED AND s.row_kind <> '{DELETE}' THEN INSERT ({cols}) VALUES ({vals})"
    )


def merge_into(changes: DataFrame, target: str, keys: Sequence[str], columns: Sequence[str]) -> None:
    """Merge one micro-batch of decoded changes into ``target`` (catalog.namespace.name), from ``foreachBatch``."""
    latest_per_key(changes.select(*POSITION, "row_kind", *columns), keys, LATEST_ORDER).createOrReplaceTempView("_merge_batch")
    changes.sparkSession.sql(merge_into_sql(target, "_merge_batch", keys, columns))
