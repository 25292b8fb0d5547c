"""What the change pipeline stores, and how its history is replaced while the stream goes on.

For a table ``ns.customers`` the catalog holds

* ``ns.customers_changelog``: every change, partitioned by micro-batch and day. A replayed micro-batch overwrites
  its own partition, so no change is ever lost or stored twice.
* ``ns.customers_history``: a view of the changes that still matter. At first that is the whole changelog.
* ``ns.customers``: a view of the current rows, for SQL.
* ``ns.customers_quarantine``: records that could not be applied as sent, with the reason.
* ``ns.customers_truncates``, if the table follows them: when the source table was emptied. The history view leaves out
  what was captured up to the last time, so a truncate takes effect at once and in whatever order records arrive.

:func:`replace_history` writes what is worth keeping to a new table and then points the history view at it and at the
micro-batches that came later. Replacing a view is one step in the catalog: readers see all of the old history or all of
the new one, and an interrupted run leaves the old one in place. What a view no longer names is never read again. It is
left on disk for readers that are still at it; the storage's retention removes it. Views live as long as the catalog, so
applications that restart need a persistent one, such as a Hive metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.apply import latest_per_key
from mirrorline.operators.catalog import current_rows_sql, ensure_namespace, quoted, table_ddl
from mirrorline.spec import DELETE, LATEST_ORDER, POSITION, TableSpec

BATCH = "batch"
UNDECLARED = "undeclared"  # text fields of the image that the table does not declare, as JSON
QUARANTINE = [
    ("topic", "string", False),
    ("partition", "int", False),
    ("offset", "bigint", False),
    ("timestamp", "timestamp", False),
    ("row_kind", "string", False),
    ("reason", "string", False),
    ("key", "binary", False),
    ("value", "binary", False),
]
TRUNCATES = [("topic", "string", False), ("partition", "int", False), ("offset", "bigint", False), ("source_ts_ms", "bigint", False)]
SQL_TYPE = {"int": "int", "long": "bigint", "string": "string", "text": "string", "date": "date", "timestamp": "timestamp_ntz"}


def changelog_name(spec: TableSpec) -> str:
    return f"{spec.name}_changelog"


def history_name(spec: TableSpec) -> str:
    return f"{spec.name}_history"


def quarantine_name(spec: TableSpec) -> str:
    return f"{spec.name}_quarantine"


def truncates_name(spec: TableSpec) -> str:
    return f"{spec.name}_truncates"


def stored_columns(spec: TableSpec) -> list[tuple[str, str, bool]]:
    """Columns of a stored change: position, capture time, row kind, image, undeclared text and day."""
    columns = [("topic", "string", False), ("partition", "int", False), ("offset", "bigint", False)]
    columns += [("source_ts_ms", "bigint", False), ("row_kind", "string", False)]
    columns += [(f.name, SQL_TYPE[f.kind], False) for f in spec.image]
    return [*columns, (UNDECLARED, "string", False)] + ([("day", "date", False)] if spec.partition_column else [])


def ensure_table(spark: SparkSession, spec: TableSpec) -> bool:
    """Create the namespace, tables and views of ``spec`` if absent; return whether the table was new.

    A table that exists is kept with its rows and gains the columns that ``spec`` declares and it lacks.
    """
    ensure_namespace(spark, spec.namespace)
    complete = spark.catalog.tableExists(spec.name)
    location = spec.location.rstrip("/")
    columns, day = stored_columns(spec), ["day"] if spec.partition_column else []
    spark.sql(table_ddl(changelog_name(spec), [*columns, (BATCH, "bigint", False)], location, [BATCH, *day], spec.properties))
    spark.sql(table_ddl(quarantine_name(spec), [*QUARANTINE, (BATCH, "bigint", False)], f"{location}_quarantine", [BATCH]))
    if spec.truncates:
        spark.sql(table_ddl(truncates_name(spec), [*TRUNCATES, (BATCH, "bigint", False)], f"{location}_truncates", [BATCH]))
    compacted, through = current_history(spark, spec) if spark.catalog.tableExists(history_name(spec)) else (None, -1)
    grown = [t for t in (changelog_name(spec), compacted) if t and add_columns(spark, t, columns)]
    if not complete or grown:
        point_history(spark, spec, compacted, through)
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(spec.name)} AS {current_rows_sql(spec, history_name(spec))}")
    return not complete


def add_columns(spark: SparkSession, table: str, columns: list[tuple[str, str, bool]]) -> bool:
    """Add those of ``columns`` that ``table`` lacks; its rows have NULL there. Return whether there were any."""
    known = {c.name for c in spark.catalog.listColumns(table)}
    missing = ", ".join(f"{quoted(name)} {kind}" for name, kind, _ in columns if name not in known)
    if missing:
        spark.sql(f"ALTER TABLE {quoted(table)} ADD COLUMNS ({missing})")
    return bool(missing)


def point_history(spark: SparkSession, spec: TableSpec, compacted: str | None, through: int) -> None:
    """Let the history view name ``compacted`` and the micro-batches after ``through``.

    A column that was declared later is NULL in older rows; what their images held is found in their undeclared text.
    """
    columns = []
    for field in spec.image:
        name = quoted(field.name)
        columns.append(f"coalesce({name}, get_json_object({UNDECLARED}, '$.{field.name}')) AS {name}" if field.kind == "text" else name)
    day = ["day"] if spec.partition_column else []
    listed = ", ".join(["topic", "partition", "offset", "source_ts_ms", "row_kind", *columns, UNDECLARED, *day])
    later = f" WHERE {BATCH} > {through}" if compacted else ""
    parts = [f"SELECT {listed}, {BATCH} FROM {quoted(changelog_name(spec))}{later}"]
    if compacted:
        parts.append(f"SELECT {listed}, CAST(NULL AS BIGINT) AS {BATCH} FROM {quoted(compacted)}")
    changes = " UNION ALL ".join(parts)
    if spec.truncates:
        last = f"FROM {quoted(truncates_name(spec))}"
        counts = f"(SELECT max(source_ts_ms) IS NULL {last}) OR source_ts_ms > (SELECT max(source_ts_ms) {last})"
        changes = f"SELECT * FROM ({changes}) WHERE {counts}"
    properties = f"'history.compacted' = '{compacted or ''}', 'history.through' = '{through}'"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(history_name(spec))} TBLPROPERTIES ({properties}) AS {changes}")


def current_history(spark: SparkSession, spec: TableSpec) -> tuple[str | None, int]:
    """The compacted table that the history view names, if any, and the last micro-batch that it covers."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quoted(history_name(spec))}").collect()}
    return found["history.compacted"] or None, int(found["history.through"])


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Store ``rows`` as micro-batch ``batch_id`` of ``table``, in place of what an earlier attempt left there."""
    spark = rows.sparkSession
    columns = [c.name for c in spark.catalog.listColumns(table) if c.name != BATCH]
    folders = f"{BATCH} = {int(batch_id)}" + (", day" if "day" in columns else "")
    spark.sql(f"INSERT OVERWRITE TABLE {quoted(table)} PARTITION ({folders}) SELECT * FROM {{rows}}", rows=rows.select(*columns))


def read_history(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The changes that still matter, as :func:`stored_columns` lists them."""
    return spark.table(history_name(spec)).drop(BATCH)


@dataclass(frozen=True)
class Replaced:
    """What readers no longer need once running reads are done: a compacted table, and micro-batches up to ``through``."""

    table: str | None
    through: int


def replace_history(
    spark: SparkSession, spec: TableSpec, keep: Callable[[DataFrame], DataFrame], stream_running: bool = True
) -> Replaced:
    """Store ``keep(history)`` anew, by day and sorted by key, and read that instead of the history it was made from.

    While the stream runs, its newest micro-batch may be half written, so it is left for the next time.
    """
    spark.catalog.refreshTable(changelog_name(spec))
    replaced, covered = current_history(spark, spec)
    newest = spark.table(changelog_name(spec)).agg(F.max(BATCH)).first()[0]
    through = max(covered, -1 if newest is None else newest - int(stream_running))
    history = spark.table(history_name(spec)).where(F.col(BATCH).isNull() | (F.col(BATCH) <= through)).drop(BATCH)
    folder = uuid.uuid4().hex
    table = f"{spec.name}_compacted_{folder}"
    day = ["day"] if spec.partition_column else []
    spark.sql(table_ddl(table, stored_columns(spec), f"{spec.location.rstrip('/')}_compacted/{folder}", day))
    kept = keep(history).select(*spark.table(table).columns)
    kept = kept.hint("rebalance", *day).sortWithinPartitions(*day, *spec.keys)
    kept.write.insertInto(table)
    point_history(spark, spec, table, through)
    return Replaced(replaced, through)


def without_contents(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """``changes`` with nothing but position, time, key and day left of deletes."""
    blank = [f.name for f in spec.image if f.name not in spec.keys] + [UNDECLARED]
    return changes.withColumns({c: F.when(F.col("row_kind") != DELETE, F.col(c)) for c in blank})


def compact(spark: SparkSession, spec: TableSpec, stream_running: bool = True) -> Replaced:
    """Keep the latest change per key only.

    Deletes stay as markers without contents: a change from before a delete that arrives, or arrives again, after
    the compaction must not bring the row back. A table that follows truncates keeps every change since the last one: the
    next may have been captured after a key's latest change, but before one that arrived earlier.
    """
    if spec.truncates:
        return replace_history(spark, spec, lambda h: without_contents(h, spec), stream_running)
    keys = [*spec.keys, *(["day"] if spec.partition_column in spec.keys else [])]
    return replace_history(spark, spec, lambda h: without_contents(latest_per_key(h, keys), spec), stream_running)


def erase_deleted(spark: SparkSession, spec: TableSpec, identity: str = "id", stream_running: bool = True) -> Replaced:
    """Erase everything about rows that the source deleted: all changes of an ``identity`` up to its last delete.

    The delete itself stays as a marker, so that the next run also erases older changes that arrive late.
    """

    def keep(history: DataFrame) -> DataFrame:
        place = F.struct(*LATEST_ORDER)
        last = history.where(F.col("row_kind") == DELETE).groupBy(identity).agg(F.max(place).alias("_deleted"))
        rest = history.join(last, identity, "left").where(F.col("_deleted").isNull() | (place >= F.col("_deleted")))
        return without_contents(rest.drop("_deleted"), spec)

    return replace_history(spark, spec, keep, stream_running)


def expire(spark: SparkSession, spec: TableSpec, before_ms: int, identity: str = "id", stream_running: bool = True) -> Replaced:
    """Drop changes captured before ``before_ms`` that no state from then on needs.

    Of the old changes of an ``identity`` the latest stays, as it is the row's state at that time. If it is a delete, it only
    matters when a newer change arrived before it. Changes without a capture time stay.
    """

    def keep(history: DataFrame) -> DataFrame:
        place = F.struct(*POSITION)
        old = F.coalesce(F.col("source_ts_ms") < before_ms, F.lit(False))
        ends = history.groupBy(identity).agg(F.max(F.when(old, place)).alias("_latest"), F.min(F.when(~old, place)).alias("_newer"))
        needed = (F.col("row_kind") != DELETE) | F.coalesce(F.col("_newer") < place, F.lit(False))
        return history.join(ends, identity).where(~old | (place == F.col("_latest")) & needed).drop("_latest", "_newer")

    return replace_history(spark, spec, keep, stream_running)
