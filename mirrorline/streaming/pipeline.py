"""The change pipeline: change stream -> decode -> stored changes, exactly once.

Repeated deliveries of a position are dropped by checkpointed state. Each micro-batch is decoded once and stored under
its own number: decodable records as changes with their position, row kind and image, the others in a quarantine with
their reason, instead of stopping the job. A micro-batch that is replayed after a crash overwrites what it had stored, so
no change is lost or stored twice. One stream can feed several tables, each with its own columns and key.

Current rows are resolved on read (:func:`read_table`): the latest change per key in arrival order, without DELETE
winners. Writes thus stay cheap appends, and :mod:`mirrorline.streaming.storage` keeps reads cheap as history grows.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorline.functions import coerce
from mirrorline.operators.apply import current_state, latest_per_key
from mirrorline.operators.envelope import (
    ENVELOPE,
    classify_op,
    decode_image,
    out_of_range_fields,
    project_row_image,
    require_columns,
    undeclared_text,
    validate_changes,
)
from mirrorline.spec import POSITION, TableSpec
from mirrorline.streaming.storage import (
    BATCH,
    UNDECLARED,
    changelog_name,
    ensure_table,
    history_name,
    quarantine_name,
    read_history,
    truncates_name,
    write_batch,
)

# Production cadence: progress is committed every 120 seconds.
DEFAULT_TRIGGER = {"processingTime": "120 seconds"}
# Process everything available now, in as many micro-batches as the source limits allow, then stop.
CATCH_UP_TRIGGER = {"availableNow": True}

# Changes of one day that one task writes, about.
DAY_ROWS_PER_TASK = 500_000
# How the reason of a row that leaves required columns NULL begins; their names follow.
REQUIRED = "required:"

_locks: dict[str, threading.Lock] = {}
_locks_guard = threading.Lock()


def decoded_records(records: DataFrame, spec: TableSpec, mode: str = "lenient") -> DataFrame:
    """Every non-tombstone record once: its position, decoded row, whether it is ``accepted``, and a ``reason`` to look at it.

    Undecodable records are not accepted; in strict mode, neither are rows that leave a required column NULL (a DELETE only
    needs its key columns), with reason ``required:<columns>``. A record with a number too large for its column is accepted
    with the column's default (or NULL) and has the reason ``out_of_range:<columns>``. Only records with a reason keep
    their key and value. ``truncate`` marks a record that says when the source table was emptied.
    """
    flagged = project_row_image(validate_changes(records, on_error="flag"), spec.image)
    captured = coerce.json_number(F.variant_get(F.col(ENVELOPE), "$.payload.source.ts_ms", "variant"), "bigint")
    rows = flagged.select(
        *POSITION,
        "timestamp",
        "key",
        "value",
        "reason",
        captured.alias("source_ts_ms"),
        classify_op(F.col("op")).alias("row_kind"),
        *decode_image(spec.image, mode),
        undeclared_text(spec.image).alias(UNDECLARED),
        ((F.col("reason") == "bad_op") & (F.col("op") == "t") & captured.isNotNull()).alias("truncate"),
        F.concat(F.lit("out_of_range:"), out_of_range_fields(spec.image)).alias("_range"),
    )
    wrong: Column = F.col("reason")
    if mode == "strict":
        rows = require_columns(rows, spec.required_columns, spec.keys, on_error="flag")
        wrong = F.coalesce(wrong, F.concat(F.lit(REQUIRED), F.col("null_columns")))
    rows = rows.withColumns({"accepted": wrong.isNull(), "reason": F.coalesce(wrong, "_range")})
    noted = F.col("reason").isNotNull()
    return rows.withColumns({"key": F.when(noted, F.col("key")), "value": F.when(noted, F.col("value"))}).drop("_range", "null_columns")


def gathered_by_day(changes: DataFrame, rows_per_task: int = DAY_ROWS_PER_TASK) -> DataFrame:
    """``changes`` with each ``day`` in one task, so that it becomes one file, however many changes there are in all.

    Only a day of over ``rows_per_task`` changes is dealt to several tasks. There are few of those.
    """
    tasks = F.ceil(F.count("*") / rows_per_task)
    busy = changes.groupBy("day").agg(tasks.alias("_tasks")).where("_tasks > 1")
    dealt = changes.join(F.broadcast(busy), "day", "left")
    return dealt.repartition("day", F.coalesce(F.pmod(F.hash("offset"), F.col("_tasks")), F.lit(0))).drop("_tasks")


def store_batch(
    records: DataFrame, batch_id: int, specs: Sequence[TableSpec], mode: str = "lenient", merge: bool = False
) -> None:
    """Decode one micro-batch and store it in every table; what cannot be applied goes to the first one's quarantine.

    Tables may declare different columns: the records are decoded once, with the columns of all of them. With ``merge``,
    only the latest change per key is stored, unless a truncate could still remove it. It is found once for all tables
    with the same key.
    """
    fields = {f.name: f for spec in specs for f in spec.image}
    wide = specs[0] if len(specs) == 1 else TableSpec("", "", image=tuple(fields.values()), keys=())
    rows = decoded_records(records, wide, mode).persist(StorageLevel.MEMORY_AND_DISK)
    latest: dict[frozenset[str], DataFrame] = {}
    try:
        for spec in specs:
            changes = rows.where("accepted").drop("timestamp", "key", "value", "reason", "accepted", "truncate")
            if spec.truncates:
                write_batch(rows.where("truncate"), truncates_name(spec), batch_id)
            elif merge:
                key = frozenset(spec.keys)
                if key not in latest:
                    latest[key] = latest_per_key(changes, spec.keys).persist(StorageLevel.MEMORY_AND_DISK)
                changes = latest[key]
            if spec.partition_column:
                changes = gathered_by_day(changes.withColumn("day", F.to_date(F.col(spec.partition_column))))
            write_batch(changes, changelog_name(spec), batch_id)
        rejected = rows.where("reason is not null and not coalesce(truncate, false)" if specs[0].truncates else "reason is not null")
        write_batch(rejected, quarantine_name(specs[0]), batch_id)
    finally:
        for kept in (rows, *latest.values()):
            kept.unpersist()


def checkpoint_path(spec: TableSpec, sink: str) -> str:
    return spec.location.rstrip("/") + f"_checkpoints/{sink}"


def start_pipeline(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec | Sequence[TableSpec],
    trigger: dict | None = None,
    mode: str = "lenient",
    dedupe: bool = True,
    merge: bool = False,
) -> list[StreamingQuery]:
    """Start the stream from ``source`` into the table of ``spec``, or into several tables.

    Creates what is absent. Progress is kept beside the first table. With ``dedupe``, repeated deliveries of a position
    are dropped with streaming state kept in the checkpoint, so a copy arriving after a restart is dropped too.
    That state holds every position seen; a Kafka source reads each offset once per checkpoint, so with
    Kafka ``dedupe=False`` stores the same changes without the state. With ``merge``, changes that a later one in the same
    micro-batch replaces are not stored.
    """
    specs = [spec] if isinstance(spec, TableSpec) else list(spec)
    for each in specs:
        ensure_table(spark, each)
    records = source.where(F.col("value").isNotNull())
    query = (
        (records.dropDuplicates(list(POSITION)) if dedupe else records)
        .writeStream.foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, specs, mode, merge))
        .option("checkpointLocation", checkpoint_path(specs[0], "changelog"))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
    return [query]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for catch-up queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def run_pipeline(
    spark: SparkSession,
    source: DataFrame,
    spec: TableSpec | Sequence[TableSpec],
    trigger: dict | None = None,
    mode: str = "lenient",
    dedupe: bool = True,
    merge: bool = False,
) -> list[StreamingQuery]:
    """Run the pipeline; with a catch-up trigger, return once everything available is committed.

    Runs writing to one location are serialized within this process, since two queries may not
    share a checkpoint.
    """
    specs = [spec] if isinstance(spec, TableSpec) else list(spec)
    with _locks_guard:
        lock = _locks.setdefault(specs[0].location, threading.Lock())
    trig = trigger or DEFAULT_TRIGGER
    with lock:
        queries = start_pipeline(spark, source, specs, trig, mode, dedupe, merge)
        if trig.get("availableNow") or trig.get("once"):
            await_all(queries)
            if any(progress.numInputRows for query in queries for progress in query.recentProgress):
                for each in specs:
                    refresh_table(spark, each)
    return queries


def refresh_table(spark: SparkSession, spec: TableSpec) -> None:
    """Let this session see what was committed since it first read the table."""
    truncates = [truncates_name(spec)] if spec.truncates else []
    for name in (changelog_name(spec), quarantine_name(spec), *truncates, history_name(spec), spec.name):
        spark.catalog.refreshTable(name)


def read_changelog(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Every change that the pipeline stored, whatever has been compacted since."""
    return spark.table(changelog_name(spec)).drop(BATCH)


def read_table(spark: SparkSession, spec: TableSpec, days: tuple | None = None) -> DataFrame:
    """Current rows of ``spec``: the latest change per key, without DELETE winners.

    ``days=(first, last)`` reads only rows whose partition day lies in that inclusive range. When
    the partition column is part of the key, every version of a key lives in one day folder, so
    the day filter is applied before resolving and prunes the folders read. Otherwise a key's
    versions span days and the filter is applied after resolving.
    """
    history = read_history(spark, spec)
    keys = list(spec.keys)
    day_in_key = spec.partition_column is not None and spec.partition_column in keys
    if day_in_key:
        keys = ["day", *keys]
    if days is not None and day_in_key:
        history = history.where(F.col("day").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    columns = spec.columns + (["day"] if days is not None and not day_in_key else [])
    current = current_state(history, keys, columns)
    if days is not None and not day_in_key:
        current = current.where(F.col("day").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    return current.select(*spec.columns)


def read_quarantine(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.table(quarantine_name(spec)).drop(BATCH)
