"""Change capture from tables: snapshots, dump-to-dump diffs, and keyed JSON change records.

Change events are flat rows: ``op`` and the key, then ``before_*`` and ``after_*`` image columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.functions.temporal import date_to_epoch_days, timestamp_to_epoch_micros


def snapshot_as_changes(table: DataFrame) -> DataFrame:
    """Every row of ``table`` as a snapshot read event: op 'r' and the row as the after image."""
    return table.select(F.lit("r").alias("op"), *table.columns)


def rows_equal(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Exact comparison: NULL equals NULL and differs from every value; text compares by bytes."""
    same = F.lit(True)
    for a, b in zip(left, right):
        same = same & a.eqNullSafe(b)
    return same


def diff_as_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Net changes from ``old`` to ``new`` as c/u/d events; identical rows give no event.

    One full outer join on the key. Applying the events to ``old`` by key yields ``new``.
    """
    keys = list(keys)
    values = [c for c in old.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"before_{c}") for c in values], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"after_{c}") for c in values], F.lit(True).alias("_in_new"))
    both = o.join(n, keys, "full_outer")
    same = rows_equal([F.col(f"before_{c}") for c in values], [F.col(f"after_{c}") for c in values])
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    events = both.withColumn("op", op).where(F.col("op").isNotNull())
    return events.select(
        "op", *keys, *[f"before_{c}" for c in values], *[f"after_{c}" for c in values]
    )


def changed_ranges(old: DataFrame, new: DataFrame, id_col: str, bits: int) -> DataFrame:
    """``_range``: each run of 2**bits ids (``id >> bits``) whose rows differ between the tables.

    Rows are hashed to 64 bits, NULLs included, and the halves summed per run, so repeated rows count as often as they occur.
    Tasks add up their own rows first: the shuffle carries a row per task and run, however wide the tables are.
    """

    def sums(table: DataFrame, side: str) -> DataFrame:
        row = F.xxhash64(*[part for c in old.columns for part in (F.col(c).isNull(), F.col(c))])
        halves = table.select(F.shiftright(F.col(id_col).cast("long"), bits).alias("_range"), row.alias("_row"))
        high, low = F.sum(F.shiftright("_row", 32)), F.sum(F.col("_row").bitwiseAND(2**32 - 1))
        return halves.groupBy("_range").agg(F.struct(F.count("*").alias("n"), high.alias("high"), low.alias("low")).alias(side))

    both = sums(old, "_old").join(sums(new, "_new"), "_range", "full_outer")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("_range")


def diff_changed_ranges(old: DataFrame, new: DataFrame, id_col: str, bits: int = 12, most_ranges: int = 10_000) -> DataFrame:
    """The events of :func:`diff_as_changes` for tables that differ in few places, keyed by an integral id.

    Checksums tell which runs of 2**bits ids differ, and only their rows are shuffled and joined. The tables are read twice
    for that. If more than ``most_ranges`` runs differ, all rows are joined. Rows without an id never match, so they always
    give events. A changed run goes unnoticed if its checksums agree by chance, about once in 2**64 runs.
    """
    found = changed_ranges(old, new, id_col, bits).where("_range is not null").limit(most_ranges + 1).collect()
    if len(found) > most_ranges:
        return diff_as_changes(old, new, [id_col])
    of_row = F.shiftright(F.col(id_col).cast("long"), bits)
    wanted = of_row.isNull() | of_row.isin([r[0] for r in found])
    return diff_as_changes(old.where(wanted), new.where(wanted), [id_col])


def _image(prefix: str, keys: Sequence[str], values: Sequence[str], present: Column) -> Column:
    """A row image struct with every field written (NULLs as JSON null), or NULL when absent."""
    fields = [F.col(k).alias(k) for k in keys]
    for c in values:
        fields.append(F.col(f"{prefix}{c}").alias(c))
    return F.when(present, F.struct(*fields))


def wire_types(events: DataFrame) -> DataFrame:
    """Dates become epoch days and timestamps without zone become epoch microseconds."""
    out = events
    for field in events.schema.fields:
        kind = field.dataType.typeName()
        if kind == "date":
            out = out.withColumn(field.name, date_to_epoch_days(F.col(field.name)))
        elif kind == "timestamp_ntz":
            out = out.withColumn(field.name, timestamp_to_epoch_micros(F.col(field.name)))
    return out


def as_change_events(flat: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flat events (``op``, key and row columns) in event form: the row becomes ``after_*``."""
    values = [c for c in flat.columns if c not in ("op", *keys)]
    return flat.select(
        "op",
        *keys,
        *[F.lit(None).cast(flat.schema[c].dataType).alias(f"before_{c}") for c in values],
        *[F.col(c).alias(f"after_{c}") for c in values],
    )


def encode_changes(
    events: DataFrame,
    keys: Sequence[str],
    topic: str,
    sequence: Column,
    tombstones: bool = True,
    partition: Column | None = None,
    with_before: bool = True,
) -> DataFrame:
    """Encode events (``op``, key, ``before_*``, ``after_*``) as keyed JSON change records.

    The value is ``{"payload": {"op", "before", "after"}}`` with every image field written and
    NULLs as JSON null; deletes carry the before image, creates, reads and updates the after
    image, and updates also their before image when ``with_before``. Each delete is followed by a
    tombstone: the same key and a null value. ``sequence`` orders events within the topic
    partition: a record's offset is twice it and its tombstone takes the next offset.
    """
    keys = list(keys)
    values = [c[len("after_"):] for c in events.columns if c.startswith("after_")]
    wire = wire_types(events)
    before_ops = ("u", "d") if with_before else ("d",)
    before = _image("before_", keys, values, F.col("op").isin(*before_ops))
    after = _image("after_", keys, values, F.col("op").isin("c", "r", "u"))
    payload = F.struct(F.col("op").alias("op"), before.alias("before"), after.alias("after"))
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct(*[F.col(k) for k in keys])).cast("binary")
    seq = sequence.cast("long")
    record = F.struct(key.alias("key"), value.cast("binary").alias("value"), (seq * 2).alias("offset"))
    tomb = F.struct(key.alias("key"), F.lit(None).cast("binary").alias("value"), (seq * 2 + 1).alias("offset"))
    recs = F.array(record)
    if tombstones:
        recs = F.when(F.col("op") == F.lit("d"), F.array(record, tomb)).otherwise(recs)
    part = partition if partition is not None else F.lit(0)
    exploded = wire.select(F.explode(recs).alias("r"), part.cast("int").alias("partition"))
    return exploded.select("r.key", "r.value", F.lit(topic).alias("topic"), "partition", "r.offset")


def publish_changes(records: DataFrame, fmt: str, options: Mapping[str, str]) -> None:
    """Append encoded change records to a topic, tombstones included.

    ``fmt="parquet"`` appends to the folder in ``options["path"]``. ``fmt="kafka"`` sends key and value to each
    record's topic and partition through Spark's Kafka sink, which assigns the offsets; records of one key stay
    in order because they are sorted within the task that sends their partition.
    """
    if fmt == "kafka":
        records = records.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
        records = records.select("key", "value", "topic", "partition")
    records.write.format(fmt).mode("append").options(**options).save()
