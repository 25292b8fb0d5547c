"""Bringing a table back in line with a dump of its source: corrections are published as change records, then applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.apply import latest_per_key
from mirrorline.operators.capture import diff_as_changes, encode_changes
from mirrorline.operators.catalog import table_ddl
from mirrorline.operators.envelope import decode_changes
from mirrorline.spec import POSITION, TableSpec
from mirrorline.streaming.pipeline import read_table
from mirrorline.streaming.storage import UNDECLARED, replace_history, without_contents

RECORDS = [("key", "binary", False), ("value", "binary", False), ("topic", "string", False), ("partition", "int", False), ("offset", "bigint", False)]


def corrections_name(spec: TableSpec) -> str:
    return f"{spec.name}_corrections"


def corrected(history: DataFrame, corrections: DataFrame, spec: TableSpec) -> DataFrame:
    """The latest change per key of ``history``, with ``corrections`` (decoded, one per key) in their place.

    A correction takes the position of the change that it replaces, or one before all others if there was none. So changes
    that arrive later still win, and older ones that are delivered again still lose.
    """
    day = ["day"] if spec.partition_column else []
    latest = latest_per_key(history, [*spec.keys, *(day if spec.partition_column in spec.keys else [])])
    rest = ["row_kind", *[c for c in spec.columns if c not in spec.keys]]
    fixes = corrections.select(*spec.keys, *[F.col(c).alias(f"_new_{c}") for c in rest])
    both = latest.join(fixes, list(spec.keys), "full_outer")
    fixed = F.col("_new_row_kind").isNotNull()
    both = both.withColumns({c: F.when(fixed, F.col(f"_new_{c}")).otherwise(F.col(c)) for c in rest})
    both = both.withColumns({UNDECLARED: F.when(~fixed, F.col(UNDECLARED)), **{d: F.to_date(spec.partition_column) for d in day}})
    first = {"topic": F.lit(""), "partition": F.lit(0), "offset": F.lit(0)}
    return both.withColumns({c: F.coalesce(F.col(c), first[c]) for c in POSITION}).select(*history.columns)


def repair_table(spark: SparkSession, spec: TableSpec, truth: DataFrame) -> DataFrame:
    """Make the table hold exactly the rows of ``truth``, which has one row per key; return the corrections as change records.

    The stream must be stopped meanwhile. A run that is interrupted before its corrections are applied publishes them again
    the next time; they carry whole rows, so applying them twice changes nothing.
    """
    name = corrections_name(spec)
    spark.sql(table_ddl(name, RECORDS, f"{spec.location.rstrip('/')}_corrections"))
    last = spark.table(name).agg(F.max("offset")).first()[0]
    start = 0 if last is None else last // 2 + 1
    events = diff_as_changes(read_table(spark, spec), truth.select(*spec.columns), spec.keys)
    number = F.monotonically_increasing_id() + F.lit(start)
    encode_changes(events, spec.keys, f"{spec.table}.corrections", number).write.insertInto(name)
    published = spark.table(name).where(F.col("offset") >= 2 * start)
    if not published.isEmpty():
        fixes = decode_changes(published, spec.image)
        replace_history(spark, spec, lambda history: without_contents(corrected(history, fixes, spec), spec), stream_running=False)
    return published


def read_corrections(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """The latest published correction of each key, decoded: ``row_kind`` and the whole row, also of deletes."""
    return latest_per_key(decode_changes(spark.table(corrections_name(spec)), spec.image), spec.keys)
