"""A published changelog that names replaced rows, continued from one run to the next.

Beside a table ``ns.customers`` that the change pipeline feeds, the catalog holds

* ``ns.customers_row_changes``: what each stored change did to the table, written run by run.
* ``ns.customers_row_changes_restated``: rows whose story a run told anew from the start, because a change arrived that
  belongs before others already published. This takes a row with changes in several topic partitions.
* ``ns.customers_row_changes_runs``: finished runs. Readers see those only.

A run writes under the number of the first micro-batch that no finished run covers. If it is interrupted, the next one
has the same number and overwrites what it left, so no row is lost or published twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.catalog import table_ddl
from mirrorline.operators.replaced_rows import with_replaced_rows
from mirrorline.spec import POSITION, TableSpec
from mirrorline.streaming.storage import BATCH, SQL_TYPE, changelog_name, write_batch


def _names(spec: TableSpec) -> tuple[str, str, str]:
    rows = f"{spec.name}_row_changes"
    return rows, f"{rows}_restated", f"{rows}_runs"


def publish_row_changes(spark: SparkSession, spec: TableSpec, identity: str = "id", stream_running: bool = True) -> None:
    """Publish what the changes stored since the last run did to the table keyed by ``identity``.

    Reads the new changes, and of the earlier ones only those of the same rows. While the stream runs, its newest
    micro-batch may be half written, so it is left for the next time.
    """
    rows, restated, runs = _names(spec)
    image = [(f.name, SQL_TYPE[f.kind], False) for f in spec.image]
    columns = {
        rows: [("topic", "string", False), ("partition", "int", False), ("offset", "bigint", False), ("row_kind", "string", False), *image],
        restated: [c for c in image if c[0] == identity],
        runs: [("through", "bigint", False)],
    }
    for name, listed in columns.items():
        location = f"{spec.location.rstrip('/')}_{name.removeprefix(spec.name + '_')}"
        spark.sql(table_ddl(name, [*listed, (BATCH, "bigint", False)], location, [BATCH]))
    spark.catalog.refreshTable(changelog_name(spec))
    stored = spark.table(changelog_name(spec)).select(BATCH, *POSITION, "row_kind", *spec.columns)
    newest = stored.agg(F.max(BATCH)).first()[0]
    covered = spark.table(runs).agg(F.max("through")).first()[0]
    first = 0 if covered is None else covered + 1
    through = -1 if newest is None else newest - int(stream_running)
    if through < first:
        return
    place = F.struct(*POSITION)
    changes = stored.where(F.col(BATCH).between(first, through)).withColumn("_wanted", F.lit(True))
    if first > 0:  # the first run has nothing to go on from
        old = stored.where(F.col(BATCH) < first)
        touched = changes.groupBy(identity).agg(F.min(place).alias("_first"))
        known = old.groupBy(identity).agg(F.max(place).alias("_last")).join(touched, identity)
        known = known.select(identity, "_last", (F.col("_last") > F.col("_first")).alias("_late"))
        earlier = old.join(known, identity).where(F.col("_late") | (place == F.col("_last"))).withColumnRenamed("_late", "_wanted")
        changes = changes.unionByName(earlier.drop("_last"))
        write_batch(known.where("_late"), restated, first)
    write_batch(with_replaced_rows(changes.drop(BATCH), identity, spec.columns, wanted="_wanted"), rows, first)
    write_batch(spark.range(1).select(F.lit(through).alias("through")), runs, first)


def read_row_changes(spark: SparkSession, spec: TableSpec, identity: str = "id") -> DataFrame:
    """Everything published by finished runs: position, ``row_kind`` and the row."""
    rows, restated, runs = _names(spec)
    finished = spark.table(runs).select(BATCH)
    told_anew = spark.table(restated).join(finished, BATCH, "left_semi").groupBy(identity).agg(F.max(BATCH).alias("_since"))
    published = spark.table(rows).join(finished, BATCH, "left_semi").join(told_anew, identity, "left")
    valid = published.where(F.col("_since").isNull() | (F.col(BATCH) >= F.col("_since")))
    return valid.select(*POSITION, "row_kind", *spec.columns)
