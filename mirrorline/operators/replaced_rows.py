"""Changes that also name the row they replace, so that totals and tables built on them can take it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorline.operators.capture import rows_equal
from mirrorline.spec import DELETE, INSERT, POSITION, UPDATE_AFTER

UPDATE_BEFORE = "UPDATE_BEFORE"
MAX_GROUP_ROWS = 1_000_000


def with_previous(changes: DataFrame, identity: str, values: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the change before this one of the same ``identity``, or NULL.

    Order is topic, partition, offset. The changes are dealt and sorted once. The history of an identity with more than
    MAX_GROUP_ROWS changes is split by topic partition and offset, and the last change of each part is carried over to the
    next. There are few such identities and parts, so every task gets them all.
    """
    long = changes.groupBy(identity).count().where(F.col("count") > MAX_GROUP_ROWS).select(identity, F.lit(True).alias("_long"))
    part = F.struct("topic", "partition", F.floor(F.col("offset") / MAX_GROUP_ROWS).alias("range"))
    marked = changes.join(F.broadcast(long), identity, "left").withColumn("_part", F.when(F.col("_long"), part))
    within = F.lag(F.struct(*values)).over(Window.partitionBy(identity, "_part").orderBy(*POSITION))
    lasts = marked.where("_long").groupBy(identity, "_part").agg(F.max_by(F.struct(*values), "offset").alias("_last"))
    carried = lasts.select(identity, "_part", F.lag("_last").over(Window.partitionBy(identity).orderBy("_part")).alias("_carried"))
    joined = marked.withColumn("_within", within).join(F.broadcast(carried), [identity, "_part"], "left")
    return joined.withColumn(out, F.coalesce("_within", "_carried")).drop("_long", "_part", "_within", "_carried")


def with_replaced_rows(changes: DataFrame, identity: str, columns: Sequence[str], wanted: str | None = None) -> DataFrame:
    """What each change does to the table keyed by ``identity``: position, ``row_kind`` and ``columns``.

    * A row that appears: INSERT.
    * A row that changes: UPDATE_BEFORE with the old values and UPDATE_AFTER with the new ones.
    * A row that goes: DELETE with the values that it had, whatever the delete's own image holds.
    * Nothing for a change that leaves the table as it was.

    ``changes`` has one row per position. ``wanted`` names a boolean column; changes without it only serve as what came before.
    """
    followed = with_previous(changes, identity, ["row_kind", *columns], "_before")
    if wanted:
        followed = followed.where(wanted)
    present = F.coalesce(F.col("_before.row_kind") != DELETE, F.lit(False))
    removes = F.col("row_kind") == DELETE
    same = rows_equal([F.col(c) for c in columns], [F.col(f"_before.{c}") for c in columns])

    def row(kind: str, source: str = "") -> Column:
        return F.struct(F.lit(kind).alias("row_kind"), *[F.col(f"{source}{c}").alias(c) for c in columns])

    rows = (
        F.when(removes & present, F.array(row(DELETE, "_before.")))
        .when(~removes & ~present, F.array(row(INSERT)))
        .when(~removes & ~same, F.array(row(UPDATE_BEFORE, "_before."), row(UPDATE_AFTER)))
    )
    return followed.select(*POSITION, F.explode(rows).alias("_row")).select(*POSITION, "_row.*")
