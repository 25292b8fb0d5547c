"""Jobs for readers who need more than current rows: truncates, replaced rows, whole transactions, and a table put right."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_days_to_date, epoch_ntz, truncate_to_millis
from mirrorline.operators import envelope as env
from mirrorline.operators.apply import current_state
from mirrorline.operators.offsets import current_commits, with_commit
from mirrorline.plans.capture import stored_table
from mirrorline.plans.common import records, table, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from mirrorline.plans.pipelines import customers_spec, synced, synced_table
from mirrorline.plans.state import COMMITS_CTE, CUSTOMERS_TABLE_SQL, SINK_GROUP
from mirrorline.spec import CUSTOMER_IMAGE, POSITION
from mirrorline.streaming.pipeline import read_table
from mirrorline.streaming.repair import read_corrections, repair_table
from mirrorline.streaming.row_changes import publish_row_changes, read_row_changes

COLUMNS = [f.name for f in CUSTOMER_IMAGE]


def mirror_with_truncates(spark: SparkSession, folder: str) -> DataFrame:
    """The id-keyed mirror, emptied whenever the source table was, and filled by what was captured after that."""
    spec = replace(customers_spec(spark, folder, ["id"], "truncated"), truncates=True)
    return read_table(spark, synced(spark, folder, spec))


MIRROR_WITH_TRUNCATES_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, times AS (
  SELECT topic, "partition", "offset", op, reason,
    CASE WHEN json_type(j, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) END AS ms
  FROM checked
), emptied AS (SELECT max(ms) AS last FROM times WHERE reason = 'bad_op' AND op = 't')
, latest AS (
  SELECT d.* FROM decoded d JOIN times USING (topic, "partition", "offset"), emptied
  WHERE last IS NULL OR ms > last
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM latest WHERE row_kind <> 'DELETE'
"""


def changelog_with_old_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The published changelog of the id-keyed mirror, in which updates and deletes also name the row that they replace."""
    spec = synced_table(spark, folder, ("id",))
    publish_row_changes(spark, spec, stream_running=False)
    return read_row_changes(spark, spec)


CHANGELOG_WITH_OLD_ROWS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, followed AS (
  SELECT topic, "partition", "offset", row_kind, {'id': id, 'name': name, 'date_of_joining': date_of_joining,
      'updated_at': updated_at, 'address': address} AS now,
    lag(row_kind) OVER w AS kind_before, lag(now) OVER w AS before
  FROM decoded WINDOW w AS (PARTITION BY id ORDER BY topic, "partition", "offset")
), effects AS (
  SELECT *, coalesce(kind_before, 'DELETE') <> 'DELETE' AS present FROM followed
), published AS (
  SELECT topic, "partition", "offset", 'INSERT' AS row_kind, now AS r FROM effects WHERE row_kind <> 'DELETE' AND NOT present
  UNION ALL
  SELECT topic, "partition", "offset", 'UPDATE_BEFORE', before FROM effects WHERE row_kind <> 'DELETE' AND present AND now <> before
  UNION ALL
  SELECT topic, "partition", "offset", 'UPDATE_AFTER', now FROM effects WHERE row_kind <> 'DELETE' AND present AND now <> before
  UNION ALL
  SELECT topic, "partition", "offset", 'DELETE', before FROM effects WHERE row_kind = 'DELETE' AND present
)
SELECT topic, "partition", "offset", row_kind, r.id AS id, r.name AS name, r.date_of_joining AS date_of_joining,
  r.updated_at AS updated_at, r.address AS address
FROM published
"""


def whole_transactions(changes: DataFrame) -> DataFrame:
    """The ``changes`` of transactions that were read completely: ``lsn`` and ``tx_id`` place them in the source's log.

    ``unread`` marks changes that the reader has not come to. The log is complete up to the first of them, so transactions
    that end before it are. A change without ``tx_id`` is a transaction of its own.
    """
    point = changes.where("unread").select(F.min("lsn")).scalar()
    before = point.isNull() | (F.col("lsn") < point)
    per_transaction = changes.where("tx_id is not null").groupBy("tx_id").agg(F.min("lsn").alias("_first"), F.max("lsn").alias("_last"))
    split = per_transaction.where((F.col("_first") < point) & (F.col("_last") >= point)).select("tx_id")
    return changes.where(before).join(split, "tx_id", "left_anti")


def consistent_state_across_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The id-keyed table as the source really had it, although some topic partitions were read further than others.

    Applies the whole transactions among what the sink group committed.
    """
    parsed = env.project_row_image(env.validate_changes(records(spark, folder), on_error="drop"))
    source = {name: F.variant_get(env.ENVELOPE, f"$.payload.source.{field}", "variant") for name, field in (("lsn", "lsn"), ("tx_id", "txId"))}
    changes = parsed.select(
        *POSITION,
        env.classify_op(F.col("op")).alias("row_kind"),
        *env.decode_image(CUSTOMER_IMAGE, "lenient"),
        *[coerce.json_number(value, "bigint").alias(name) for name, value in source.items()],
    )
    commits = current_commits(table(spark, folder, "consumer_offsets"), SINK_GROUP)
    marked = with_commit(changes.where("lsn is not null"), commits)
    unread = F.coalesce(F.col("offset") >= F.col("committed_offset"), F.lit(True))
    # Read three times below, so the decoded changes are stored once.
    stored = stored_table(marked.withColumn("unread", unread).drop("committed_offset"), "placed_changes")
    return current_state(whole_transactions(stored), ["id"], COLUMNS)


CONSISTENT_STATE_ACROSS_PARTITIONS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE, COMMITS_CTE) + f"""
, placed AS (
  SELECT d.*, CAST(json_extract_string(j, '$.payload.source.lsn') AS BIGINT) AS lsn,
    CASE WHEN json_type(j, '$.payload.source.txId') IN ('BIGINT', 'UBIGINT')
         THEN json_extract_string(j, '$.payload.source.txId')
         ELSE concat_ws('/', d.topic, d."partition", d."offset") END AS tx,
    coalesce(d."offset" >= c.committed_offset, true) AS unread
  FROM decoded d LEFT JOIN commits c ON c.group_id = '{SINK_GROUP}' AND c.topic = d.topic AND c."partition" = d."partition"
  WHERE json_type(j, '$.payload.source.lsn') IN ('BIGINT', 'UBIGINT')
), ends AS (
  SELECT *, max(lsn) OVER (PARTITION BY tx) AS tx_end, min(lsn) FILTER (WHERE unread) OVER () AS point FROM placed
), latest AS (
  SELECT * FROM ends WHERE point IS NULL OR tx_end < point
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM latest WHERE row_kind <> 'DELETE'
"""


def as_mirrored(dump: DataFrame) -> DataFrame:
    """A dump's rows as the customers table holds them: whole milliseconds, and defaults instead of NULL.

    Rows that then share their key are reduced to one, the largest.
    """
    rows = dump.select(
        F.col("id").cast("int").alias("id"),
        F.coalesce("name", F.lit("null")).alias("name"),
        F.coalesce("date_of_joining", epoch_days_to_date(F.lit(0))).alias("date_of_joining"),
        F.coalesce(truncate_to_millis(F.col("updated_at")), epoch_ntz()).alias("updated_at"),
        F.coalesce("address", F.lit("null")).alias("address"),
    )
    rest = F.max(F.struct("name", "date_of_joining", "address")).alias("_rest")
    return rows.groupBy("id", "updated_at").agg(rest).select("id", "updated_at", "_rest.*").select(*COLUMNS)


def repair_table_from_dump(spark: SparkSession, folder: str) -> DataFrame:
    """The corrections that bring the (id, updated_at) keyed table in line with the latest source dump.

    They are published as change records and applied to the stored table.
    """
    spec = synced(spark, folder, customers_spec(spark, folder, job="repaired"))
    repair_table(spark, spec, as_mirrored(table(spark, folder, "crm_customers")))
    return read_corrections(spark, spec).select("row_kind", *COLUMNS)


REPAIR_TABLE_FROM_DUMP_SQL = "WITH held AS (" + CUSTOMERS_TABLE_SQL + """),
truth AS (
  SELECT CAST(id AS INTEGER) AS id, coalesce(name, 'null') AS name, coalesce(date_of_joining, DATE '1970-01-01') AS date_of_joining,
    epoch_ms(coalesce(epoch_us(updated_at), 0) // 1000) AS updated_at, coalesce(address, 'null') AS address
  FROM crm_customers
), one_each AS (
  SELECT * FROM truth
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY name DESC, date_of_joining DESC, address DESC) = 1
)
SELECT 'DELETE' AS row_kind, h.* FROM held h ANTI JOIN one_each t USING (id, updated_at)
UNION ALL SELECT 'INSERT', t.* FROM one_each t ANTI JOIN held h USING (id, updated_at)
UNION ALL SELECT 'UPDATE_AFTER', t.* FROM one_each t JOIN held h USING (id, updated_at)
WHERE (t.name, t.date_of_joining, t.address) IS DISTINCT FROM (h.name, h.date_of_joining, h.address)
"""
