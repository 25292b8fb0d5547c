"""Current-state jobs: keyed tables built from the change log, at a point in the log or in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions.temporal import truncate_to_millis
from mirrorline.operators import envelope as env
from mirrorline.operators.apply import current_state, latest_per_key, upsert_by_key
from mirrorline.operators.offsets import current_commits, with_commit
from mirrorline.plans.common import decoded, records, table, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, DECODED_STRICT_CTE, PARSED_CTE
from mirrorline.spec import CUSTOMER_IMAGE, DELETE, LATEST_ORDER, POSITION

COLUMNS = [f.name for f in CUSTOMER_IMAGE]
KEY = ("id", "updated_at")
# Capture time before which state_as_of applies changes: 2026-11-15 00:00:00 UTC, in epoch ms.
STATE_AS_OF_MS = 1794700800000
AUDIT_GROUP = "crm-audit-export"
SINK_GROUP = "crm-lake-sink"

# DuckDB: the latest change of a key sorts first.
LATEST_FIRST = 'ORDER BY topic DESC, "partition" DESC, "offset" DESC'


def _changes(spark: SparkSession, folder: str, mode: str = "lenient", keep=()) -> DataFrame:
    return decoded(spark, folder, mode, keep).select(*POSITION, "row_kind", *COLUMNS, *keep)


def latest_change_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """For every (id, updated_at), the change that arrived last, deletes included."""
    return latest_per_key(_changes(spark, folder), KEY)


LATEST_CHANGE_PER_KEY_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
SELECT topic, "partition", "offset", row_kind, id, name, date_of_joining, updated_at, address
FROM decoded QUALIFY row_number() OVER (PARTITION BY id, updated_at {LATEST_FIRST}) = 1
"""

# DuckDB: the (id, updated_at) keyed table's current rows.
CUSTOMERS_TABLE_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, current_rows AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY id, updated_at {LATEST_FIRST}) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM current_rows WHERE row_kind <> 'DELETE'
"""

# DuckDB: the id keyed table's current rows.
CUSTOMERS_BY_ID_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, current_rows AS (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM current_rows WHERE row_kind <> 'DELETE'
"""


def deleted_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose latest change is a DELETE, with that delete's position and whether a row existed."""
    changes = _changes(spark, folder)
    winner = F.max_by(F.struct("row_kind", *POSITION), F.struct(*LATEST_ORDER))
    had_row = F.max((F.col("row_kind") != F.lit(DELETE)).cast("int")) == 1
    per_id = changes.groupBy("id").agg(winner.alias("w"), had_row.alias("had_row"))
    return per_id.where(F.col("w.row_kind") == F.lit(DELETE)).select(
        "id", "w.topic", "w.partition", "w.offset", "had_row"
    )


DELETED_KEYS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id {LATEST_FIRST}) AS rn,
         bool_or(row_kind <> 'DELETE') OVER (PARTITION BY id) AS any_row
  FROM decoded
)
SELECT id, topic, "partition", "offset", any_row AS had_row FROM ranked WHERE rn = 1 AND row_kind = 'DELETE'
"""


def state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The id-keyed table as it stood with changes captured before 2026-11-15 00:00:00 UTC."""
    changes = _changes(spark, folder, keep=("source_ts_ms",)).where(F.col("source_ts_ms") < F.lit(STATE_AS_OF_MS))
    return current_state(changes.drop("source_ts_ms"), ["id"], COLUMNS)


STATE_AS_OF_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, current_rows AS (
  SELECT * FROM decoded
  WHERE try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) < {STATE_AS_OF_MS}
  QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM current_rows WHERE row_kind <> 'DELETE'
"""


def cdc_state_at_commit(spark: SparkSession, folder: str) -> DataFrame:
    """The (id, updated_at) table as of the sink group's last commits: where a restart resumes."""
    commits = current_commits(table(spark, folder, "consumer_offsets"), SINK_GROUP)
    changes = with_commit(_changes(spark, folder), commits)
    applied = changes.where(F.col("offset") < F.col("committed_offset")).drop("committed_offset")
    return current_state(applied, KEY, COLUMNS)


COMMITS_CTE = """
commits AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM consumer_offsets GROUP BY ALL
)
"""

CDC_STATE_AT_COMMIT_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE, COMMITS_CTE) + f"""
, current_rows AS (
  SELECT d.* FROM decoded d
  JOIN commits c ON c.group_id = '{SINK_GROUP}' AND c.topic = d.topic AND c."partition" = d."partition"
  WHERE d."offset" < c.committed_offset
  QUALIFY row_number() OVER (PARTITION BY d.id, d.updated_at
                             ORDER BY d.topic DESC, d."partition" DESC, d."offset" DESC) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM current_rows WHERE row_kind <> 'DELETE'
"""


def incremental_changes_since_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Net change per id since the export group's last commit, deletes included."""
    commits = current_commits(table(spark, folder, "consumer_offsets"), AUDIT_GROUP)
    changes = with_commit(_changes(spark, folder), commits)
    pending = changes.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    latest = latest_per_key(pending.drop("committed_offset"), ["id"])
    return latest.select("id", "row_kind", "offset", "name", "date_of_joining", "updated_at", "address")


INCREMENTAL_CHANGES_SINCE_COMMIT_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE, COMMITS_CTE) + f"""
SELECT d.id, d.row_kind, d."offset", d.name, d.date_of_joining, d.updated_at, d.address
FROM decoded d
LEFT JOIN commits c ON c.group_id = '{AUDIT_GROUP}' AND c.topic = d.topic AND c."partition" = d."partition"
WHERE c.committed_offset IS NULL OR d."offset" >= c.committed_offset
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.topic DESC, d."partition" DESC, d."offset" DESC) = 1
"""


def mirror_by_id_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Current state by id from strictly decoded changes; rows without an id are not applied."""
    changes = _changes(spark, folder, "strict").where(F.col("id").isNotNull())
    return current_state(changes, ["id"], COLUMNS)


MIRROR_BY_ID_STRICT_SQL = with_ctes(PARSED_CTE, DECODED_STRICT_CTE) + f"""
, current_rows AS (
  SELECT * FROM decoded WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1
)
SELECT id, name, date_of_joining, updated_at, address FROM current_rows WHERE row_kind <> 'DELETE'
"""


def upsert_onto_base(spark: SparkSession, folder: str) -> DataFrame:
    """The earlier dump as a mirror, with every decoded change upserted or deleted onto it by id."""
    base = table(spark, folder, "crm_customers_prev").select(*COLUMNS)
    base = base.withColumn("updated_at", truncate_to_millis(F.col("updated_at")))
    changes = _changes(spark, folder).withColumn("id", F.col("id").cast("bigint"))
    return upsert_by_key(base, changes, ["id"])


UPSERT_ONTO_BASE_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, latest AS (
  SELECT * FROM decoded QUALIFY row_number() OVER (PARTITION BY id {LATEST_FIRST}) = 1
)
SELECT id, name, date_of_joining,
       epoch_ms(epoch_us(updated_at) // 1000) AS updated_at, address
FROM crm_customers_prev WHERE id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT CAST(id AS BIGINT), name, date_of_joining, updated_at, address FROM latest WHERE row_kind <> 'DELETE'
"""


def reconcile_mirror_with_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the strict mirror and the latest dump disagree, and which columns differ."""
    mirror = mirror_by_id_strict(spark, folder).withColumn("id", F.col("id").cast("bigint"))
    dump = table(spark, folder, "crm_customers").select(*COLUMNS)
    dump = dump.withColumn("updated_at", truncate_to_millis(F.col("updated_at")))
    m = mirror.select("id", *[F.col(c).alias(f"m_{c}") for c in COLUMNS[1:]], F.lit(True).alias("in_m"))
    d = dump.select("id", *[F.col(c).alias(f"d_{c}") for c in COLUMNS[1:]], F.lit(True).alias("in_d"))
    both = m.join(d, "id", "full_outer")
    differing = F.concat_ws(
        ",", *[F.when(~F.col(f"m_{c}").eqNullSafe(F.col(f"d_{c}")), F.lit(c)) for c in COLUMNS[1:]]
    )
    status = (
        F.when(F.col("in_m").isNull(), F.lit("missing_in_mirror"))
        .when(F.col("in_d").isNull(), F.lit("extra_in_mirror"))
        .when(differing != F.lit(""), F.lit("different"))
    )
    out = both.select("id", status.alias("status"), differing.alias("cols"))
    return out.where(F.col("status").isNotNull()).select(
        "id", "status", F.when(F.col("status") == "different", F.col("cols")).alias("differing_columns")
    )


RECONCILE_MIRROR_WITH_DUMP_SQL = (
    "WITH mirror AS (" + MIRROR_BY_ID_STRICT_SQL + """),
dump AS (
  SELECT id, name, date_of_joining, epoch_ms(epoch_us(updated_at) // 1000) AS updated_at, address FROM crm_customers
),
cmp AS (
  SELECT coalesce(CAST(m.id AS BIGINT), d.id) AS id, m.id IS NULL AS no_m, d.id IS NULL AS no_d,
    concat_ws(',',
      CASE WHEN m.name IS DISTINCT FROM d.name THEN 'name' END,
      CASE WHEN m.date_of_joining IS DISTINCT FROM d.date_of_joining THEN 'date_of_joining' END,
      CASE WHEN m.updated_at IS DISTINCT FROM d.updated_at THEN 'updated_at' END,
      CASE WHEN m.address IS DISTINCT FROM d.address THEN 'address' END) AS cols
  FROM mirror m FULL OUTER JOIN dump d ON CAST(m.id AS BIGINT) = d.id
)
SELECT id,
  CASE WHEN no_m THEN 'missing_in_mirror' WHEN no_d THEN 'extra_in_mirror' ELSE 'different' END AS status,
  CASE WHEN no_m OR no_d THEN NULL ELSE cols END AS differing_columns
FROM cmp WHERE no_m OR no_d OR cols <> ''
"""
)


def millisecond_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """(id, updated_at) keys that two or more distinct microsecond values collapsed into."""
    parsed = env.with_reject_reason(env.parse_envelope(env.drop_tombstones(records(spark, folder))))
    projected = env.project_row_image(parsed.where(F.col("reason").isNull()))
    raw_micros = env.raw_image_fields(projected)[3]
    lenient = env.decode_image(CUSTOMER_IMAGE, "lenient")
    rows = projected.select(
        *POSITION,
        env.classify_op(F.col("op")).alias("row_kind"),
        lenient[0],
        lenient[3],
        raw_micros.alias("micros"),
    ).where((F.col("row_kind") != F.lit(DELETE)) & F.col("micros").isNotNull())
    rows = env.distinct_records(rows)
    grouped = rows.groupBy("id", "updated_at").agg(
        F.count_distinct("micros").alias("distinct_micros"), F.count(F.lit(1)).alias("changes")
    )
    return grouped.where(F.col("distinct_micros") >= 2)


MILLISECOND_KEY_COLLISIONS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, raw AS (
  SELECT d.id, d.updated_at, d.topic, d."partition", d."offset",
         CAST(json_extract_string(json_extract(d.j, '$.payload.after'), '$.updated_at') AS BIGINT) AS micros,
         json_type(json_extract(d.j, '$.payload.after'), '$.updated_at') AS t
  FROM decoded d WHERE d.row_kind <> 'DELETE'
)
SELECT id, updated_at, count(DISTINCT micros) AS distinct_micros, count(*) AS changes
FROM raw WHERE t IN ('BIGINT', 'UBIGINT') GROUP BY id, updated_at HAVING count(DISTINCT micros) >= 2
"""
