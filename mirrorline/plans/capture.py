"""Capture jobs: change events from source-table snapshots, dumps and bulk changes, published as
change records, and the source-table changes themselves (bulk inserts and range updates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_days_to_date, epoch_micros_to_exact_timestamp
from mirrorline.operators import capture, envelope as env
from mirrorline.operators.apply import range_query, upsert_by_key
from mirrorline.operators.capture import rows_equal
from mirrorline.operators.source_changes import every_change, insert_rows, rows_affected, update_where
from mirrorline.plans.common import table
from mirrorline.session import new_run_dir
from mirrorline.spec import CUSTOMER_IMAGE

COLUMNS = [f.name for f in CUSTOMER_IMAGE]
TOPIC = "crm.public.customers"
# Text formats of request values: dates and timestamps without zone, to the microsecond.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CONVERTERS = {
    "name": lambda v: v,
    "date_of_joining": lambda v: F.to_date(v, DATE_FORMAT),
    "updated_at": lambda v: F.to_timestamp_ntz(v, F.lit(TIMESTAMP_FORMAT)),
    "address": lambda v: v,
}
# Snapshot events precede update events; an event's sequence is its phase, then its id.
PHASE_SHIFT = 1 << 32


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "crm_customers").select(*COLUMNS)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    reqs = table(spark, folder, "update_requests").dropDuplicates(["request_id"])
    return reqs.select(
        "request_id",
        "requested_at",
        F.lower("set_column").alias("column"),
        "set_value",
        "id_lo",
        "id_hi",
        F.struct("requested_at", "request_id").alias("_order"),
    )


def snapshot_as_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The source table's rows as snapshot read events (op 'r'), the initial load of capture."""
    return capture.snapshot_as_changes(_customers(spark, folder))


SNAPSHOT_AS_CHANGES_SQL = "SELECT 'r' AS op, id, name, date_of_joining, updated_at, address FROM crm_customers"


def diff_as_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes between the two dumps as create, update and delete events keyed by id."""
    old = table(spark, folder, "crm_customers_prev").select(*COLUMNS)
    return capture.diff_as_changes(old, _customers(spark, folder), ["id"])


DIFF_AS_CHANGES_SQL = """
SELECT CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
  coalesce(o.id, n.id) AS id,
  o.name AS before_name, o.date_of_joining AS before_date_of_joining, o.updated_at AS before_updated_at,
  o.address AS before_address,
  n.name AS after_name, n.date_of_joining AS after_date_of_joining, n.updated_at AS after_updated_at,
  n.address AS after_address
FROM crm_customers_prev o FULL OUTER JOIN crm_customers n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.date_of_joining IS DISTINCT FROM n.date_of_joining
   OR o.updated_at IS DISTINCT FROM n.updated_at OR o.address IS DISTINCT FROM n.address
"""


def diff_dumps_by_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """The same events, from a comparison that joins only the id ranges whose checksums differ between the dumps."""
    old = table(spark, folder, "crm_customers_prev").select(*COLUMNS)
    return capture.diff_changed_ranges(old, _customers(spark, folder), "id")


DIFF_DUMPS_BY_CHECKSUM_SQL = DIFF_AS_CHANGES_SQL


def published(records: DataFrame) -> DataFrame:
    """Write change records to a new topic folder in the shared storage, and read the topic back."""
    path = new_run_dir(records.sparkSession, "topic")
    capture.publish_changes(records, "parquet", {"path": path})
    return records.sparkSession.read.parquet(path)


def stored_table(rows: DataFrame, name: str) -> DataFrame:
    """Write a table's rows to the shared storage, and read the table back."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def published_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The dump-to-dump diff, published as change records on the customers topic, tombstones included."""
    return published(capture.encode_changes(diff_as_changes(spark, folder), ["id"], TOPIC, F.col("id")))


def encode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff events published as keyed JSON change records, then parsed back one row per record."""
    recs = published_diff(spark, folder)
    parsed = env.with_parsed_json(env.project_row_image(env.parse_envelope(recs)), "key", "_key")
    fields = env.raw_image_fields(parsed)
    return parsed.select(
        coerce.json_number(coerce.field(F.col("_key"), "id"), "bigint").alias("id"),
        F.col("value").isNull().alias("is_tombstone"),
        "op",
        F.when(F.col("value").isNotNull(), fields[1]).alias("image_name"),
        F.when(F.col("value").isNotNull(), fields[2]).try_cast("int").alias("image_date_of_joining_days"),
        F.when(F.col("value").isNotNull(), fields[3]).alias("image_updated_at_micros"),
        F.when(F.col("value").isNotNull(), fields[4]).alias("image_address"),
    )


ENCODE_ENVELOPES_SQL = "WITH diff AS (" + DIFF_AS_CHANGES_SQL + """)
SELECT id, false AS is_tombstone, op,
  CASE WHEN op = 'd' THEN before_name ELSE after_name END AS image_name,
  CAST(CASE WHEN op = 'd' THEN before_date_of_joining ELSE after_date_of_joining END - DATE '1970-01-01' AS INTEGER)
    AS image_date_of_joining_days,
  epoch_us(CASE WHEN op = 'd' THEN before_updated_at ELSE after_updated_at END) AS image_updated_at_micros,
  CASE WHEN op = 'd' THEN before_address ELSE after_address END AS image_address
FROM diff
UNION ALL
SELECT id, true, NULL, NULL, NULL, NULL, NULL FROM diff WHERE op = 'd'
"""


def replicate_via_diff(spark: SparkSession, folder: str) -> DataFrame:
    """A mirror seeded from the old dump, brought current by the published, decoded diff."""
    mirror = table(spark, folder, "crm_customers_prev").select(*COLUMNS)
    decoded = env.decode_changes(published_diff(spark, folder), CUSTOMER_IMAGE, "strict")
    changes = decoded.withColumn("id", F.col("id").cast("bigint"))
    return stored_table(upsert_by_key(mirror, changes, ["id"]), "customers_mirror")


REPLICATE_VIA_DIFF_SQL = "WITH diff AS (" + DIFF_AS_CHANGES_SQL + """)
SELECT n.id, n.name, n.date_of_joining,
  CASE WHEN n.id IN (SELECT id FROM diff) THEN epoch_ms(epoch_us(n.updated_at) // 1000) ELSE n.updated_at END
    AS updated_at,
  n.address
FROM crm_customers n
"""


def bulk_insert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """New customers appended with serial ids after the current largest id."""
    base = table(spark, folder, "crm_customers").select(*COLUMNS)
    rows = table(spark, folder, "insert_batches").select("batch_id", "row_no", *COLUMNS[1:])
    return insert_rows(base, rows, "id", ["batch_id", "row_no"])


BULK_INSERT_CUSTOMERS_SQL = """
SELECT id, name, date_of_joining, updated_at, address FROM crm_customers
UNION ALL
SELECT (SELECT max(id) FROM crm_customers) + row_number() OVER (ORDER BY batch_id, row_no),
       name, date_of_joining, updated_at, address
FROM insert_batches
"""


def apply_update_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The source table after every bulk UPDATE request, applied in request order."""
    return update_where(_customers(spark, folder), _requests(spark, folder), "id", CONVERTERS)


# DuckDB: for each row and column, the latest request matching it.
UPDATED_CUSTOMERS_CTE = """
reqs AS (
  SELECT DISTINCT request_id, requested_at, lower(set_column) AS col, set_value, id_lo, id_hi FROM update_requests
),
hits AS (
  SELECT c.id, r.col, r.set_value,
         row_number() OVER (PARTITION BY c.id, r.col ORDER BY r.requested_at DESC, r.request_id DESC) AS rn
  FROM crm_customers c JOIN reqs r
    ON (r.id_lo IS NULL AND r.id_hi IS NULL) OR (c.id BETWEEN r.id_lo AND r.id_hi)
),
win AS (SELECT * FROM hits WHERE rn = 1),
updated AS (
  SELECT c.id,
    CASE WHEN n.id IS NULL THEN c.name ELSE n.set_value END AS name,
    CASE WHEN d.id IS NULL THEN c.date_of_joining ELSE CAST(d.set_value AS DATE) END AS date_of_joining,
    CASE WHEN u.id IS NULL THEN c.updated_at ELSE CAST(u.set_value AS TIMESTAMP) END AS updated_at,
    CASE WHEN a.id IS NULL THEN c.address ELSE a.set_value END AS address
  FROM crm_customers c
  LEFT JOIN win n ON n.id = c.id AND n.col = 'name'
  LEFT JOIN win d ON d.id = c.id AND d.col = 'date_of_joining'
  LEFT JOIN win u ON u.id = c.id AND u.col = 'updated_at'
  LEFT JOIN win a ON a.id = c.id AND a.col = 'address'
)
"""

APPLY_UPDATE_REQUESTS_SQL = "WITH " + UPDATED_CUSTOMERS_CTE + "SELECT * FROM updated"


def update_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of source rows each UPDATE request matches."""
    reqs = table(spark, folder, "update_requests").select("request_id", "id_lo", "id_hi").dropDuplicates(["request_id"])
    return rows_affected(_customers(spark, folder), reqs, "id")


UPDATE_REQUEST_COUNTS_SQL = """
WITH reqs AS (SELECT DISTINCT request_id, id_lo, id_hi FROM update_requests)
SELECT r.request_id,
  (SELECT count(*) FROM crm_customers c
   WHERE (r.id_lo IS NULL AND r.id_hi IS NULL) OR c.id BETWEEN r.id_lo AND r.id_hi) AS rows_affected
FROM reqs r
"""


def update_then_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the UPDATE requests changed, as update events carrying the new row."""
    before = _customers(spark, folder)
    after = apply_update_requests(spark, folder)
    b = before.select("id", *[F.col(c).alias(f"_b_{c}") for c in COLUMNS[1:]])
    joined = after.join(b, "id")
    changed = ~rows_equal([F.col(c) for c in COLUMNS[1:]], [F.col(f"_b_{c}") for c in COLUMNS[1:]])
    return joined.where(changed).select(F.lit("u").alias("op"), *COLUMNS)


UPDATE_THEN_CAPTURE_SQL = "WITH " + UPDATED_CUSTOMERS_CTE + """
SELECT 'u' AS op, u.* FROM updated u JOIN crm_customers c USING (id)
WHERE u.name IS DISTINCT FROM c.name OR u.date_of_joining IS DISTINCT FROM c.date_of_joining
   OR u.updated_at IS DISTINCT FROM c.updated_at OR u.address IS DISTINCT FROM c.address
"""


def capture_every_change(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every source row, published on the customers topic in commit order and read back.

    The source starts as the customers table; the bulk inserts run, then the UPDATE requests. Offsets of the topic rise with
    an id's versions: each is made of the version and the id.
    """
    base = table(spark, folder, "crm_customers").select(*COLUMNS, F.lit("r").alias("op"))
    rows = table(spark, folder, "insert_batches").select("batch_id", "row_no", *COLUMNS[1:], F.lit("c").alias("op"))
    source = stored_table(insert_rows(base, rows, "id", ["batch_id", "row_no"]), "customers_source")
    states = every_change(source, _requests(spark, folder), "id", CONVERTERS)
    events = capture.as_change_events(states, ["id"]).withColumnRenamed("after_version", "_version").drop("before_version")
    recs = published(capture.encode_changes(events, ["id"], TOPIC, F.col("_version") * PHASE_SHIFT + F.col("id"), with_before=False))
    read = env.project_row_image(env.parse_envelope(recs))
    fields = env.raw_image_fields(read)
    return read.select(
        fields[0].alias("id"),
        F.floor(F.col("offset") / (2 * PHASE_SHIFT)).alias("version"),
        "op",
        fields[1].alias("name"),
        epoch_days_to_date(fields[2]).alias("date_of_joining"),
        epoch_micros_to_exact_timestamp(fields[3]).alias("updated_at"),
        fields[4].alias("address"),
    )


# DuckDB: for each row and event, the last value that was set in every column so far.
CAPTURE_EVERY_CHANGE_SQL = """
WITH source AS (
  SELECT 'r' AS op, id, name, date_of_joining, updated_at, address FROM crm_customers
  UNION ALL
  SELECT 'c', (SELECT max(id) FROM crm_customers) + row_number() OVER (ORDER BY batch_id, row_no),
         name, date_of_joining, updated_at, address
  FROM insert_batches
), reqs AS (
  SELECT DISTINCT request_id, requested_at, lower(set_column) AS col, set_value, id_lo, id_hi FROM update_requests
), events AS (
  SELECT op, id, TIMESTAMP '0001-01-01' AS moment, 0 AS request_id, {'v': name} AS name, {'v': date_of_joining} AS date_of_joining,
         {'v': updated_at} AS updated_at, {'v': address} AS address
  FROM source
  UNION ALL
  SELECT 'u', s.id, r.requested_at, r.request_id,
         CASE WHEN col = 'name' THEN {'v': set_value} END,
         CASE WHEN col = 'date_of_joining' THEN {'v': CAST(set_value AS DATE)} END,
         CASE WHEN col = 'updated_at' THEN {'v': CAST(set_value AS TIMESTAMP)} END,
         CASE WHEN col = 'address' THEN {'v': set_value} END
  FROM source s JOIN reqs r ON (r.id_lo IS NULL AND r.id_hi IS NULL) OR (s.id BETWEEN r.id_lo AND r.id_hi)
)
SELECT id, row_number() OVER w AS version, op,
  (last_value(name IGNORE NULLS) OVER w).v AS name,
  (last_value(date_of_joining IGNORE NULLS) OVER w).v AS date_of_joining,
  (last_value(updated_at IGNORE NULLS) OVER w).v AS updated_at,
  (last_value(address IGNORE NULLS) OVER w).v AS address
FROM events
WINDOW w AS (PARTITION BY id ORDER BY moment, request_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def undo_updates_without_where(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that UPDATE requests without a WHERE clause damaged, as they would be without those requests.

    The restored rows are published as update events, so that mirrors follow, and written into the damaged table.
    """
    source, requests = _customers(spark, folder), _requests(spark, folder)
    meant = requests.where(F.col("id_lo").isNotNull() | F.col("id_hi").isNotNull())
    damaged = stored_table(update_where(source, requests, "id", CONVERTERS), "customers_damaged")
    repaired = update_where(source, meant, "id", CONVERTERS)
    wrong = damaged.select("id", *[F.col(c).alias(f"_now_{c}") for c in COLUMNS[1:]])
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_now_{c}")), F.lit(c)) for c in COLUMNS[1:]]
    both = repaired.join(wrong, "id").withColumn("restored_columns", F.concat_ws(",", *differing))
    restored = stored_table(both.where("restored_columns <> ''").select("id", "restored_columns", *COLUMNS[1:]), "customers_restored")
    events = capture.as_change_events(restored.drop("restored_columns").withColumn("op", F.lit("u")), ["id"])
    published(capture.encode_changes(events, ["id"], TOPIC, F.col("id"), with_before=False))
    untouched = damaged.join(restored, "id", "left_anti")
    stored_table(untouched.unionByName(restored.drop("restored_columns")), "customers_repaired")
    return restored


UNDO_UPDATES_WITHOUT_WHERE_SQL = "WITH " + UPDATED_CUSTOMERS_CTE + ", " + (
    UPDATED_CUSTOMERS_CTE.replace("hits AS", "meant_hits AS").replace("FROM hits", "FROM meant_hits")
    .replace("win AS", "meant_win AS").replace("JOIN win", "JOIN meant_win").replace("updated AS (", "repaired AS (")
    .replace("reqs AS", "meant AS").replace("JOIN reqs", "JOIN meant")
    .replace("FROM update_requests", "FROM update_requests WHERE id_lo IS NOT NULL OR id_hi IS NOT NULL")
) + """
SELECT r.id, concat_ws(',',
    CASE WHEN r.name IS DISTINCT FROM d.name THEN 'name' END,
    CASE WHEN r.date_of_joining IS DISTINCT FROM d.date_of_joining THEN 'date_of_joining' END,
    CASE WHEN r.updated_at IS DISTINCT FROM d.updated_at THEN 'updated_at' END,
    CASE WHEN r.address IS DISTINCT FROM d.address THEN 'address' END) AS restored_columns,
  r.name, r.date_of_joining, r.updated_at, r.address
FROM repaired r JOIN updated d USING (id)
WHERE restored_columns <> ''
"""


def demo_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot, update, capture, publish, decode and upsert; then read ids 1 to 100."""
    snap = capture.as_change_events(snapshot_as_changes(spark, folder), ["id"]).withColumn("_phase", F.lit(0))
    upd = capture.as_change_events(update_then_capture(spark, folder), ["id"]).withColumn("_phase", F.lit(1))
    events = snap.unionByName(upd)
    seq = F.col("_phase") * F.lit(PHASE_SHIFT) + F.col("id")
    recs = published(capture.encode_changes(events, ["id"], TOPIC, seq, with_before=False))
    decoded = env.decode_changes(recs, CUSTOMER_IMAGE, "lenient")
    empty = decoded.limit(0).select(*COLUMNS)
    table_now = stored_table(upsert_by_key(empty, decoded, ["id", "updated_at"]), "customers_demo")
    return range_query(table_now, "id", 1, 100)


DEMO_ROUNDTRIP_SQL = "WITH " + UPDATED_CUSTOMERS_CTE + """
, changed AS (
  SELECT u.* FROM updated u JOIN crm_customers c USING (id)
  WHERE u.name IS DISTINCT FROM c.name OR u.date_of_joining IS DISTINCT FROM c.date_of_joining
     OR u.updated_at IS DISTINCT FROM c.updated_at OR u.address IS DISTINCT FROM c.address
), events AS (
  SELECT 0 AS phase, * FROM crm_customers UNION ALL SELECT 1, * FROM changed
), decoded AS (
  SELECT phase, CAST(id AS INTEGER) AS id, coalesce(name, 'null') AS name,
    coalesce(date_of_joining, DATE '1970-01-01') AS date_of_joining,
    epoch_ms(coalesce(epoch_us(updated_at), 0) // 1000) AS updated_at, coalesce(address, 'null') AS address
  FROM events
)
SELECT id, name, date_of_joining, updated_at, address FROM decoded
WHERE id BETWEEN 1 AND 100
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY phase DESC) = 1
"""
