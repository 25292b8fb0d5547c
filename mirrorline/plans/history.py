"""Per-key histories in arrival order: versions, no-op updates, orphans and ineffective deletes.

Neighbour and numbering steps use :mod:`mirrorline.operators.ordered`, which splits a key with
very many changes (such as the busiest customer id) across tasks instead of giving it one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_millis_to_utc_timestamp
from mirrorline.operators import envelope as env
from mirrorline.operators import ordered
from mirrorline.plans.common import records, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from mirrorline.spec import ARRIVAL_ORDER, CUSTOMER_IMAGE, DELETE, INSERT, POSITION, UPDATE_AFTER

COLUMNS = [f.name for f in CUSTOMER_IMAGE]
AUDIT_ID = 1
# Groups above this many rows are split into segments by offset range.
MAX_GROUP_ROWS = 1_000_000

ARRIVAL_SQL = 'ORDER BY "offset", topic, "partition"'


def _lenient_rows(spark: SparkSession, folder: str, extra: dict | None = None) -> DataFrame:
    """Distinct decoded rows; ``extra`` adds columns computed from the parsed record and image."""
    parsed = env.with_reject_reason(env.parse_envelope(env.drop_tombstones(records(spark, folder))))
    projected = env.project_row_image(parsed.where(F.col("reason").isNull()))
    cols = [*POSITION, env.classify_op(F.col("op")).alias("row_kind"), *env.decode_image(CUSTOMER_IMAGE, "lenient")]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    return env.distinct_records(projected.select(*cols))


def audit_trail_for_id(spark: SparkSession, folder: str, customer_id: int = AUDIT_ID) -> DataFrame:
    """Every change of one customer id (id 1, the busiest) in arrival order, numbered from 1."""
    rows = _lenient_rows(spark, folder).where(F.col("id") == F.lit(customer_id))
    seg = ordered.mark_segments(rows, ["id"], list(ARRIVAL_ORDER), MAX_GROUP_ROWS)
    numbered = ordered.row_numbers(seg, ["id"], list(ARRIVAL_ORDER), "version")
    return numbered.select("version", *POSITION, "row_kind", *COLUMNS[1:])


AUDIT_TRAIL_FOR_ID_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
SELECT row_number() OVER ({ARRIVAL_SQL}) AS version, topic, "partition", "offset", row_kind,
       name, date_of_joining, updated_at, address
FROM decoded WHERE id = {AUDIT_ID}
"""


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Updates whose decoded row equals the id's previous, non-deleted version."""
    rows = _lenient_rows(spark, folder)
    seg = ordered.mark_segments(rows, ["id"], list(ARRIVAL_ORDER), MAX_GROUP_ROWS)
    with_prev = ordered.neighbour_values(seg, ["id"], list(ARRIVAL_ORDER), ["row_kind", "offset", *COLUMNS], "prev")
    same = F.lit(True)
    for c in COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev.{c}"))
    hits = with_prev.where(
        (F.col("row_kind") == F.lit(UPDATE_AFTER))
        & F.col("prev").isNotNull()
        & (F.col("prev.row_kind") != F.lit(DELETE))
        & same
    )
    return hits.select(*POSITION, "id", F.col("prev.offset").alias("prev_offset"))


NOOP_UPDATES_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, seq AS (
  SELECT *, lag(row_kind) OVER w AS p_kind, lag("offset") OVER w AS p_offset, lag(name) OVER w AS p_name,
         lag(date_of_joining) OVER w AS p_doj, lag(updated_at) OVER w AS p_ua, lag(address) OVER w AS p_addr,
         lag(id) OVER w AS p_id
  FROM decoded WINDOW w AS (PARTITION BY id {ARRIVAL_SQL})
)
SELECT topic, "partition", "offset", id, p_offset AS prev_offset FROM seq
WHERE row_kind = 'UPDATE_AFTER' AND p_kind IS NOT NULL AND p_kind <> 'DELETE'
  AND name IS NOT DISTINCT FROM p_name AND date_of_joining IS NOT DISTINCT FROM p_doj
  AND updated_at IS NOT DISTINCT FROM p_ua AND address IS NOT DISTINCT FROM p_addr
"""


def orphan_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Updates and deletes of ids with no earlier insert or snapshot read.

    The first insert of each id is an aggregate (one row per id, reduced before the shuffle); the
    join back to the changes is on id, where adaptive execution splits an oversized key.
    """
    rows = _lenient_rows(spark, folder)
    first_insert = (
        rows.where(F.col("row_kind") == F.lit(INSERT))
        .groupBy("id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first_insert"))
    )
    candidates = rows.where(F.col("row_kind").isin(UPDATE_AFTER, DELETE))
    joined = candidates.join(first_insert, "id", "left")
    orphan = F.col("first_insert").isNull() | (F.struct(*ARRIVAL_ORDER) < F.col("first_insert"))
    return joined.where(orphan).select(*POSITION, "id", "row_kind")


ORPHAN_CHANGES_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, seq AS (
  SELECT *, count(*) FILTER (WHERE row_kind = 'INSERT') OVER (PARTITION BY id {ARRIVAL_SQL}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS inserts_before
  FROM decoded
)
SELECT topic, "partition", "offset", id, row_kind FROM seq
WHERE row_kind IN ('UPDATE_AFTER', 'DELETE') AND coalesce(inserts_before, 0) = 0
"""


def ineffective_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes that remove nothing under the (id, updated_at) key."""
    has_ts = coerce.field(F.col(env.IMAGE), "updated_at")
    rows = _lenient_rows(spark, folder, {"image_has_updated_at": has_ts.isNotNull() & ~coerce.is_json_null(has_ts)})
    key = ["id", "updated_at"]
    seg = ordered.mark_segments(rows, key, list(ARRIVAL_ORDER), MAX_GROUP_ROWS)
    with_prev = ordered.neighbour_values(seg, key, list(ARRIVAL_ORDER), ["row_kind"], "prev")
    hits = with_prev.where(
        (F.col("row_kind") == F.lit(DELETE)) & (F.col("prev").isNull() | (F.col("prev.row_kind") == F.lit(DELETE)))
    )
    has_ts = F.coalesce("image_has_updated_at", F.lit(False)).alias("image_has_updated_at")
    return hits.select(*POSITION, "id", "updated_at", has_ts)


INEFFECTIVE_DELETES_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, seq AS (
  SELECT *, lag(row_kind) OVER (PARTITION BY id, updated_at {ARRIVAL_SQL}) AS p_kind FROM decoded
)
SELECT topic, "partition", "offset", id, updated_at,
       coalesce(json_type(json_extract(j, '$.payload.before'), '$.updated_at'), 'NULL') <> 'NULL'
         AS image_has_updated_at
FROM seq WHERE row_kind = 'DELETE' AND (p_kind IS NULL OR p_kind = 'DELETE')
"""


def version_history_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every applied version per id with the capture times it was valid between."""
    rows = _lenient_rows(spark, folder, {"ts_ms": F.col("source_ts_ms")})
    seg = ordered.mark_segments(rows, ["id"], list(ARRIVAL_ORDER), MAX_GROUP_ROWS)
    with_next = ordered.neighbour_values(seg, ["id"], list(ARRIVAL_ORDER), ["ts_ms"], "next", direction="next")
    # Segments stay valid for a subset of a group's rows, so numbering reuses them.
    versions = with_next.where(F.col("row_kind") != F.lit(DELETE))
    numbered = ordered.row_numbers(versions, ["id"], list(ARRIVAL_ORDER), "version")
    return numbered.select(
        "id",
        "version",
        epoch_millis_to_utc_timestamp(F.col("ts_ms")).alias("valid_from"),
        epoch_millis_to_utc_timestamp(F.col("next.ts_ms")).alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
        *COLUMNS[1:],
    )


VERSION_HISTORY_BY_ID_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, seq AS (
  SELECT *, try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS ts_ms FROM decoded
), nxt AS (
  SELECT *, lead(ts_ms) OVER w AS next_ts, lead(1) OVER w IS NULL AS is_current
  FROM seq WINDOW w AS (PARTITION BY id {ARRIVAL_SQL})
)
SELECT id, row_number() OVER (PARTITION BY id {ARRIVAL_SQL}) AS version,
       make_timestamptz(ts_ms * 1000) AS valid_from, make_timestamptz(next_ts * 1000) AS valid_to, is_current,
       name, date_of_joining, updated_at, address
FROM nxt WHERE row_kind <> 'DELETE'
"""
