"""Jobs that look after the mirror: growth, compaction, expiry, erasing deleted customers, columns added at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_days_to_date
from mirrorline.operators import envelope as env
from mirrorline.operators import ordered
from mirrorline.operators.apply import latest_per_key
from mirrorline.plans.common import records, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from mirrorline.plans.pipelines import customers_spec, synced, synced_table
from mirrorline.spec import CUSTOMER_IMAGE, DELETE, POSITION
from mirrorline.streaming import storage
from mirrorline.streaming.pipeline import read_table

COLUMNS = [f.name for f in CUSTOMER_IMAGE]
MAX_GROUP_ROWS = 1_000_000
DAY_MILLIS = 86_400_000
EXPIRED_BEFORE_MS = 1_796_083_200_000  # 2026-12-01 00:00:00 UTC


def customer_growth_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Customers added, updated and removed per day of capture, and how many there were at its end.

    A change finds its customer present unless the change before it was a delete or there was none.
    """
    payload = F.variant_get(F.col(env.ENVELOPE), "$.payload.source.ts_ms", "variant")
    parsed = env.project_row_image(env.validate_changes(records(spark, folder), on_error="drop"))
    changes = parsed.select(
        *POSITION,
        env.classify_op(F.col("op")).alias("row_kind"),
        env.decode_image(CUSTOMER_IMAGE, "lenient")[0],
        coerce.json_number(payload, "bigint").alias("captured_ms"),
    )
    changes = env.distinct_records(changes.where(F.col("captured_ms").isNotNull()))
    marked = ordered.mark_segments(changes, ["id", "topic", "partition"], ["offset"], MAX_GROUP_ROWS)
    # An id nearly always stays in one topic partition; where it does not, the earlier one's last change counts.
    before = ordered.neighbour_values(marked, ["id", "topic", "partition"], ["offset"], ["row_kind"], "_previous")
    lasts = changes.groupBy("id", "topic", "partition").agg(F.max_by("row_kind", "offset").alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy("id").orderBy("topic", "partition"))
    carried = lasts.select("id", "topic", "partition", earlier.alias("_carried"))
    known = before.join(carried, ["id", "topic", "partition"])
    previous = F.coalesce(F.col("_previous.row_kind"), F.col("_carried"), F.lit(DELETE))
    present, removes = previous != DELETE, F.col("row_kind") == DELETE
    per_day = known.groupBy(epoch_days_to_date(F.floor(F.col("captured_ms") / DAY_MILLIS)).alias("day")).agg(
        F.count_if(~removes & ~present).alias("added"),
        F.count_if(~removes & present).alias("updated"),
        F.count_if(removes & present).alias("removed"),
    )
    live = F.sum(F.col("added") - F.col("removed")).over(Window.orderBy("day"))  # one row per day
    return per_day.where("added + updated + removed > 0").withColumn("live", live)


CUSTOMER_GROWTH_PER_DAY_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, timed AS (
  SELECT d.*, CAST(json_extract_string(c.j, '$.payload.source.ts_ms') AS BIGINT) AS ms
  FROM decoded d JOIN checked c USING (topic, "partition", "offset")
  WHERE json_type(c.j, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT')
), followed AS (
  SELECT CAST(epoch_ms(ms) AS DATE) AS day, row_kind = 'DELETE' AS removes,
    coalesce(lag(row_kind) OVER (PARTITION BY id ORDER BY topic, "partition", "offset"), 'DELETE') <> 'DELETE' AS present
  FROM timed
), days AS (
  SELECT day, count(*) FILTER (NOT removes AND NOT present) AS added, count(*) FILTER (NOT removes AND present) AS updated,
    count(*) FILTER (removes AND present) AS removed
  FROM followed GROUP BY day
)
SELECT day, added, updated, removed, CAST(sum(added - removed) OVER (ORDER BY day) AS BIGINT) AS live
FROM days WHERE added + updated + removed > 0
"""


def compact_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The customers table after its stored history was reduced to current rows, with the change each row comes from."""
    spec = synced_table(spark, folder)
    storage.compact(spark, spec, stream_running=False)
    latest = latest_per_key(storage.read_history(spark, spec), ["day", *spec.keys])
    return latest.where(F.col("row_kind") != DELETE).select(*POSITION, *COLUMNS, "day")


COMPACT_CHANGELOG_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, latest AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT topic, "partition", "offset", id, name, date_of_joining, updated_at, address, CAST(updated_at AS DATE) AS day
FROM latest WHERE row_kind <> 'DELETE'
"""


def expire_history(spark: SparkSession, folder: str, before_ms: int = EXPIRED_BEFORE_MS) -> DataFrame:
    """The stored changes that remain when history from before 2026-12-01 expires.

    The table at that time or later can still be worked out from them.
    """
    spec = synced(spark, folder, customers_spec(spark, folder, job="expiring"))
    storage.expire(spark, spec, before_ms, stream_running=False)
    return storage.read_history(spark, spec).select(*POSITION, "row_kind", *COLUMNS, "day")


EXPIRE_HISTORY_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"""
, timed AS (
  SELECT d.*, (topic, "partition", "offset") AS place,
    coalesce(json_type(j, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT')
             AND CAST(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) < {EXPIRED_BEFORE_MS}, false) AS old
  FROM decoded d
), ends AS (
  SELECT id, max(place) FILTER (WHERE old) AS latest, min(place) FILTER (WHERE NOT old) AS newer FROM timed GROUP BY id
)
SELECT topic, "partition", "offset", row_kind, t.id, name, date_of_joining, updated_at, address, CAST(updated_at AS DATE) AS day
FROM timed t JOIN ends e ON e.id = t.id
WHERE NOT old OR (place = latest AND (row_kind <> 'DELETE' OR coalesce(newer < place, false)))
"""


def purge_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The (id, updated_at) keyed table without anything from before a customer's last delete.

    The stored history is replaced by one that holds no name or address of a deleted customer.
    """
    spec = synced(spark, folder, customers_spec(spark, folder, job="purged"))
    storage.erase_deleted(spark, spec, stream_running=False)
    return read_table(spark, spec)


PURGE_DELETED_CUSTOMERS_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, deleted AS (
  SELECT id, max((topic, "partition", "offset")) AS place FROM decoded WHERE row_kind = 'DELETE' GROUP BY id
)
SELECT d.id, name, date_of_joining, updated_at, address FROM decoded d LEFT JOIN deleted x ON x.id = d.id
WHERE x.place IS NULL OR (topic, "partition", "offset") > x.place
QUALIFY row_number() OVER (PARTITION BY d.id, updated_at ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
"""


def mirror_with_new_column(spark: SparkSession, folder: str, column: str = "loyalty_tier") -> DataFrame:
    """The id-keyed mirror with a text column that the source table gained later on.

    The table is filled without the column, gains it, and the stream goes on. Rows stored before then get theirs from the
    text that was kept beside them; images without the field, or with anything but text in it, give NULL.
    """
    spec = synced(spark, folder, customers_spec(spark, folder, ["id"], "widened"))
    return read_table(spark, synced(spark, folder, spec.with_text_column(column)))


MIRROR_WITH_NEW_COLUMN_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, latest AS (
  SELECT * FROM decoded
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT id, name, date_of_joining, updated_at, address,
  CASE WHEN json_type(img, '$.loyalty_tier') = 'VARCHAR' THEN json_extract_string(img, '$.loyalty_tier') END AS loyalty_tier
FROM latest JOIN images USING (topic, "partition", "offset") WHERE latest.row_kind <> 'DELETE'
"""
