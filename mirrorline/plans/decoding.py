"""Decoding jobs: tombstones, envelopes, row kinds, images, typed rows and decoding checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_days_to_date, epoch_micros_to_timestamp
from mirrorline.operators import envelope as env
from mirrorline.plans.common import decoded_distinct, records, with_ctes
from mirrorline.spec import CUSTOMER_IMAGE, POSITION

DECLARED = [f.name for f in CUSTOMER_IMAGE]

# DuckDB: distinct non-tombstone records, their parsed envelope ``j`` and the reject reason.
PARSED_CTE = """
records AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM change_records
),
parsed AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         CASE WHEN octet_length(value) > 0 AND coalesce(json_valid(try(decode(value))), false)
              THEN CAST(decode(value) AS JSON) END AS j
  FROM records WHERE value IS NOT NULL
),
checked AS (
  SELECT *, json_extract_string(j, '$.payload.op') AS op,
         CASE WHEN octet_length(value) = 0 THEN 'empty'
              WHEN j IS NULL THEN 'bad_json'
              WHEN coalesce(json_type(j, '$.payload'), '') <> 'OBJECT' THEN 'no_payload'
              WHEN json_extract_string(j, '$.payload.op') IS NULL THEN 'no_op'
              WHEN json_extract_string(j, '$.payload.op') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
         END AS reason
  FROM parsed
),
images AS (
  SELECT topic, "partition", "offset", key, "timestamp", op, j,
         CASE WHEN op = 'd' THEN json_extract(j, '$.payload.before')
              ELSE json_extract(j, '$.payload.after') END AS img,
         CASE op WHEN 'c' THEN 'INSERT' WHEN 'r' THEN 'INSERT' WHEN 'u' THEN 'UPDATE_AFTER'
                 WHEN 'd' THEN 'DELETE' END AS row_kind
  FROM checked WHERE reason IS NULL
)
"""

# DuckDB: decoded rows, lenient (defaults for null or missing values).
DECODED_LENIENT_CTE = """
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", j, row_kind,
    CAST(coalesce(try_cast(json_extract_string(img, '$.id') AS INTEGER), 0) AS INTEGER) AS id,
    CASE WHEN json_type(img, '$.name') IS NULL THEN ''
         WHEN json_type(img, '$.name') = 'NULL' THEN 'null'
         WHEN json_type(img, '$.name') IN ('OBJECT', 'ARRAY') THEN ''
         ELSE json_extract_string(img, '$.name') END AS name,
    DATE '1970-01-01' + CAST(coalesce(try_cast(json_extract_string(img, '$.date_of_joining') AS INTEGER), 0) AS INTEGER)
      AS date_of_joining,
    epoch_ms(coalesce(try_cast(json_extract_string(img, '$.updated_at') AS BIGINT), 0) // 1000) AS updated_at,
    CASE WHEN json_type(img, '$.address') IS NULL THEN ''
         WHEN json_type(img, '$.address') = 'NULL' THEN 'null'
         WHEN json_type(img, '$.address') IN ('OBJECT', 'ARRAY') THEN ''
         ELSE json_extract_string(img, '$.address') END AS address
  FROM images
)
"""

# DuckDB: decoded rows, strict (NULL unless the JSON type is the declared one).
DECODED_STRICT_CTE = """
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", j, row_kind,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(img, '$.id') AS INTEGER) END AS id,
    CASE WHEN json_type(img, '$.name') = 'VARCHAR' THEN json_extract_string(img, '$.name') END AS name,
    CASE WHEN json_type(img, '$.date_of_joining') IN ('BIGINT', 'UBIGINT')
         THEN DATE '1970-01-01' + CAST(json_extract_string(img, '$.date_of_joining') AS INTEGER) END
      AS date_of_joining,
    CASE WHEN json_type(img, '$.updated_at') IN ('BIGINT', 'UBIGINT')
         THEN epoch_ms(CAST(json_extract_string(img, '$.updated_at') AS BIGINT) // 1000) END AS updated_at,
    CASE WHEN json_type(img, '$.address') = 'VARCHAR' THEN json_extract_string(img, '$.address') END AS address
  FROM images
)
"""

DECODED_COLUMNS = 'topic, "partition", "offset", row_kind, id, name, date_of_joining, updated_at, address'


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return env.parse_envelope(env.drop_tombstones(records(spark, folder)))


def drop_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Records that carry a value (zero-length values included), one per position, with its size."""
    kept = env.drop_tombstones(records(spark, folder))
    return env.distinct_records(kept.select(*POSITION, F.octet_length("value").cast("int").alias("value_bytes")))


DROP_TOMBSTONES_SQL = """
SELECT DISTINCT topic, "partition", "offset", CAST(octet_length(value) AS INTEGER) AS value_bytes
FROM change_records WHERE value IS NOT NULL
"""


def parse_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Op, image presence and source time of every record whose value holds an object ``payload``."""
    parsed = _parsed(spark, folder).where(F.col("payload_ok"))
    return env.distinct_records(parsed.select(*POSITION, "op", "has_before", "has_after", "source_ts_ms"))


PARSE_ENVELOPES_SQL = with_ctes(PARSED_CTE) + """
SELECT topic, "partition", "offset", op,
       coalesce(json_type(j, '$.payload.before'), 'NULL') <> 'NULL' AS has_before,
       coalesce(json_type(j, '$.payload.after'), 'NULL') <> 'NULL' AS has_after,
       try_cast(json_extract_string(j, '$.payload.source.ts_ms') AS BIGINT) AS source_ts_ms
FROM checked WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT'
"""


def classify_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Row kind of every envelope op, with the number of records per topic, op and row kind."""
    parsed = parse_envelopes(spark, folder).withColumn("row_kind", env.classify_op(F.col("op")))
    return parsed.groupBy("topic", "op", "row_kind").agg(F.count(F.lit(1)).alias("records"))


CLASSIFY_OPS_SQL = with_ctes(PARSED_CTE) + """
SELECT topic, op,
       CASE op WHEN 'c' THEN 'INSERT' WHEN 'r' THEN 'INSERT' WHEN 'u' THEN 'UPDATE_AFTER'
               WHEN 'd' THEN 'DELETE' END AS row_kind,
       count(*) AS records
FROM checked WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT'
GROUP BY ALL
"""


def project_row_images(spark: SparkSession, folder: str) -> DataFrame:
    """The image each change carries, flattened to the declared fields with JSON types checked."""
    parsed = _parsed(spark, folder).where(F.col("payload_ok") & F.col("op").isin(*env.OP_ROW_KINDS))
    projected = env.project_row_image(parsed)
    fields = env.raw_image_fields(projected)
    out = projected.select(
        *POSITION,
        "image",
        "image_null",
        fields[0].alias("id"),
        fields[1].alias("name"),
        fields[2].try_cast("int").alias("date_of_joining_days"),
        fields[3].alias("updated_at_micros"),
        fields[4].alias("address"),
        "missing_fields",
    )
    return env.distinct_records(out)


PROJECT_ROW_IMAGES_SQL = with_ctes(PARSED_CTE) + """
, imgs AS (
  SELECT topic, "partition", "offset", CASE WHEN op = 'd' THEN 'before' ELSE 'after' END AS image,
         CASE WHEN op = 'd' THEN json_extract(j, '$.payload.before') ELSE json_extract(j, '$.payload.after') END AS img
  FROM checked WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT' AND op IN ('c', 'r', 'u', 'd')
)
SELECT topic, "partition", "offset", image,
  img IS NULL OR json_type(img) = 'NULL' AS image_null,
  CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(img, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(img, '$.name') = 'VARCHAR' THEN json_extract_string(img, '$.name') END AS name,
  CASE WHEN json_type(img, '$.date_of_joining') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(img, '$.date_of_joining') AS INTEGER) END AS date_of_joining_days,
  CASE WHEN json_type(img, '$.updated_at') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract_string(img, '$.updated_at') AS BIGINT) END AS updated_at_micros,
  CASE WHEN json_type(img, '$.address') = 'VARCHAR' THEN json_extract_string(img, '$.address') END AS address,
  CASE WHEN img IS NULL OR json_type(img) = 'NULL' THEN NULL ELSE concat_ws(',',
    CASE WHEN json_type(img, '$.id') IS NULL THEN 'id' END,
    CASE WHEN json_type(img, '$.name') IS NULL THEN 'name' END,
    CASE WHEN json_type(img, '$.date_of_joining') IS NULL THEN 'date_of_joining' END,
    CASE WHEN json_type(img, '$.updated_at') IS NULL THEN 'updated_at' END,
    CASE WHEN json_type(img, '$.address') IS NULL THEN 'address' END) END AS missing_fields
FROM imgs
"""


def decode_changes_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Typed changelog rows, with JSON nulls and missing values turned into defaults."""
    return decoded_distinct(spark, folder, "lenient")


DECODE_CHANGES_LENIENT_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + f"SELECT {DECODED_COLUMNS} FROM decoded"


def decode_changes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed changelog rows, keeping null, missing or mistyped values as NULL."""
    return decoded_distinct(spark, folder, "strict")


DECODE_CHANGES_STRICT_SQL = with_ctes(PARSED_CTE, DECODED_STRICT_CTE) + f"SELECT {DECODED_COLUMNS} FROM decoded"


def lenient_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """How often lenient decoding filled a default or parsed a string, per field and case."""
    parsed = env.with_reject_reason(_parsed(spark, folder)).where(F.col("reason").isNull())
    projected = env.project_row_image(parsed)
    image = F.col(env.IMAGE)
    per_field = [
        F.struct(F.lit(f.name).alias("field"), coerce.value_case(coerce.field(image, f.name), f.numeric).alias("case"))
        for f in CUSTOMER_IMAGE
    ]
    cases = F.when(
        F.col("image_null"), F.array(F.struct(F.lit("*").alias("field"), F.lit("null_image").alias("case")))
    ).otherwise(F.filter(F.array(*per_field), lambda s: s["case"].isNotNull()))
    per_record = env.distinct_records(projected.select(*POSITION, cases.alias("cases")))
    exploded = per_record.select(F.explode("cases").alias("c")).select("c.field", "c.case")
    return exploded.groupBy("field", "case").agg(F.count(F.lit(1)).alias("records"))


LENIENT_COERCION_REPORT_SQL = with_ctes(PARSED_CTE) + """
, per_field AS (
  SELECT topic, "partition", "offset", '*' AS field, 'null_image' AS "case"
  FROM images WHERE img IS NULL OR json_type(img) = 'NULL'
  UNION ALL
  SELECT topic, "partition", "offset", f.field,
         CASE WHEN json_type(img, '$.' || f.field) IS NULL THEN 'missing'
              WHEN json_type(img, '$.' || f.field) = 'NULL' THEN 'json_null'
              WHEN f.numeric AND json_type(img, '$.' || f.field) = 'VARCHAR' THEN 'numeric_string' END
  FROM images,
       (VALUES ('id', true), ('name', false), ('date_of_joining', true), ('updated_at', true), ('address', false))
         AS f(field, numeric)
  WHERE NOT (img IS NULL OR json_type(img) = 'NULL')
)
SELECT field, "case", count(*) AS records FROM per_field WHERE "case" IS NOT NULL GROUP BY ALL
"""


def decode_temporal_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch days as dates and epoch microseconds as millisecond timestamps without zone."""
    images = project_row_images(spark, folder).where(
        F.col("date_of_joining_days").isNotNull() & F.col("updated_at_micros").isNotNull()
    )
    return images.select(
        *POSITION,
        epoch_days_to_date(F.col("date_of_joining_days")).alias("date_of_joining"),
        epoch_micros_to_timestamp(F.col("updated_at_micros")).alias("updated_at"),
    )


DECODE_TEMPORAL_FIELDS_SQL = (
    "WITH projected AS (" + PROJECT_ROW_IMAGES_SQL + ")\n"
    + """SELECT topic, "partition", "offset", DATE '1970-01-01' + date_of_joining_days AS date_of_joining,
       epoch_ms(updated_at_micros // 1000) AS updated_at
FROM projected WHERE date_of_joining_days IS NOT NULL AND updated_at_micros IS NOT NULL
"""
)


def key_value_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message key names another id than the row image they carry."""
    parsed = _parsed(spark, folder).where(F.col("payload_ok") & F.col("op").isin(*env.OP_ROW_KINDS))
    projected = env.with_parsed_json(env.project_row_image(parsed).where(~F.col("image_null")), "key", "_key")
    key_id = coerce.json_number(coerce.field(F.col("_key"), "id"), "bigint")
    image_id = coerce.json_number(coerce.field(F.col(env.IMAGE), "id"), "bigint")
    out = projected.select(*POSITION, key_id.alias("key_id"), image_id.alias("image_id"))
    same = F.col("key_id").isNotNull() & F.col("image_id").isNotNull() & (F.col("key_id") == F.col("image_id"))
    out = out.where(~same)
    return env.distinct_records(out)


KEY_VALUE_MISMATCH_SQL = with_ctes(PARSED_CTE) + """
, ids AS (
  SELECT topic, "partition", "offset",
    CASE WHEN key IS NOT NULL AND coalesce(json_valid(try(decode(key))), false)
              AND json_type(CAST(decode(key) AS JSON), '$.id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(CAST(decode(key) AS JSON), '$.id') AS BIGINT) END AS key_id,
    CASE WHEN json_type(img, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(img, '$.id') AS BIGINT) END AS image_id
  FROM images WHERE NOT (img IS NULL OR json_type(img) = 'NULL')
)
SELECT * FROM ids WHERE NOT (key_id IS NOT NULL AND image_id IS NOT NULL AND key_id = image_id)
"""


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Image fields the target schema does not declare, with how many records carry them."""
    parsed = _parsed(spark, folder).where(F.col("payload_ok"))
    payload = F.col(env.ENVELOPE)

    def names(path: str):
        as_map = F.try_variant_get(payload, path, "map<string,variant>")
        return F.coalesce(F.map_keys(as_map), F.array().cast("array<string>"))

    undeclared = F.array_except(
        F.array_union(names("$.payload.before"), names("$.payload.after")),
        F.array(*[F.lit(n) for n in DECLARED]),
    )
    per_record = env.distinct_records(parsed.select(*POSITION, "timestamp", undeclared.alias("fields")))
    exploded = per_record.select(F.explode("fields").alias("field"), "timestamp")
    return exploded.groupBy("field").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_seen")
    )


SCHEMA_DRIFT_FIELDS_SQL = with_ctes(PARSED_CTE) + """
, obj AS (
  SELECT topic, "partition", "offset", "timestamp",
    list_distinct(list_concat(
      CASE WHEN json_type(j, '$.payload.before') = 'OBJECT' THEN json_keys(j, '$.payload.before') ELSE [] END,
      CASE WHEN json_type(j, '$.payload.after') = 'OBJECT' THEN json_keys(j, '$.payload.after') ELSE [] END)) AS ks
  FROM checked WHERE j IS NOT NULL AND json_type(j, '$.payload') = 'OBJECT'
), fields AS (
  SELECT topic, "partition", "offset", "timestamp", unnest(ks) AS field FROM obj
)
SELECT field, count(*) AS records, min("timestamp") AS first_seen FROM fields
WHERE field NOT IN ('id', 'name', 'date_of_joining', 'updated_at', 'address')
GROUP BY field
"""
