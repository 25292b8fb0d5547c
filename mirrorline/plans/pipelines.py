"""The streaming jobs, run to catch up with the change records, and reads of what they wrote.

A job's tables live under the session's shared folder (``spark.checkpoint.dir``), in a folder
named after the change records it reads and its key, so every read within one process resumes the
same job: a second run finds its checkpoint, sees no new records and commits nothing twice.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.apply import preview, range_query
from mirrorline.operators.envelope import REJECT_REASONS
from mirrorline.plans.common import with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, DECODED_STRICT_CTE, PARSED_CTE
from mirrorline.plans.state import CUSTOMERS_BY_ID_SQL, CUSTOMERS_TABLE_SQL
from mirrorline.session import shared_dir
from mirrorline.sources import read_change_stream, table_path
from mirrorline.spec import CUSTOMERS, POSITION, TableSpec
from mirrorline.streaming import monitors
from mirrorline.streaming.pipeline import (
    CATCH_UP_TRIGGER,
    REQUIRED,
    await_all,
    read_changelog,
    read_quarantine,
    read_table,
    run_pipeline,
)

_PROCESS_RUN = uuid.uuid4().hex[:12]
COLUMNS = CUSTOMERS.columns
# The week read_day_range reads, both days included.
WEEK = ("2026-11-01", "2026-11-07")


def job_dir(spark: SparkSession, folder: str, job: str, keys: Sequence[str] = ()) -> str:
    """Folder of one job over one set of change records, stable within this process."""
    tag = hashlib.sha1(f"{os.path.abspath(folder)}|{','.join(keys)}".encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/mirrorline/{_PROCESS_RUN}/{tag}/{job}"


def change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's change records as a file stream; the source's own limits size micro-batches."""
    return read_change_stream(spark, "parquet", paths=[table_path(folder, "change_records")])


def customers_spec(
    spark: SparkSession, folder: str, keys: Sequence[str] = ("id", "updated_at"), job: str = "customers"
) -> TableSpec:
    """The customers table of one job over one set of change records, in a namespace of its own."""
    location = job_dir(spark, folder, job, keys)
    name = f"mirror_{location.split('/')[-2]}_{job}.{CUSTOMERS.table}"
    return TableSpec(name=name, location=location, keys=tuple(keys), properties=CUSTOMERS.properties)


def synced(spark: SparkSession, folder: str, spec: TableSpec, **options) -> TableSpec:
    """Run the change pipeline over the folder's change records until ``spec`` has caught up."""
    run_pipeline(spark, change_stream(spark, folder), spec, CATCH_UP_TRIGGER, **options)
    return spec


def synced_table(spark: SparkSession, folder: str, keys: Sequence[str] = ("id", "updated_at")) -> TableSpec:
    """The customers table that most jobs read, after catching up."""
    return synced(spark, folder, customers_spec(spark, folder, keys))


def cdc_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The project's job: every change record applied to the (id, updated_at) keyed table."""
    return read_table(spark, synced_table(spark, folder))


CDC_TO_TABLE_SQL = CUSTOMERS_TABLE_SQL


def cdc_to_table_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The same job keyed by id alone, so the table mirrors the source table."""
    return read_table(spark, synced_table(spark, folder, ("id",)))


CDC_TO_TABLE_BY_ID_SQL = CUSTOMERS_BY_ID_SQL


def append_changelog_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The day-partitioned changelog the pipeline appended: one row per decoded record."""
    spec = synced_table(spark, folder)
    return read_changelog(spark, spec).select(*POSITION, "row_kind", *COLUMNS, "day")


APPEND_CHANGELOG_SINK_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
SELECT topic, "partition", "offset", row_kind, id, name, date_of_joining, updated_at, address,
       CAST(updated_at AS DATE) AS day
FROM decoded
"""


def read_customers_range(spark: SparkSession, folder: str) -> DataFrame:
    """The project's read query: current rows with id between 1 and 100."""
    return range_query(cdc_to_table(spark, folder), "id", 1, 100)


READ_CUSTOMERS_RANGE_SQL = "SELECT * FROM (" + CUSTOMERS_TABLE_SQL + ") WHERE id BETWEEN 1 AND 100"


def range_query_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The id-keyed mirror's rows for ids 1 to 100."""
    return range_query(cdc_to_table_by_id(spark, folder), "id", 1, 100)


RANGE_QUERY_BY_ID_SQL = "SELECT * FROM (" + CUSTOMERS_BY_ID_SQL + ") WHERE id BETWEEN 1 AND 100"


def read_day_range(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows updated from 2026-11-01 to 2026-11-07, reading only those day partitions."""
    return read_table(spark, synced_table(spark, folder), days=WEEK)


READ_DAY_RANGE_SQL = (
    "SELECT * FROM ("
    + CUSTOMERS_TABLE_SQL
    + f") WHERE CAST(updated_at AS DATE) BETWEEN DATE '{WEEK[0]}' AND DATE '{WEEK[1]}'"
)


def rows_per_day_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows per day partition of the written table."""
    current = cdc_to_table(spark, folder)
    return current.groupBy(F.to_date("updated_at").alias("day")).agg(F.count(F.lit(1)).alias("row_count"))


ROWS_PER_DAY_PARTITION_SQL = (
    "SELECT CAST(updated_at AS DATE) AS day, count(*) AS row_count FROM (" + CUSTOMERS_TABLE_SQL + ") GROUP BY 1"
)


def stale_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids holding several live rows because updates moved updated_at."""
    current = cdc_to_table(spark, folder)
    per_id = current.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
    )
    return per_id.where(F.col("versions") > 1)


STALE_VERSIONS_SQL = (
    "SELECT id, count(*) AS versions, min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at FROM ("
    + CUSTOMERS_TABLE_SQL
    + ") GROUP BY id HAVING count(*) > 1"
)


def preview_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the customers table by (id, updated_at), values whole."""
    return preview(cdc_to_table(spark, folder), ["id", "updated_at"], 20)


PREVIEW_CUSTOMERS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY id, updated_at) AS INTEGER) AS rank, * FROM ("
    + CUSTOMERS_TABLE_SQL
    + ") ORDER BY id, updated_at LIMIT 20"
)


def merge_sink_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """A table keyed by id, kept current by merging each micro-batch of decoded changes into it."""
    return read_table(spark, synced(spark, folder, customers_spec(spark, folder, ["id"], "merged"), merge=True))


MERGE_SINK_BY_ID_SQL = CUSTOMERS_BY_ID_SQL


def dedupe_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The change stream with repeated deliveries removed, written once per position."""
    base = job_dir(spark, folder, "deduped")
    query = (
        monitors.dedupe_records(change_stream(spark, folder))
        .select("key", "value", *POSITION, "timestamp")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(**CATCH_UP_TRIGGER)
        .start(f"{base}/records")
    )
    await_all([query])
    return spark.read.parquet(f"{base}/records")


DEDUPE_CHANGE_STREAM_SQL = 'SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM change_records'


def changes_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of distinct records per hour of broker time, topic and kind."""
    base = job_dir(spark, folder, "changes_per_hour")
    q = monitors.snapshot_sink(
        monitors.hourly_counts(change_stream(spark, folder)), f"{base}/counts", f"{base}/checkpoint", CATCH_UP_TRIGGER
    )
    await_all([q])
    return spark.read.parquet(f"{base}/counts")


CHANGES_PER_HOUR_SQL = with_ctes(PARSED_CTE) + """
, kinds AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL THEN 'tombstone' ELSE NULL END AS k FROM change_records
), all_records AS (
  SELECT k.topic, k."timestamp",
    CASE WHEN k.value IS NULL THEN 'tombstone' WHEN c.reason IS NULL THEN c.op ELSE 'invalid' END AS kind
  FROM kinds k LEFT JOIN checked c USING (topic, "partition", "offset")
)
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, topic, kind, count(*) AS records
FROM all_records GROUP BY ALL
"""


def read_change_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics read as one stream: deliveries, distinct records and tombstones per partition."""
    base = job_dir(spark, folder, "stream_counts")
    stream = change_stream(spark, folder)
    q1 = monitors.snapshot_sink(
        monitors.delivery_counts(stream), f"{base}/deliveries", f"{base}/checkpoint_deliveries", CATCH_UP_TRIGGER
    )
    q2 = monitors.snapshot_sink(
        monitors.distinct_record_counts(stream), f"{base}/records", f"{base}/checkpoint_records", CATCH_UP_TRIGGER
    )
    await_all([q1, q2])
    deliveries = spark.read.parquet(f"{base}/deliveries")
    records = spark.read.parquet(f"{base}/records")
    return deliveries.join(records, ["topic", "partition"]).select(
        "topic", "partition", "deliveries", "records", "tombstones", "min_offset", "max_offset"
    )


READ_CHANGE_STREAM_COUNTS_SQL = """
SELECT topic, "partition", count(*) AS deliveries, count(DISTINCT "offset") AS records,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM change_records GROUP BY ALL
"""


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """What the pipeline quarantined instead of stopping: records per topic and reason.

    Reads back the quarantine the change pipeline wrote beside the customers table; each
    undecodable record is kept there once, with its position, broker time, reason and raw bytes.
    """
    quarantined = read_quarantine(spark, synced_table(spark, folder))
    return quarantined.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )


QUARANTINE_BY_REASON_SQL = with_ctes(PARSED_CTE) + """
SELECT topic, reason, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""


def validate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that the pipeline could not decode and set aside, with the first reason that applies."""
    quarantined = read_quarantine(spark, synced_table(spark, folder))
    return quarantined.where(F.col("reason").isin(*REJECT_REASONS)).select(*POSITION, "reason")


VALIDATE_CHANGES_SQL = with_ctes(PARSED_CTE) + """
SELECT topic, "partition", "offset", reason FROM checked WHERE reason IS NOT NULL
"""


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that strict decoding kept out of the table because a required column is NULL, with those columns."""
    spec = synced(spark, folder, customers_spec(spark, folder, job="strict"), mode="strict")
    violating = read_quarantine(spark, spec).where(F.col("reason").startswith(REQUIRED))
    return violating.select(*POSITION, "row_kind", F.replace("reason", F.lit(REQUIRED), F.lit("")).alias("null_columns"))


REQUIRE_COLUMNS_SQL = with_ctes(PARSED_CTE, DECODED_STRICT_CTE) + """
, flagged AS (
  SELECT topic, "partition", "offset", row_kind, concat_ws(',',
    CASE WHEN id IS NULL THEN 'id' END,
    CASE WHEN name IS NULL AND row_kind <> 'DELETE' THEN 'name' END,
    CASE WHEN date_of_joining IS NULL AND row_kind <> 'DELETE' THEN 'date_of_joining' END,
    CASE WHEN updated_at IS NULL THEN 'updated_at' END,
    CASE WHEN address IS NULL AND row_kind <> 'DELETE' THEN 'address' END) AS null_columns
  FROM decoded
)
SELECT * FROM flagged WHERE null_columns <> ''
"""
