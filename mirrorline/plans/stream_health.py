"""Delivery, lag and skew diagnostics of the change topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.operators import envelope as env
from mirrorline.operators import ordered
from mirrorline.operators.offsets import current_commits
from mirrorline.plans.common import decoded_distinct, records, table, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from mirrorline.plans.state import COMMITS_CTE, SINK_GROUP
from mirrorline.spec import POSITION

# Topic partitions are few and long, so their sequences are split into offset segments, of which a task holds one whole.
MAX_PARTITION_ROWS = 100_000
LATE_AFTER_MS = 60_000
TOP_KEYS = 20


def utc_day_of(ts_col: str):
    """Calendar day in UTC of a TIMESTAMP column, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Record positions delivered more than once, with the number of deliveries."""
    counts = records(spark, folder).groupBy(*POSITION).agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.where(F.col("deliveries") > 1)


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries FROM change_records
GROUP BY ALL HAVING count(*) > 1
"""


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose broker time is over a minute older than an earlier offset's in the partition."""
    distinct = env.distinct_records(records(spark, folder).select(*POSITION, "timestamp"))
    with_ms = distinct.withColumn("_ms", F.unix_millis("timestamp"))
    group, order = ["topic", "partition"], ["offset"]
    seg = ordered.mark_segments(with_ms, group, order, MAX_PARTITION_ROWS)
    running = ordered.max_before(seg, group, order, "_ms", "_max_before")
    lateness = F.col("_max_before") - F.col("_ms")
    return running.where(lateness > F.lit(LATE_AFTER_MS)).select(
        *POSITION, "timestamp", lateness.alias("lateness_ms")
    )


LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM change_records),
m AS (
  SELECT *, max(epoch_ms("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM r
)
SELECT topic, "partition", "offset", "timestamp", max_before - epoch_ms("timestamp") AS lateness_ms
FROM m WHERE max_before - epoch_ms("timestamp") > 60000
"""


def deletes_and_tombstones(changes: DataFrame) -> DataFrame:
    """Every record's position, ``is_delete`` and ``is_tombstone``, and the ``key`` of those that are one of them.

    Other records only stand between these, so their keys need not be sorted along.
    """
    parsed = env.parse_envelope(changes)
    is_delete = F.coalesce(F.col("payload_ok") & (F.col("op") == F.lit("d")), F.lit(False))
    marked = parsed.select(*POSITION, "key", is_delete.alias("is_delete"), F.col("value").isNull().alias("is_tombstone"))
    return marked.withColumn("key", F.when(F.col("is_delete") | F.col("is_tombstone"), F.col("key")))


def tombstone_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Deletes not followed by their tombstone, and tombstones not preceded by their delete."""
    distinct = env.distinct_records(deletes_and_tombstones(records(spark, folder)))
    group, order = ["topic", "partition"], ["offset"]
    seg = ordered.mark_segments(distinct, group, order, MAX_PARTITION_ROWS)
    values = ["key", "is_delete", "is_tombstone"]
    both = ordered.neighbour_values(seg, group, order, values, "prev", direction="previous")
    both = ordered.neighbour_values(both, group, order, values, "next", direction="next")
    paired_after = F.coalesce(F.col("next.is_tombstone") & (F.col("next.key") == F.col("key")), F.lit(False))
    paired_before = F.coalesce(F.col("prev.is_delete") & (F.col("prev.key") == F.col("key")), F.lit(False))
    issue = (
        F.when(F.col("is_delete") & ~paired_after, F.lit("delete_without_tombstone"))
        .when(F.col("is_tombstone") & ~paired_before, F.lit("tombstone_without_delete"))
    )
    return both.select(*POSITION, issue.alias("issue")).where(F.col("issue").isNotNull())


TOMBSTONE_PAIRING_SQL = with_ctes(PARSED_CTE) + """
, marks AS (
  SELECT r.topic, r."partition", r."offset", r.key,
         coalesce(c.j IS NOT NULL AND json_type(c.j, '$.payload') = 'OBJECT' AND c.op = 'd', false) AS is_delete,
         r.value IS NULL AS is_tombstone
  FROM records r LEFT JOIN checked c USING (topic, "partition", "offset")
), seq AS (
  SELECT *, lead(is_tombstone) OVER w AS n_tomb, lead(key) OVER w AS n_key,
            lag(is_delete) OVER w AS p_del, lag(key) OVER w AS p_key
  FROM marks WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset",
  CASE WHEN is_delete AND NOT coalesce(n_tomb AND n_key = key, false) THEN 'delete_without_tombstone'
       WHEN is_tombstone AND NOT coalesce(p_del AND p_key = key, false) THEN 'tombstone_without_delete' END AS issue
FROM seq
WHERE (is_delete AND NOT coalesce(n_tomb AND n_key = key, false))
   OR (is_tombstone AND NOT coalesce(p_del AND p_key = key, false))
"""


def hot_keys_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 ids with the most change records; ties go to the smaller id."""
    per_id = decoded_distinct(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("changes"))
    top = per_id.orderBy(F.desc("changes"), F.asc("id")).limit(TOP_KEYS)
    # The window runs over the 20 rows left after the top-k limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("id"))).cast("int"))
    return ranked.select("rank", "id", "changes")


HOT_KEYS_TOP20_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, id) AS INTEGER) AS rank, id, count(*) AS changes
FROM decoded GROUP BY id ORDER BY changes DESC, id LIMIT 20
"""


def capture_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily approximate quantiles of broker arrival time minus source capture time, in ms."""
    parsed = env.parse_envelope(env.drop_tombstones(records(spark, folder)))
    rows = parsed.where(F.col("payload_ok") & F.col("source_ts_ms").isNotNull()).select(
        *POSITION, "timestamp", "source_ts_ms"
    )
    rows = env.distinct_records(rows)
    latency = F.unix_millis("timestamp") - F.col("source_ts_ms")
    q = F.percentile_approx(latency, [0.5, 0.95, 0.99], 10_000)
    daily = rows.groupBy(utc_day_of("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return daily.select(
        "day",
        "records",
        F.col("q")[0].cast("bigint").alias("p50_ms"),
        F.col("q")[1].cast("bigint").alias("p95_ms"),
        F.col("q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_distinct_changed_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ids changed per UTC day of broker time, with exact record counts."""
    rows = decoded_distinct(spark, folder, keep=("timestamp",))
    return rows.groupBy(utc_day_of("timestamp").alias("day")).agg(
        F.approx_count_distinct("id", 0.01).alias("changed_ids"), F.count(F.lit(1)).alias("records")
    )


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Records each consumer group has yet to read, and partitions it never committed, per topic.

    Per-partition totals and per-commit counts are aggregates. Every group gets a row for every
    topic: the set of consumer groups is computed once, as a scalar subquery, and exploded on
    each per-topic row. Its size is the number of consumer groups.
    """
    positions = records(spark, folder).select("topic", "partition", "offset").distinct()
    per_partition = positions.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n"))
    commits = current_commits(table(spark, folder, "consumer_offsets"))
    read_upto = (
        positions.join(F.broadcast(commits), ["topic", "partition"])
        .groupBy("group_id", "topic", "partition")
        .agg(F.count_if(F.col("offset") < F.col("committed_offset")).alias("read"))
    )
    per_group_topic = read_upto.groupBy("group_id", "topic").agg(
        F.sum("read").alias("read"), F.count(F.lit(1)).alias("committed_partitions")
    )
    per_topic = per_partition.groupBy("topic").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("partitions"))
    groups = table(spark, folder, "consumer_offsets").select(F.array_sort(F.collect_set("group_id"))).scalar()
    grid = per_topic.withColumn("group_id", F.explode(groups))
    out = grid.join(per_group_topic, ["group_id", "topic"], "left")
    return out.select(
        "group_id",
        "topic",
        (F.col("total") - F.coalesce(F.col("read"), F.lit(0))).cast("bigint").alias("records_behind"),
        (F.col("partitions") - F.coalesce(F.col("committed_partitions"), F.lit(0))).cast("int").alias(
            "partitions_without_commit"
        ),
    )


CONSUMER_LAG_SQL = with_ctes(COMMITS_CTE) + """
, positions AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records),
parts AS (SELECT DISTINCT topic, "partition" FROM change_records),
groups AS (SELECT DISTINCT group_id FROM consumer_offsets),
grid AS (SELECT g.group_id, p.topic, p."partition" FROM groups g, parts p)
SELECT g.group_id, g.topic,
  count(p."offset") FILTER (WHERE c.committed_offset IS NULL OR p."offset" >= c.committed_offset) AS records_behind,
  CAST(count(DISTINCT g."partition") FILTER (WHERE c.committed_offset IS NULL) AS INTEGER) AS partitions_without_commit
FROM grid g
LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = g."partition"
LEFT JOIN positions p ON p.topic = g.topic AND p."partition" = g."partition"
GROUP BY g.group_id, g.topic
"""


def resume_backlog_per_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: where a restarted sink job resumes and how much it has left to apply."""
    positions = records(spark, folder).select("topic", "partition", "offset").distinct()
    commits = current_commits(table(spark, folder, "consumer_offsets"), SINK_GROUP).drop("group_id")
    joined = positions.join(F.broadcast(commits), ["topic", "partition"], "left")
    pending = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return joined.groupBy("topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"),
        F.count_if(pending).alias("records_to_read"),
        F.min(F.when(pending, F.col("offset"))).alias("first_offset"),
        F.max(F.when(pending, F.col("offset"))).alias("last_offset"),
    )


RESUME_BACKLOG_PER_PARTITION_SQL = with_ctes(COMMITS_CTE) + f"""
, positions AS (SELECT DISTINCT topic, "partition", "offset" FROM change_records)
SELECT p.topic, p."partition", max(c.committed_offset) AS committed_offset,
  count(*) FILTER (WHERE c.committed_offset IS NULL OR p."offset" >= c.committed_offset) AS records_to_read,
  min(p."offset") FILTER (WHERE c.committed_offset IS NULL OR p."offset" >= c.committed_offset) AS first_offset,
  max(p."offset") FILTER (WHERE c.committed_offset IS NULL OR p."offset" >= c.committed_offset) AS last_offset
FROM positions p
LEFT JOIN commits c ON c.group_id = '{SINK_GROUP}' AND c.topic = p.topic AND c."partition" = p."partition"
GROUP BY p.topic, p."partition"
"""
