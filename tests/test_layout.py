"""Day-partitioned batch writes read back whole, and day filters prune folders."""

from __future__ import annotations

import tempfile
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from mirrorline.operators.layout import write_partitioned
from mirrorline.sources.generate import generate_customers
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming.pipeline import gathered_by_day


def test_write_partitioned_reads_back_and_prunes(spark):
    rows = generate_customers(spark, 600, seed=9, partitions=4)
    spec = CUSTOMERS.with_location(tempfile.mkdtemp(prefix="mirrorline-layout-") + "/customers")
    write_partitioned(rows, spec)
    back = spark.read.parquet(spec.location)
    assert sorted(map(tuple, back.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert back.where(F.col("day") != F.to_date("updated_at")).count() == 0
    week = back.where(F.col("day").between(F.lit("2026-11-01").cast("date"), F.lit("2026-11-07").cast("date")))
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_a_day_is_in_one_task_unless_it_is_busy(spark):
    # As in a stream with state; otherwise Spark puts tasks of so few rows together.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    # Offsets far apart, as a quiet day's are in a long stream; day 0 has 40 of the 60 changes.
    days = F.when(F.col("id") < 40, 0).otherwise(F.col("id") % 5 + 1)
    changes = spark.range(60).select((F.col("id") * 150_000).alias("offset"), F.date_from_unix_date(days.cast("int")).alias("day"))
    changes = changes.union(spark.sql("SELECT 9000000L, CAST(NULL AS DATE)"))
    dealt = gathered_by_day(changes, rows_per_task=10)
    assert sorted(r.offset for r in dealt.collect()) == [150_000 * i for i in range(61)]
    placed = {(r.day, r.task) for r in dealt.select("day", F.spark_partition_id().alias("task")).collect()}
    tasks = Counter(day for day, _ in placed)
    assert 1 < tasks.pop(date(1970, 1, 1)) <= 4
    assert len(tasks) == 6 and set(tasks.values()) == {1}
