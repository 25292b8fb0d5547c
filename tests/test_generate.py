"""The customer generator: deterministic, complete and within its date bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mirrorline.sources.generate import generate_customers


def test_generated_rows_are_deterministic_and_in_range(spark):
    a = generate_customers(spark, 500, seed=4, partitions=3)
    b = generate_customers(spark, 500, seed=4, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("id").alias("ids"),
        F.min("date_of_joining").alias("first_join"),
        F.max("updated_at").alias("last_update"),
        F.count_if(F.col("updated_at") < F.col("date_of_joining").cast("timestamp_ntz")).alias("early"),
        F.count_if(F.col("address").contains("\n")).alias("multiline"),
    ).first()
    assert stats.n == 500 and stats.ids == 500
    assert stats.first_join >= dt.date(2026, 12, 31) - dt.timedelta(days=5 * 365)
    assert stats.last_update < dt.datetime(2027, 1, 1)
    assert stats.early == 0 and stats.multiline == 0
