"""Split hot groups give exactly the plain window's results."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from mirrorline.operators import ordered


def sample(spark):
    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 400), ("warm", 30), ("cold", 3)):
        offsets = rnd.sample(range(5000), n)
        rows += [(g, o, rnd.randint(0, 1000)) for o in offsets]
    rows.append((None, 9999, 5))  # a null group is a group of its own
    return spark.createDataFrame(rows, "g string, o long, v long")


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_row_numbers_match_plain_window(spark):
    df = sample(spark)
    seg = ordered.mark_segments(df, ["g"], ["o"], max_group_rows=50, segment_width=300)
    assert seg.where("_hot").select("_seg").distinct().count() > 5
    got = ordered.row_numbers(seg, ["g"], ["o"], "rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long"))
    assert as_set(got, ["g", "o", "rn"]) == as_set(want, ["g", "o", "rn"])


def test_neighbours_match_lag_and_lead(spark):
    df = sample(spark)
    seg = ordered.mark_segments(df, ["g"], ["o"], max_group_rows=50, segment_width=300)
    got = ordered.neighbour_values(seg, ["g"], ["o"], ["v", "o"], "prev", direction="previous")
    got = ordered.neighbour_values(got, ["g"], ["o"], ["v", "o"], "next", direction="next")
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumns({"prev": F.lag(F.struct("v", "o")).over(w), "next": F.lead(F.struct("v", "o")).over(w)})
    assert as_set(got, ["g", "o", "prev", "next"]) == as_set(want, ["g", "o", "prev", "next"])


def test_max_before_matches_running_max(spark):
    df = sample(spark)
    seg = ordered.mark_segments(df, ["g"], ["o"], max_group_rows=50, segment_width=300)
    got = ordered.max_before(seg, ["g"], ["o"], "v", "m")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert as_set(got, ["g", "o", "m"]) == as_set(want, ["g", "o", "m"])


def test_row_numbers_across_blocks_of_segments(spark):
    df = sample(spark)
    seg = ordered.mark_segments(df, ["g"], ["o"], max_group_rows=50, segment_width=100)
    got = ordered.row_numbers(seg, ["g"], ["o"], "rn", block=2)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("long"))
    assert as_set(got, ["g", "o", "rn"]) == as_set(want, ["g", "o", "rn"])


def test_row_numbers_without_groups(spark):
    df = sample(spark).where("g is not null")
    seg = df.withColumns({ordered.HOT: F.lit(True), ordered.SEG: F.floor(F.col("o") / 250).cast("long")})
    got = ordered.row_numbers(seg, [], ["o", "g"], "rn", block=3)
    want = df.withColumn("rn", F.row_number().over(Window.orderBy("o", "g")).cast("long"))
    assert as_set(got, ["g", "o", "rn"]) == as_set(want, ["g", "o", "rn"])
