"""Bulk range updates, affected-row counts and serial-id inserts against brute-force results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mirrorline.operators import source_changes
from mirrorline.operators.source_changes import every_change, insert_rows, rows_affected, update_where

CONVERTERS = {"name": lambda v: v, "address": lambda v: v}


def make_requests(rnd, n):
    reqs = []
    t0 = dt.datetime(2026, 10, 1)
    for i in range(n):
        kind = rnd.random()
        if kind < 0.1:
            lo = hi = None
        elif kind < 0.15:
            lo, hi = rnd.randint(1, 300), None
        elif kind < 0.2:
            lo = rnd.randint(50, 300)
            hi = lo - rnd.randint(1, 5)  # an inverted range matches nothing
        elif kind < 0.25:
            lo, hi = rnd.choice([(-(2**63), 2**63 - 1), (rnd.randint(1, 300), 2**63 - 1), (-5, 2**48)])
        elif kind < 0.6:
            lo = rnd.randint(1, 300)
            hi = lo + rnd.randint(0, 2)
        else:
            lo = rnd.randint(1, 300)
            hi = lo + rnd.randint(3, 120)
        col = rnd.choice(["name", "address", "NAME"])
        value = None if rnd.random() < 0.1 else f"v{i}\nline"
        reqs.append((i, t0 + dt.timedelta(minutes=rnd.randint(0, 50)), col, value, lo, hi))
    return reqs


def test_update_where_matches_brute_force(spark):
    rnd = random.Random(3)
    ids = sorted(rnd.sample(range(1, 320), 200))
    table = spark.createDataFrame([(i, f"n{i}", f"a{i}") for i in ids], "id bigint, name string, address string")
    reqs = make_requests(rnd, 150)
    req_df = spark.createDataFrame(
        reqs, "request_id bigint, requested_at timestamp_ntz, set_column string, set_value string, id_lo bigint, id_hi bigint"
    ).select(
        "request_id",
        F.lower("set_column").alias("column"),
        "set_value",
        "id_lo",
        "id_hi",
        F.struct("requested_at", "request_id").alias("_order"),
    )
    got = {tuple(r) for r in update_where(table, req_df, "id", CONVERTERS).collect()}

    want = {}
    for i in ids:
        row = {"name": f"n{i}", "address": f"a{i}"}
        for rid, at, col, value, lo, hi in sorted(reqs, key=lambda r: (r[1], r[0])):
            hit = (lo is None and hi is None) or (lo is not None and hi is not None and lo <= i <= hi)
            if hit:
                row[col.lower()] = value
        want[i] = (i, row["name"], row["address"])
    assert got == set(want.values())

    counts = {r.request_id: r.rows_affected for r in rows_affected(table, req_df, "id").collect()}
    for rid, _, _, _, lo, hi in reqs:
        expect = len(ids) if lo is None and hi is None else sum(
            1 for i in ids if lo is not None and hi is not None and lo <= i <= hi
        )
        assert counts[rid] == expect, (rid, lo, hi)


def test_insert_rows_numbers_in_batch_order(spark, monkeypatch):
    monkeypatch.setattr(source_changes, "SEGMENT_ROWS", 2)  # one batch is numbered in several segments
    base = spark.createDataFrame([(5, "a"), (9, "b")], "id bigint, name string")
    rows = [(b, r, f"x{b}-{r}") for b in (3, 1, 7) for r in (2, 0, 1)]
    new = spark.createDataFrame(rows, "batch_id bigint, row_no bigint, name string")
    out = {tuple(r) for r in insert_rows(base, new, "id", ["batch_id", "row_no"]).collect()}
    ordered_rows = sorted(rows)
    expect = {(5, "a"), (9, "b")} | {(9 + k + 1, n) for k, (_, _, n) in enumerate(ordered_rows)}
    assert out == expect


def test_insert_of_nothing_changes_nothing(spark):
    base = spark.createDataFrame([(5, "a")], "id bigint, name string")
    empty = spark.createDataFrame([], "batch_id bigint, row_no bigint, name string")
    assert [tuple(r) for r in insert_rows(base, empty, "id", ["batch_id", "row_no"]).collect()] == [(5, "a")]


@pytest.mark.parametrize("group_rows", [2, 1_000_000])
def test_every_change_follows_overlapping_updates(spark, group_rows):
    table = {i: {"name": f"n{i}", "address": None} for i in range(1, 41)}
    draw, requests = random.Random(8), []
    for number in range(50):
        lo = draw.randint(-3, 45)
        bounds = draw.choice([(lo, lo + draw.randint(0, 25)), (1, 1), (None, None), (lo, None), (lo, lo - 1)])
        at = dt.datetime(2026, 1, 1) + dt.timedelta(hours=9 * draw.randint(0, 20))
        requests.append((number, at, draw.choice(["name", "address"]), draw.choice([None, f"v{number}"]), *bounds))
    want = [("r", i, 1, row["name"], row["address"]) for i, row in table.items()]
    versions = dict.fromkeys(table, 1)
    for _, _, column, value, lo, hi in sorted(requests, key=lambda r: (r[1], r[0])):
        for i, row in table.items():
            if (lo is None and hi is None) or (lo is not None and hi is not None and lo <= i <= hi):
                row[column], versions[i] = value, versions[i] + 1
                want.append(("u", i, versions[i], row["name"], row["address"]))
    start = spark.createDataFrame([("r", i, f"n{i}", None) for i in table], "op string, id long, name string, address string")
    asked = spark.createDataFrame(requests, "request_id long, requested_at timestamp_ntz, column string, set_value string, id_lo long, id_hi long")
    got = every_change(start, asked, "id", CONVERTERS, max_group_rows=group_rows)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
