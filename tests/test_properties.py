"""Round trips: decoding what was encoded gives the events back; applying a diff gives the new table."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorline.operators.apply import upsert_by_key
from mirrorline.operators.capture import diff_as_changes, encode_changes
from mirrorline.operators.envelope import decode_changes
from mirrorline.spec import CUSTOMER_IMAGE

SCHEMA = "id bigint, name string, date_of_joining date, updated_at timestamp_ntz, address string"
COLUMNS = [f.name for f in CUSTOMER_IMAGE]

texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
dates = st.one_of(st.none(), st.dates(min_value=dt.date(1960, 1, 1), max_value=dt.date(2030, 12, 31)))
stamps = st.one_of(
    st.none(), st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 12, 31))
)
rows = st.lists(st.tuples(texts, dates, stamps, texts), min_size=1, max_size=12)
edits = st.lists(st.tuples(st.integers(0, 11), st.sampled_from(["drop", "name", "stamp", "keep"])), max_size=8)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def to_millis(ts):
    if ts is None:
        return None
    micros = (ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    millis = int(micros / 1000)  # toward zero
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=millis)


@SETTINGS
@given(rows)
def test_strict_decoding_undoes_encoding(spark, data):
    table = spark.createDataFrame([(i + 1, *r) for i, r in enumerate(data)], SCHEMA)
    events = diff_as_changes(table.limit(0), table, ["id"])  # every row is a create
    records = encode_changes(events, ["id"], "t", F.col("id"))
    decoded = decode_changes(records, CUSTOMER_IMAGE, "strict").select(*COLUMNS)
    got = sorted((r.id, r.name, r.date_of_joining, r.updated_at, r.address) for r in decoded.collect())
    want = sorted((i + 1, n, d, to_millis(t), a) for i, (n, d, t, a) in enumerate(data))
    assert got == want


@SETTINGS
@given(rows, edits)
def test_applying_a_diff_gives_the_new_table(spark, data, changes):
    old_rows = [(i + 1, *r) for i, r in enumerate(data)]
    new_rows = {r[0]: r for r in old_rows}
    for idx, kind in changes:
        key = idx + 1
        if kind == "drop":
            new_rows.pop(key, None)
        elif kind == "name" and key in new_rows:
            r = new_rows[key]
            new_rows[key] = (r[0], (r[1] or "") + " ", *r[2:])
        elif kind == "stamp" and key in new_rows:
            r = new_rows[key]
            new_rows[key] = (*r[:3], dt.datetime(2026, 1, 1, 0, 0, 0, idx), r[4])
        elif kind == "keep":
            new_rows.setdefault(key, (key, "new", None, None, None))
    old = spark.createDataFrame(old_rows, SCHEMA)
    new = spark.createDataFrame(list(new_rows.values()), SCHEMA)
    events = diff_as_changes(old, new, ["id"])
    kinds = events.select(
        "id",
        F.when(F.col("op") == "d", F.lit("DELETE")).otherwise(F.lit("UPDATE_AFTER")).alias("row_kind"),
        *[F.col(f"after_{c}").alias(c) for c in COLUMNS[1:]],
        F.lit("t").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
    )
    applied = upsert_by_key(old, kinds, ["id"])
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))
