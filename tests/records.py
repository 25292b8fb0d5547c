"""Building small change-record DataFrames for tests. All records here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from mirrorline.spec import CHANGE_RECORD_SCHEMA

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def image(id_=1, name="Ada", days=19723, micros=1704067207179575, address="1 Main St", **extra):
    img = {"id": id_, "name": name, "date_of_joining": days, "updated_at": micros, "address": address}
    img.update(extra)
    return img


def envelope(op, before=None, after=None, ts_ms=1790000000000):
    return json.dumps({"payload": {"op": op, "before": before, "after": after, "source": {"ts_ms": ts_ms}}})


def record_rows(values, topic="t", partition=0, key=b'{"id":1}', start=0):
    """Rows of change records; ``values`` are str, bytes or None (a tombstone), in offset order."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode() if isinstance(v, str) else v
        rows.append((key, raw, topic, partition, start + i, T0 + dt.timedelta(seconds=i), 0))
    return rows


def records_df(spark, rows):
    return spark.createDataFrame(rows, CHANGE_RECORD_SCHEMA)
