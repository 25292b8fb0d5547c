"""Decoding of single change records, leniently (defaults for nulls) and strictly (NULLs kept)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from mirrorline.operators.envelope import decode_changes, validate_changes
from tests.records import envelope, image, record_rows, records_df

ROW = (1, "Ada", dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 7, 179000), "1 Main St")
EPOCH_DAY, EPOCH_TS = dt.date(1970, 1, 1), dt.datetime(1970, 1, 1)


def decode_one(spark, value, mode):
    df = decode_changes(records_df(spark, record_rows([value])), mode=mode)
    return [tuple(r)[3:] for r in df.collect()]


CASES = [
    ("D1 create", envelope("c", after=image()), [("INSERT", *ROW)], [("INSERT", *ROW)]),
    ("D2 read", envelope("r", after=image()), [("INSERT", *ROW)], [("INSERT", *ROW)]),
    ("D3 update", envelope("u", before=image(name="Old"), after=image()), [("UPDATE_AFTER", *ROW)], [("UPDATE_AFTER", *ROW)]),
    ("D4 delete", envelope("d", before=image()), [("DELETE", *ROW)], [("DELETE", *ROW)]),
    (
        "D5 delete with id only",
        envelope("d", before={"id": 1, "name": None, "date_of_joining": None, "updated_at": None, "address": None}),
        [("DELETE", 1, "null", EPOCH_DAY, EPOCH_TS, "null")],
        [("DELETE", 1, None, None, None, None)],
    ),
    ("D6 tombstone", None, [], []),
    ("D7 null name", envelope("c", after=image(name=None)), [("INSERT", 1, "null", *ROW[2:])], [("INSERT", 1, None, *ROW[2:])]),
    (
        "D8 missing name",
        envelope("c", after={k: v for k, v in image().items() if k != "name"}),
        [("INSERT", 1, "", *ROW[2:])],
        [("INSERT", 1, None, *ROW[2:])],
    ),
    ("D9 id as text", envelope("c", after=image(id_="12")), [("INSERT", 12, *ROW[1:])], [("INSERT", None, *ROW[1:])]),
    (
        "D10 negative micros",
        envelope("c", after=image(micros=-1500)),
        [("INSERT", 1, "Ada", ROW[2], dt.datetime(1969, 12, 31, 23, 59, 59, 999000), "1 Main St")],
        [("INSERT", 1, "Ada", ROW[2], dt.datetime(1969, 12, 31, 23, 59, 59, 999000), "1 Main St")],
    ),
    (
        "D11 create without image",
        envelope("c", after=None),
        [("INSERT", 0, "", EPOCH_DAY, EPOCH_TS, "")],
        [("INSERT", None, None, None, None, None)],
    ),
    (
        "D12 extra members",
        json.dumps({"schema": {"type": "struct"}, "payload": {"op": "c", "after": image(loyalty_tier="gold")}}),
        [("INSERT", *ROW)],
        [("INSERT", *ROW)],
    ),
    (
        "repeated member, the last one counts",
        envelope("c", after=image()).replace('"op"', '"op": "d", "op"', 1),
        [("INSERT", *ROW)],
        [("INSERT", *ROW)],
    ),
    ("fraction as text", envelope("c", after=image(id_="12.7")), [("INSERT", 12, *ROW[1:])], [("INSERT", None, *ROW[1:])]),
    (
        "id and date out of range",
        envelope("c", after={**image(), "id": 3_000_000_000, "date_of_joining": 2**40}),
        [("INSERT", 0, "Ada", EPOCH_DAY, *ROW[3:])],
        [("INSERT", None, "Ada", None, *ROW[3:])],
    ),
]


@pytest.mark.parametrize("label,value,lenient,strict", CASES, ids=[c[0] for c in CASES])
def test_decoding(spark, label, value, lenient, strict):
    assert decode_one(spark, value, "lenient") == lenient
    assert decode_one(spark, value, "strict") == strict


# Made-up malformed values and the reason each is rejected with.
REJECTED = [
    ("D13 truncate op", envelope("t"), "bad_op"),
    ("D13 no op", json.dumps({"payload": {"after": image()}}), "no_op"),
    ("D13 upper-case op", envelope("C", after=image()), "bad_op"),
    ("D14 no payload", json.dumps({"schema": {}}), "no_payload"),
    ("D14 payload not an object", json.dumps({"payload": "x"}), "no_payload"),
    ("D15 bad json", '{"payload": {"op": "c", "after": {"id": 1, "name": "', "bad_json"),
    ("D15 invalid utf-8", b'{"payload": {"op": "c", "after": {"name": "\xff"}}}', "bad_json"),
    ("D16 empty", b"", "empty"),
    ("text after the value", envelope("c", after=image()) + " trailing", "bad_json"),
    ("two values", envelope("c", after=image()) + "{}", "bad_json"),
    ("a closing bracket too many", envelope("c", after=image()) + "}", "bad_json"),
    ("a member after the value", envelope("c", after=image()) + ',"x":1', "bad_json"),
    ("another value after the value", envelope("c", after=image()) + ',"value":' + envelope("d", before=image(2)), "bad_json"),
    ("a comma after the value", envelope("c", after=image()) + ",", "bad_json"),
    ("a closed array after the value", envelope("c", after=image()) + "],[1", "bad_json"),
    ("white space only", "  ", "bad_json"),
]


@pytest.mark.parametrize("label,value,reason", REJECTED, ids=[c[0] for c in REJECTED])
def test_rejected_records(spark, label, value, reason):
    df = records_df(spark, record_rows([value]))
    flagged = validate_changes(df, on_error="flag").select("reason").collect()
    assert [r.reason for r in flagged] == [reason]
    assert decode_one(spark, value, "lenient") == []
    with pytest.raises(Exception, match="undecodable change record"):
        validate_changes(df, on_error="fail").select("offset").collect()


def test_results_do_not_depend_on_session_time_zone(spark):
    value = envelope("c", after=image())
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = decode_changes(records_df(spark, record_rows([value])))
            out.append(df.select(F.col("updated_at").cast("string"), F.col("date_of_joining").cast("string")).collect())
        assert out[0] == out[1] == out[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_text_is_kept_exactly(spark):
    text = "  Ünïcode\nline two\ttab  "
    rows = decode_one(spark, envelope("u", after=image(address=text, name="mIxEd  Case ")), "lenient")
    assert rows[0][-1] == text and rows[0][2] == "mIxEd  Case "
