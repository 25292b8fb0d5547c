"""Applying short change histories of one id under key (id, updated_at) and under key id."""

from __future__ import annotations

import pytest

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes
from tests.records import envelope, image, record_rows, records_df

T1 = 1790000000000000  # made-up microsecond times, on different days
T2 = 1790500000000000


def ev(op, micros, address):
    img = image(micros=micros, address=address)
    if op == "d" and micros is None:
        img = {"id": 1, "name": None, "date_of_joining": None, "updated_at": None, "address": None}
    return envelope(op, before=img if op == "d" else None, after=None if op == "d" else img)


SCENARIOS = [
    ("A1", [ev("r", T1, "a"), ev("u", T1, "b")], {"b"}, {"b"}),
    ("A2", [ev("c", T1, "a"), ev("u", T2, "b")], {"a", "b"}, {"b"}),
    ("A3", [ev("c", T1, "a"), ev("d", T1, "a")], set(), set()),
    ("A4", [ev("c", T1, "a"), ev("d", None, None)], {"a"}, set()),
    ("A5", [ev("c", T1, "a"), ev("d", T1, "a"), ev("c", T1, "b")], {"b"}, {"b"}),
    ("A6", [ev("u", T1, "a")], {"a"}, {"a"}),
    ("A7", [ev("d", T1, "a")], set(), set()),
    ("A8", [ev("c", T2, "a"), ev("u", T1, "b")], {"a", "b"}, {"b"}),
    ("A9", [ev("c", T1, "a"), ev("u", T1 + 1, "b")], {"b"}, {"b"}),
    ("A10", [ev("c", T1, "a"), ev("c", T1, "a")], {"a"}, {"a"}),
    ("A11", [ev("c", T1, "a"), ev("u", T2, "b"), ev("d", T2, "b")], {"a"}, set()),
]

COLUMNS = ["id", "name", "date_of_joining", "updated_at", "address"]


def addresses(spark, rows, keys):
    decoded = decode_changes(records_df(spark, rows))
    return {r.address for r in current_state(decoded, keys, COLUMNS).collect()}


@pytest.mark.parametrize("label,events,by_version,by_id", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_scenario_in_one_batch(spark, label, events, by_version, by_id):
    rows = record_rows(events)
    assert addresses(spark, rows, ["id", "updated_at"]) == by_version
    assert addresses(spark, rows, ["id"]) == by_id


@pytest.mark.parametrize("label,events,by_version,by_id", SCENARIOS, ids=[s[0] for s in SCENARIOS])
def test_scenario_shuffled_and_replayed(spark, label, events, by_version, by_id):
    # Arrival order comes from offsets, so row order and repeated deliveries change nothing.
    rows = record_rows(events)
    replayed = list(reversed(rows)) + rows[:1]
    assert addresses(spark, replayed, ["id", "updated_at"]) == by_version
    assert addresses(spark, replayed, ["id"]) == by_id


def test_delete_by_key_removes_rows_whose_latest_change_is_a_delete(spark):
    from mirrorline.operators.apply import delete_by_key

    base = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, address string")
    changes = spark.createDataFrame(
        [
            ("t", 0, 1, "DELETE", 1),
            ("t", 0, 2, "INSERT", 2),
            ("t", 0, 3, "DELETE", 2),
            ("t", 0, 4, "DELETE", 3),
            ("t", 0, 5, "INSERT", 3),
        ],
        "topic string, partition int, offset long, row_kind string, id int",
    )
    kept = sorted(map(tuple, delete_by_key(base, changes, ["id"]).collect()))
    assert kept == [(3, "c")]


def test_merge_into_statement_applies_deletes_and_upserts():
    from mirrorline.streaming.merge_sink import merge_into_sql

    sql = merge_into_sql("lake.customers", "batch", ["id"], ["id", "name"])
    assert sql.startswith("MERGE INTO `lake`.`customers` t USING batch s ON t.id = s.id")
    assert "WHEN MATCHED AND s.row_kind = 'DELETE' THEN DELETE" in sql
    assert "WHEN MATCHED THEN UPDATE SET t.id = s.id, t.name = s.name" in sql
    assert "WHEN NOT MATCHED AND s.row_kind <> 'DELETE' THEN INSERT (id, name) VALUES (s.id, s.name)" in sql
