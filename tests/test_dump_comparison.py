"""Comparing dumps by checksum finds what a join of all rows finds. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from mirrorline.operators.capture import changed_ranges, diff_as_changes, diff_changed_ranges

SCHEMA = "id long, name string, address string"


def dumps(spark, changes):
    """A table of 4,000 rows, ids below zero included, and the same table after ``changes`` (id to row, or to None)."""
    old = {i: (i, f"n{i}", None if i % 7 else "") for i in range(-1000, 3000)}
    new = {i: row for i, row in (old | changes).items() if row}
    return spark.createDataFrame(list(old.values()), SCHEMA), spark.createDataFrame(list(new.values()), SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_only_ranges_with_changes_are_joined(spark):
    # A deleted row, values that swap places with NULLs, an empty text that becomes NULL, and a new row.
    changes = {-1000: None, 5: (5, None, "n5"), 700: (700, "n700", None), 5000: (5000, "new", None)}
    old, new = dumps(spark, changes)
    assert sorted(r[0] for r in changed_ranges(old, new, "id", 4).collect()) == [i >> 4 for i in sorted(changes)]
    events = diff_changed_ranges(old, new, "id", bits=4)
    assert {r.id: r.op for r in events.collect()} == {-1000: "d", 5: "u", 700: "u", 5000: "c"}
    assert rows(events) == rows(diff_as_changes(old, new, ["id"]))


@pytest.mark.parametrize("most_ranges", [3, 10_000])
def test_any_changes_give_the_events_of_the_full_join(spark, most_ranges):
    draw = random.Random(5)
    ids = draw.sample(range(-1000, 4000), 300)
    old, new = dumps(spark, {i: draw.choice([None, (i, "x", None), (i, None, "x"), (i, f"n{i}", "")]) for i in ids})
    assert rows(diff_changed_ranges(old, new, "id", 5, most_ranges)) == rows(diff_as_changes(old, new, ["id"]))


def test_equal_empty_and_unidentified_rows(spark):
    old, _ = dumps(spark, {})
    nothing = old.limit(0)
    assert rows(diff_changed_ranges(old, old, "id")) == rows(diff_changed_ranges(nothing, nothing, "id")) == []
    assert diff_changed_ranges(nothing, old, "id").where("op = 'c'").count() == 4000
    unnamed = spark.createDataFrame([(None, "a", "b"), (1, "c", None)], SCHEMA)
    assert rows(diff_changed_ranges(unnamed, unnamed, "id")) == rows(diff_as_changes(unnamed, unnamed, ["id"]))


def test_repeated_rows_do_not_cancel_out(spark):
    old = spark.createDataFrame([(1, "a", None)] * 2, SCHEMA)
    new = spark.createDataFrame([(1, "b", None)] * 2, SCHEMA)
    assert rows(diff_changed_ranges(old, new, "id")) == rows(diff_as_changes(old, new, ["id"])) != []
