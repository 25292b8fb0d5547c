"""Truncates, replaced rows, whole transactions and repairs, each beside a plain version. All records are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest

from mirrorline.operators import replaced_rows
from mirrorline.operators.capture import as_change_events, encode_changes, snapshot_as_changes
from mirrorline.operators.envelope import decode_changes
from mirrorline.plans import trusted
from mirrorline.streaming import repair, row_changes, storage
from mirrorline.streaming.pipeline import read_quarantine
from tests.records import envelope, image, record_rows, records_df
from tests.streams import Stream, history

BAD = "{"


def test_a_truncate_empties_the_table_in_any_order_of_arrival(spark, tmp_path):
    def create(id_, ts):
        return envelope("c", after=image(id_, f"at {ts}"), ts_ms=ts)

    early = record_rows([create(1, 10), create(2, 20), BAD, create(3, 40)])
    emptied = record_rows([envelope("t", ts_ms=30), envelope("t", ts_ms=None)], partition=1, key=None)
    late = record_rows([create(1, 30), create(2, 31), envelope("d", before=image(3), ts_ms=50)], start=10)
    for number, parts in enumerate(([early, emptied, late], [late, early, emptied], [emptied, late, early, emptied])):
        stream = Stream(spark, tmp_path / str(number), f"truncated_{number}", truncates=True)
        for part in parts:
            stream.arrive(part)
            if number:
                before = stream.table()
                storage.compact(spark, stream.spec, stream_running=False)
                assert stream.table() == before
        assert [row[:2] for row in stream.table()] == [(2, "at 31")]
        assert [row[:2] for row in map(tuple, spark.table(stream.spec.name).collect())] == [(2, "at 31")]
        reasons = [r.reason for r in read_quarantine(spark, stream.spec).collect()]
        assert sorted(reasons) == ["bad_json", "bad_op"]  # the second truncate does not say when


def effects(changes, columns):
    """What each change does to a dict of rows, one change after the other."""
    table, out = {}, []
    for c in sorted(changes, key=lambda c: (c.topic, c.partition, c.offset)):
        place, new, old = (c.topic, c.partition, c.offset), tuple(c[k] for k in columns), table.get(c.id)
        if c.row_kind == "DELETE":
            out += [(*place, "DELETE", *old)] if old else []
            table.pop(c.id, None)
            continue
        if old is None:
            out.append((*place, "INSERT", *new))
        elif old != new:
            out += [(*place, "UPDATE_BEFORE", *old), (*place, "UPDATE_AFTER", *new)]
        table[c.id] = new
    return sorted(out)


@pytest.mark.parametrize("longest", [3, 1_000_000])
def test_published_rows_continue_after_a_stop(spark, tmp_path, monkeypatch, longest):
    monkeypatch.setattr(replaced_rows, "MAX_GROUP_ROWS", longest)
    stream = Stream(spark, tmp_path, f"published_{longest}")
    first, second = history(5, 40), [(*row[:3], 1, *row[4:]) for row in history(6, 30)]  # both hold the same ids
    repeated = record_rows([envelope("u", after=image(1))] * 3, start=100)
    # The second topic partition arrives before the end of the first, so published rows have to be told anew.
    for part in (first[:15], second[:20], first[15:], second[20:] + repeated, first[:5]):
        stream.arrive(part)
        if part is not second[:20]:
            with monkeypatch.context() as patched, pytest.raises(RuntimeError):
                def stop(*arguments):
                    storage.write_batch(*arguments)
                    if arguments[1].endswith("_row_changes"):
                        raise RuntimeError("stopped before the run was finished")
                patched.setattr(row_changes, "write_batch", stop)
                row_changes.publish_row_changes(spark, stream.spec, stream_running=False)
                raise RuntimeError("nothing was new")
        for _ in range(2):
            row_changes.publish_row_changes(spark, stream.spec, stream_running=False)
        records = records_df(spark, [r for rows in stream.records for r in rows]).dropDuplicates(["topic", "partition", "offset"])
        want = effects(decode_changes(records).collect(), stream.spec.columns)
        assert sorted(map(tuple, row_changes.read_row_changes(spark, stream.spec).collect())) == want


def test_changes_are_dealt_and_sorted_once_to_find_replaced_rows(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more changes than fit in every task
    changes = decode_changes(records_df(spark, history(5)))
    found = replaced_rows.with_replaced_rows(changes, "id", trusted.COLUMNS)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_whole_transactions_count(spark):
    draw = random.Random(7)
    for _ in range(4):
        rows = [(lsn, draw.choice([None, *range(8)]), draw.random() < 0.1) for lsn in range(40)]
        point = min((lsn for lsn, _, unread in rows if unread), default=99)
        last = {tx: max(lsn for lsn, t, _ in rows if t == tx) for _, tx, _ in rows if tx is not None}
        want = [lsn for lsn, tx, _ in rows if last.get(tx, lsn) < point]
        changes = spark.createDataFrame(rows, "lsn bigint, tx_id bigint, unread boolean")
        assert sorted(r.lsn for r in trusted.whole_transactions(changes).collect()) == want
    read = spark.createDataFrame([(1, 1, False), (2, None, False)], "lsn bigint, tx_id bigint, unread boolean")
    assert trusted.whole_transactions(read).count() == 2


@pytest.mark.parametrize("keys", [("id",), ("id", "updated_at")])
def test_a_repaired_table_equals_the_dump_and_goes_on(spark, tmp_path, keys):
    stream, rows = Stream(spark, tmp_path, f"repaired_{len(keys)}", keys), history(8)
    stream.arrive(rows)
    source = Stream(spark, tmp_path / "source", f"source_{len(keys)}")
    source.arrive(history(8, 50) + record_rows([envelope("c", after=image(9, "Missed", address="a\n\"b\""))], start=90))
    truth = spark.createDataFrame(source.table(), source.spec.schema)
    published = repair.repair_table(spark, stream.spec, truth)
    assert stream.table() == source.table()
    removed = [json.loads(r.value)["payload"]["before"] for r in published.collect() if r.value and b'"op":"d"' in r.value]
    assert all(None not in image.values() for image in removed) and (removed or len(keys) == 1)
    assert repair.repair_table(spark, stream.spec, truth).isEmpty()
    stream.arrive(rows[:30])  # delivered again: changes nothing
    assert stream.table() == source.table()
    missed = next(row for row in source.table() if row[0] == 9)
    micros = image()["updated_at"]
    stream.arrive(record_rows([envelope("u", after=image(9, "Newer", micros=micros))], start=200))
    assert [row[1] for row in stream.table() if row[0] == 9] == ["Newer"] and missed[1] == "Missed"


def test_dump_rows_decode_as_if_they_had_been_published(spark, sf0001):
    dump = spark.read.parquet(f"{sf0001}/crm_customers.parquet")
    events = as_change_events(snapshot_as_changes(dump), ["id"])
    sent = decode_changes(encode_changes(events, ["id"], "t", events.id)).select(*trusted.COLUMNS)
    assert sorted(map(tuple, trusted.as_mirrored(dump).collect())) == sorted(map(tuple, sent.collect()))
