"""Stored history is compacted, erased, expired and widened while changes keep arriving. All records are made up for the tests."""

from __future__ import annotations

import glob
from dataclasses import replace

import pytest

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes
from mirrorline.sources import read_change_stream
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming import storage
from mirrorline.streaming.pipeline import CATCH_UP_TRIGGER, read_changelog, read_table, run_pipeline
from tests.records import envelope, image, record_rows, records_df
from tests.streams import DAY, Stream, history


@pytest.mark.parametrize("keys", [("id",), ("id", "updated_at")])
def test_compaction_at_any_point_changes_no_result(spark, tmp_path, keys):
    stream, rows = Stream(spark, tmp_path, f"compacted_{len(keys)}", keys), history(1)
    # The newest third arrives first, so deletes are compacted before the older changes that they remove arrive.
    for part, running in ((rows[40:], False), (rows[:20], True), (rows[20:40], False)):
        stream.arrive(part)
        before = stream.table()
        storage.compact(spark, stream.spec, stream_running=running)
        assert stream.table() == before == stream.expected()
    stored = storage.read_history(spark, stream.spec)
    assert stored.count() == stored.select(*keys).distinct().count() < len(rows)
    assert sorted(map(tuple, spark.table(stream.spec.name).collect())) == before
    stream.arrive(rows[:30])  # delivered again, deleted customers included
    assert stream.table() == before


def test_a_compaction_that_fails_loses_nothing(spark, tmp_path, monkeypatch):
    stream, rows = Stream(spark, tmp_path, "interrupted"), history(2)
    stream.arrive(rows[:40])
    before = stream.table()
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        def crash(*_):
            raise RuntimeError("the driver is gone")
        patched.setattr(storage, "point_history", crash)
        storage.compact(spark, stream.spec, stream_running=False)
    assert stream.table() == before
    stream.arrive(rows[40:])
    storage.compact(spark, stream.spec, stream_running=False)
    assert stream.table() == stream.expected()


def test_nothing_about_deleted_customers_is_left_in_current_files(spark, tmp_path):
    stream = Stream(spark, tmp_path, "erased", ("id", "updated_at"))
    kept, gone = image(1, "Kept"), [image(2, "Gone", micros=1_790_000_000_000_000 + d * DAY, address="Gone too") for d in range(3)]
    values = [envelope("c", after=kept), *[envelope("u", after=g) for g in gone], envelope("d", before=gone[1])]
    stream.arrive(record_rows(values))
    assert len(stream.table()) == 3  # two older versions outlive the delete
    storage.compact(spark, stream.spec, stream_running=False)
    storage.erase_deleted(spark, stream.spec, stream_running=False)
    assert [row[1] for row in stream.table()] == ["Kept"]
    files = storage.read_history(spark, stream.spec).inputFiles()
    contents = spark.read.parquet(*files).selectExpr("to_json(struct(*)) AS row").collect()
    assert contents and not [r.row for r in contents if "Gone" in r.row]
    stream.arrive(record_rows(values))
    stream.arrive(record_rows([envelope("c", after=image(2, "Back"))], start=9))
    assert sorted(row[1] for row in stream.table()) == ["Back", "Kept"]


def test_expired_history_still_gives_later_states(spark, tmp_path):
    stream, rows = Stream(spark, tmp_path, "expired"), history(3)
    stream.arrive(rows)
    before, changes = stream.table(), read_changelog(spark, stream.spec)

    def state(changes, until):
        return sorted(map(tuple, current_state(changes.where(f"source_ts_ms < {until}"), ["id"], stream.spec.columns).collect()))

    states = {until: state(changes, until) for until in (30_000, 45_000)}
    for _ in range(2):  # expiring again changes nothing
        storage.expire(spark, stream.spec, 30_000, stream_running=False)
        kept = storage.read_history(spark, stream.spec)
        assert 30 <= kept.count() <= 36 and stream.table() == before
        assert {until: state(kept, until) for until in states} == states


def test_a_column_is_added_to_a_table_that_holds_rows(spark, tmp_path):
    stream = Stream(spark, tmp_path, "widened")
    early = [image(1), image(2, tier="gold"), image(3, tier=5), image(4, tier=None)]
    stream.arrive(record_rows([envelope("c", after=i) for i in early]))
    storage.compact(spark, stream.spec, stream_running=False)
    stream.arrive(record_rows([envelope("c", after=image(5, tier=" Silver\n'x'"))], start=10))
    stream.spec = stream.spec.with_text_column("tier")
    stream.arrive(record_rows([envelope("c", after=image(6, tier="new")), envelope("u", after=image(2))], start=20))
    want = {1: None, 2: None, 3: None, 4: None, 5: " Silver\n'x'", 6: "new"}
    for _ in range(2):
        assert {r.id: r.tier for r in read_table(spark, stream.spec).collect()} == want
        assert {r.id: r.tier for r in spark.table(stream.spec.name).collect()} == want
        storage.compact(spark, stream.spec, stream_running=False)
    assert glob.glob(f"{stream.spec.location}/batch=*/day=*/*.parquet")


def test_one_stream_feeds_tables_with_different_keys_and_columns(spark, tmp_path):
    by_version, rows = Stream(spark, tmp_path, "fed", ("id", "updated_at")), history(4)
    named = replace(CUSTOMERS, name="fed.names", location=f"{tmp_path}/names", keys=("id",), image=CUSTOMERS.image[:2], partition_column=None)
    for part in (rows[30:], rows[:30], rows[:10]):  # each run is a restart, and the last part is a repeated delivery
        records_df(spark, part).write.parquet(f"{by_version.incoming}/{len(by_version.records)}")
        by_version.records.append(part)
        source = read_change_stream(spark, paths=[f"{by_version.incoming}/*"])
        run_pipeline(spark, source, [by_version.spec, named], CATCH_UP_TRIGGER)
    assert by_version.table() == by_version.expected()
    by_id = current_state(decode_changes(records_df(spark, rows)), ["id"], ["id", "name"])
    assert sorted(map(tuple, spark.table("fed.names").collect())) == sorted(map(tuple, by_id.collect()))
