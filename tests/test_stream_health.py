"""Pairing of deletes and tombstones on records made up for the tests."""

from __future__ import annotations

from mirrorline.plans import stream_health
from tests.records import envelope, image, record_rows, records_df


def test_only_deletes_and_tombstones_carry_their_key(spark):
    values = [envelope("c", after=image()), envelope("d", before=image()), None, "{", envelope("u", after=image())]
    marks = stream_health.deletes_and_tombstones(records_df(spark, record_rows(values))).orderBy("offset").collect()
    assert [(m.is_delete, m.is_tombstone, m.key and bytes(m.key)) for m in marks] == [
        (False, False, None), (True, False, b'{"id":1}'), (False, True, b'{"id":1}'), (False, False, None), (False, False, None)
    ]


def test_pairs_across_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_health, "MAX_PARTITION_ROWS", 2)
    create, delete = envelope("c", after=image()), envelope("d", before=image())
    values = [create, delete, None, delete, create, None, "{", delete]
    records_df(spark, record_rows(values)).write.parquet(f"{tmp_path}/change_records.parquet")
    found = {(r.offset, r.issue) for r in stream_health.tombstone_pairing(spark, str(tmp_path)).collect()}
    assert found == {(3, "delete_without_tombstone"), (5, "tombstone_without_delete"), (7, "delete_without_tombstone")}
