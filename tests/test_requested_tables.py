"""Several tables fed from one change stream. All records are made up for the test."""

from __future__ import annotations

from dataclasses import replace

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes
from mirrorline.plans.requested import load_tables
from mirrorline.sources import read_change_stream
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming.pipeline import CATCH_UP_TRIGGER, read_changelog, read_table
from tests.records import records_df
from tests.streams import history


def test_each_table_stores_the_latest_change_per_key_of_its_own(spark, tmp_path):
    records = records_df(spark, history(3))
    records.coalesce(1).write.parquet(f"{tmp_path}/incoming/0")
    keys = {"by_id": ("id",), "by_version": ("id", "updated_at"), "by_version_too": ("updated_at", "id")}
    tables = [replace(CUSTOMERS, name=f"requested_latest.{name}", location=f"{tmp_path}/{name}", keys=key) for name, key in keys.items()]
    load_tables(spark, read_change_stream(spark, paths=[f"{tmp_path}/incoming/*"]), tables, CATCH_UP_TRIGGER)
    changes = decode_changes(records)
    for spec in tables:
        want = current_state(changes, spec.keys, spec.columns)
        assert sorted(map(tuple, read_table(spark, spec).collect())) == sorted(map(tuple, want.collect()))
        assert read_changelog(spark, spec).count() == changes.select(*spec.keys).distinct().count() < changes.count()
