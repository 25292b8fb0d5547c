"""Merge sink replays, out-of-order batches, and idempotent table setup."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes
from mirrorline.sources import read_change_records
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming.pipeline import read_changelog, read_table, store_batch
from mirrorline.streaming.storage import ensure_table

COLUMNS = CUSTOMERS.columns


def test_merge_batches_out_of_order_and_replayed(spark, sf0001, tmp_path):
    records = read_change_records(spark, sf0001)
    # Batches split by offset parity arrive out of arrival order; both are replayed, and one comes again later.
    first, second = (records.where(F.col("offset") % 2 == part) for part in (1, 0))
    spec = replace(CUSTOMERS, name="merged_batches.customers", location=str(tmp_path / "customers"), keys=("id",))
    ensure_table(spark, spec)
    for number, batch in ((0, second), (1, first), (0, second), (1, first), (2, first)):
        store_batch(batch, number, [spec], merge=True)
    decoded = decode_changes(records)
    merged = {tuple(r) for r in read_table(spark, spec).collect()}
    assert merged == {tuple(r) for r in current_state(decoded, ["id"], COLUMNS).collect()}
    assert read_changelog(spark, spec).count() < decoded.count()
