"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from mirrorline.plans import capture, decoding, history, pipelines, state, stream_health, trusted
from tests.oracle import assert_same


# The odd tables hold nulls, repeated rows and repeated keys.
ODD_JOBS = [
    (decoding, "decode_changes_lenient"),
    (decoding, "decode_changes_strict"),
    (pipelines, "validate_changes"),
    (decoding, "project_row_images"),
    (state, "latest_change_per_key"),
    (state, "upsert_onto_base"),
    (history, "version_history_by_id"),
    (stream_health, "consumer_lag"),
    (capture, "apply_update_requests"),
    (capture, "update_request_counts"),
    (capture, "bulk_insert_customers"),
    (capture, "replicate_via_diff"),
    (pipelines, "cdc_to_table"),
    (trusted, "consistent_state_across_partitions"),
    (trusted, "repair_table_from_dump"),
]


@pytest.mark.parametrize("module,name", ODD_JOBS, ids=[n for _, n in ODD_JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), odd, getattr(module, name.upper() + "_SQL"))


SPLIT_JOBS = [
    (history, "audit_trail_for_id"),
    (history, "noop_updates"),
    (history, "ineffective_deletes"),
    (history, "version_history_by_id"),
    (stream_health, "late_records"),
    (stream_health, "tombstone_pairing"),
]


@pytest.mark.parametrize("module,name", SPLIT_JOBS, ids=[n for _, n in SPLIT_JOBS])
def test_job_matches_sql_with_every_group_split(spark, sf001, monkeypatch, module, name):
    # Bounds this small make most ids and every topic partition hot, so the split path runs.
    monkeypatch.setattr(history, "MAX_GROUP_ROWS", 3)
    monkeypatch.setattr(stream_health, "MAX_PARTITION_ROWS", 40)
    assert_same(getattr(module, name)(spark, sf001), sf001, getattr(module, name.upper() + "_SQL"))
