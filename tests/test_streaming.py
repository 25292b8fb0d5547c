"""The exactly-once pipeline: micro-batch splits, restarts and replays leave the same table."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

from mirrorline.operators.apply import current_state
from mirrorline.operators.envelope import decode_changes, validate_changes
from mirrorline.sources import read_change_records, read_change_stream
from mirrorline.spec import CUSTOMERS
from mirrorline.streaming.pipeline import CATCH_UP_TRIGGER, read_changelog, read_quarantine, read_table, run_pipeline
from tests.records import envelope, image, record_rows, records_df


def split_into_files(spark, folder, parts):
    """Copy the change records into ``parts`` files, each a later arrival of the stream."""
    records = read_change_records(spark, folder)
    chunks = records.randomSplit([1.0] * parts, seed=11)
    out = tempfile.mkdtemp(prefix="mirrorline-stream-")
    return records, chunks, out


def test_pipeline_across_batches_restart_and_replay(spark, sf0001):
    records, chunks, incoming = split_into_files(spark, sf0001, 3)
    spec = replace(CUSTOMERS, name="stream_table.customers", location=tempfile.mkdtemp(prefix="mirrorline-table-") + "/customers")
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(os.path.join(incoming, f"part{i}"))
        # Each run is a restart: it resumes from the checkpoint and reads only the new folder.
        source = read_change_stream(spark, "parquet", paths=[incoming + "/*"])
        run_pipeline(spark, source, spec, CATCH_UP_TRIGGER)
    # A replayed copy of the first chunk is dropped by the de-duplication state.
    chunks[0].write.parquet(os.path.join(incoming, "replay"))
    run_pipeline(spark, read_change_stream(spark, "parquet", paths=[incoming + "/*"]), spec, CATCH_UP_TRIGGER)

    batch = current_state(decode_changes(records), list(spec.keys), spec.columns)
    streamed = read_table(spark, spec)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    log = read_changelog(spark, spec)
    assert log.count() == log.select("topic", "partition", "offset").distinct().count()
    rejected = validate_changes(records, on_error="flag").where("reason is not null")
    assert read_quarantine(spark, spec).count() == rejected.select("topic", "partition", "offset").distinct().count()


def test_strict_pipeline_keeps_rows_missing_required_values_out(spark, sf0001):
    from pyspark.sql import functions as F

    from mirrorline.operators.envelope import require_columns

    records = read_change_records(spark, sf0001)
    spec = replace(CUSTOMERS, name="stream_strict.customers", location=tempfile.mkdtemp(prefix="mirrorline-strict-") + "/customers")
    source = read_change_stream(spark, "parquet", paths=[os.path.join(sf0001, "change_records.parquet")])
    run_pipeline(spark, source, spec, CATCH_UP_TRIGGER, mode="strict")
    log = read_changelog(spark, spec)
    for c in ("id", "updated_at"):
        assert log.where(F.col(c).isNull()).count() == 0
    assert log.where((F.col("row_kind") != "DELETE") & F.col("name").isNull()).count() == 0
    strict = decode_changes(records, mode="strict").dropDuplicates(["topic", "partition", "offset"])
    violating = require_columns(strict, spec.columns, spec.keys).where("null_columns is not null")
    quarantined = read_quarantine(spark, spec).where(F.col("reason").startswith("required:"))
    assert quarantined.count() == violating.count() > 0
    assert log.count() + quarantined.count() == strict.count()


def test_resume_after_losing_the_last_commit_marker(spark, sf0001):
    records, chunks, incoming = split_into_files(spark, sf0001, 2)
    spec = replace(CUSTOMERS, name="stream_crash.customers", location=tempfile.mkdtemp(prefix="mirrorline-crash-") + "/customers")
    for i, chunk in enumerate(chunks):
        chunk.write.parquet(os.path.join(incoming, f"part{i}"))
        run_pipeline(spark, read_change_stream(spark, "parquet", paths=[incoming + "/*"]), spec, CATCH_UP_TRIGGER)
    before = sorted(map(tuple, read_changelog(spark, spec).collect()))
    # Simulate a crash after the last batch was written but before its commit was recorded.
    commits = os.path.join(spec.location + "_checkpoints", "changelog", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    run_pipeline(spark, read_change_stream(spark, "parquet", paths=[incoming + "/*"]), spec, CATCH_UP_TRIGGER)
    assert sorted(map(tuple, read_changelog(spark, spec).collect())) == before


def test_out_of_range_numbers_never_stop_the_pipeline(spark, tmp_path):
    values = [envelope("c", after={**image(), "id": i}) for i in (1, 2, 3)]
    values.append(envelope("c", after={**image(), "id": 4, "date_of_joining": 2**40}))
    values.append(envelope("c", after={**image(), "id": 3_000_000_000}))
    spec = replace(CUSTOMERS, name="stream_range.customers", location=str(tmp_path / "customers"))
    for part in ("first", "second"):  # the second run resumes
        records_df(spark, record_rows(values, part)).write.parquet(f"{tmp_path}/incoming/{part}")
        run_pipeline(spark, read_change_stream(spark, "parquet", paths=[f"{tmp_path}/incoming/*"]), spec, CATCH_UP_TRIGGER)
    assert read_changelog(spark, spec).count() == 10
    reasons = [r.reason for r in read_quarantine(spark, spec).collect()]
    assert sorted(reasons) == ["out_of_range:date_of_joining"] * 2 + ["out_of_range:id"] * 2
