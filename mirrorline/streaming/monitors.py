"""Streaming monitors of a change stream: repeated-delivery removal and running counts.

Aggregations run in complete output mode with no watermark, so a record counts in its own hour
however late it arrives; their state is one row per group (hours x topics x kinds), which is
small. Each trigger's complete result replaces the previous snapshot of the output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorline.operators.envelope import parse_envelope, with_reject_reason, OP_ROW_KINDS
from mirrorline.spec import POSITION


def dedupe_records(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a position; seen positions live in the checkpointed state."""
    return stream.dropDuplicates(list(POSITION))


def record_kind(stream: DataFrame) -> DataFrame:
    """Add ``kind``: the envelope op for valid records, 'tombstone' or 'invalid' otherwise."""
    flagged = with_reject_reason(parse_envelope(stream))
    kind = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("reason").isNull() & F.col("op").isin(*OP_ROW_KINDS), F.col("op"))
        .otherwise(F.lit("invalid"))
    )
    return flagged.withColumn("kind", kind)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Distinct records per hour of broker time, topic and kind."""
    kinds = record_kind(dedupe_records(stream))
    hours = F.window("timestamp", "1 hour")
    return kinds.groupBy(hours.alias("w"), "topic", "kind").agg(F.count(F.lit(1)).alias("records")).select(
        F.col("w.start").alias("window_start"), "topic", "kind", "records"
    )


def delivery_counts(stream: DataFrame) -> DataFrame:
    """Rows delivered per topic partition, and the smallest and largest offsets."""
    return stream.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")
    )


def distinct_record_counts(stream: DataFrame) -> DataFrame:
    """Distinct records and distinct tombstones per topic partition."""
    return dedupe_records(stream).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("value").isNull()).alias("tombstones")
    )


def snapshot_sink(agg: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write a complete-mode aggregate: every trigger replaces the snapshot at ``path``."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**trigger)
        .start()
    )
