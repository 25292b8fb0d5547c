"""Consumer-group commits: the current committed offset of each group and topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_commits(offsets: DataFrame, group_id: str | None = None) -> DataFrame:
    """One row per (group_id, topic, partition): the commit with the latest ``committed_at``.

    Ties go to the larger offset; repeated rows change nothing. The result has one row per
    topic partition a group has committed, a size set by topic configuration, not by data.
    """
    if group_id is not None:
        offsets = offsets.where(F.col("group_id") == F.lit(group_id))
    latest = F.max_by(F.col("committed_offset"), F.struct("committed_at", "committed_offset"))
    return offsets.groupBy("group_id", "topic", "partition").agg(latest.alias("committed_offset"))


def with_commit(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Attach each record's partition commit (NULL without one).

    ``commits`` holds one group's commits, one row per topic partition; it is broadcast, which
    is safe because topic partitions are counted in hundreds, not in rows of data.
    """
    small = F.broadcast(commits.select("topic", "partition", "committed_offset"))
    return records.join(small, ["topic", "partition"], "left")
