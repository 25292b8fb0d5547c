"""Day-partitioned writes of keyed tables and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorline.spec import TableSpec


def with_day(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``day``, the calendar day of the partition column (no time zone is involved)."""
    return df.withColumn("day", F.to_date(F.col(spec.partition_column)))


def write_partitioned(df: DataFrame, spec: TableSpec, mode: str = "append") -> None:
    """Write ``df`` to ``spec.location`` under ``day=`` folders of the partition column's day.

    Rows are gathered by day, so a quiet day gets one file; adaptive execution splits a busy day among as
    many tasks as its size needs. An unpartitioned spec writes plain Parquet.
    """
    if not spec.partition_column:
        df.write.mode(mode).parquet(spec.location)
        return
    dated = df if "day" in df.columns else with_day(df, spec)
    dated.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(spec.location)
