"""Stored Parquet tables named ``<folder>/<name>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; filters and column choices reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))
