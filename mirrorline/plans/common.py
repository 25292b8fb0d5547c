"""Shared inputs of the named jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mirrorline.operators.envelope import decode_changes, distinct_records
from mirrorline.sources import read_change_records, read_parquet_table
from mirrorline.spec import CUSTOMER_IMAGE


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_change_records(spark, folder)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, folder, name)


def decoded(spark: SparkSession, folder: str, mode: str = "lenient", keep: Sequence[str] = ()) -> DataFrame:
    """Decoded changelog rows of every decodable record; repeated deliveries are still present."""
    return decode_changes(records(spark, folder), CUSTOMER_IMAGE, mode, keep)


def decoded_distinct(spark: SparkSession, folder: str, mode: str = "lenient", keep: Sequence[str] = ()) -> DataFrame:
    """Decoded changelog rows, one per record position."""
    return distinct_records(decoded(spark, folder, mode, keep))


def with_ctes(*ctes: str) -> str:
    """Join DuckDB common table expressions into one ``WITH`` clause."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
