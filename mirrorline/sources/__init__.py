"""Readers: stored tables, change records as a batch or a stream; generated customers for load tests."""

from mirrorline.sources.change_stream import read_change_records, read_change_stream
from mirrorline.sources.generate import generate_customers
from mirrorline.sources.tables import read_parquet_table, table_path

__all__ = ["generate_customers", "read_change_records", "read_change_stream", "read_parquet_table", "table_path"]
