"""mirrorline: change-data-capture on Spark.

Decodes streams of database insert, update and delete events into typed rows, applies them
exactly once to keyed, day-partitioned tables, serves each table's current state to DataFrame
and SQL queries, and produces change events from table snapshots, diffs and bulk updates.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs in batch jobs and in Structured Streaming micro-batches.
"""

from mirrorline.spec import CUSTOMER_IMAGE, CUSTOMERS, ImageField, TableSpec

__all__ = ["CUSTOMER_IMAGE", "CUSTOMERS", "ImageField", "TableSpec"]
