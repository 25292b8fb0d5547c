"""Namespaces and tables in Spark's catalog: created when absent, left alone when present."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from mirrorline.spec import DELETE, TableSpec

# Spark SQL names of the column types a table request may use.
SQL_TYPES = {"int": "INT", "bigint": "BIGINT", "string": "STRING", "date": "DATE", "timestamp_ntz": "TIMESTAMP_NTZ"}


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> str:
    """A name of one or more parts (catalog, namespace, table) for use in SQL."""
    return ".".join(map(_ident, name.split(".")))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, name: str) -> bool:
    """Create namespace ``name`` if it does not exist; return whether it was created."""
    existed = spark.catalog.databaseExists(name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(name)}")
    return not existed


def table_ddl(
    qualified: str,
    columns: Sequence[tuple[str, str, bool]],
    location: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for a Parquet table; columns are (name, type, required)."""
    cols = ", ".join(
        f"{_ident(n)} {SQL_TYPES.get(t, t)}{' NOT NULL' if req else ''}" for n, t, req in columns
    )
    ddl = f"CREATE TABLE IF NOT EXISTS {quoted(qualified)} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(_ident(c) for c in partition_by) + ")"
    ddl += f" LOCATION {_text(location)}"
    if properties:
        props = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    return ddl


def current_rows_sql(spec: TableSpec, history: str) -> str:
    """The latest change per key of ``history``, without deletes."""
    groups = [*spec.keys, *(["day"] if spec.partition_column in spec.keys else [])]
    rest = [c for c in spec.columns if c not in spec.keys]
    latest = ", ".join(["topic", "partition", "offset", "row_kind", *map(_ident, rest)])
    columns = ", ".join(_ident(c) if c in spec.keys else f"latest.{_ident(c)}" for c in spec.columns)
    keys = ", ".join(map(_ident, groups))
    return (
        f"SELECT {columns} FROM (SELECT {keys}, max(struct({latest})) AS latest FROM {quoted(history)} GROUP BY {keys}) "
        f"WHERE latest.row_kind <> {_text(DELETE)}"
    )
