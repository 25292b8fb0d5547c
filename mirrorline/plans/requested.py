"""One change stream that keeps every requested table current, each under its own key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from mirrorline.operators.catalog import ensure_namespace, table_ddl
from mirrorline.plans.common import table, with_ctes
from mirrorline.plans.decoding import DECODED_LENIENT_CTE, PARSED_CTE
from mirrorline.plans.pipelines import change_stream, job_dir
from mirrorline.spec import CUSTOMER_IMAGE, ImageField, TableSpec
from mirrorline.streaming.pipeline import CATCH_UP_TRIGGER, run_pipeline

FIELDS = {f.name: f for f in CUSTOMER_IMAGE}
# Kinds of image field for the types of requested columns that the row image is not known to have.
KINDS = {"int": "int", "bigint": "long", "string": "text", "date": "date", "timestamp_ntz": "timestamp"}


def table_spec(request: Row, namespace: str, warehouse: str) -> TableSpec:
    """The table that a request describes. Column names compare without case, and known columns keep their known type.

    The key is empty if it names a column that the table or the row image lacks; such a table gets no rows.
    """
    image = [FIELDS.get(c["name"].lower()) or ImageField(c["name"], KINDS[c["type"]]) for c in request["columns"]]
    names, keys = {f.name for f in image}, [k.lower() for k in request["key_columns"]]
    day = (request["partition_column"] or "").lower()
    return TableSpec(
        name=f"{namespace}.{request['table_name'].lower()}",
        location=f"{warehouse}/{namespace}/{request['table_name'].lower()}",
        image=tuple(image),
        keys=tuple(keys) if all(k in names and k in FIELDS for k in keys) else (),
        partition_column=day if day in names else None,
        properties={p["key"]: p["value"] for p in request["properties"]},
    )


def requested_tables(specs: DataFrame, warehouse: str, prefix: str = "") -> dict[tuple[str, str], TableSpec]:
    """The table of the first request for each name, by lower-case namespace and name. Requests are few, one per table set up.

    ``prefix`` goes before every namespace, to keep the tables of several loads apart in one catalog.
    """
    tables: dict[tuple[str, str], TableSpec] = {}
    for request in specs.orderBy("requested_at", "spec_id").collect():
        namespace = request["namespace"].lower()
        name = namespace, request["table_name"].lower()
        if name not in tables:
            tables[name] = table_spec(request, prefix + namespace, warehouse)
    return tables


def load_tables(spark: SparkSession, source: DataFrame, tables: list[TableSpec], trigger: dict | None = None) -> None:
    """Create all ``tables`` if absent and upsert one change stream into those with a key.

    Of each micro-batch a table stores the latest change per key only, so what is written and read grows with the rows
    that changed, not with how often they did.
    """
    for spec in tables:
        if not spec.keys:
            ensure_namespace(spark, spec.namespace)
            spark.sql(table_ddl(spec.name, [(f.name, f.spark_type.simpleString(), False) for f in spec.image], spec.location))
    keyed = [spec for spec in tables if spec.keys]
    if keyed:
        run_pipeline(spark, source, keyed, trigger, merge=True)


def load_requested_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested table after both topics were applied to it, read back by its qualified name."""
    warehouse = job_dir(spark, folder, "requested")
    tables = requested_tables(table(spark, folder, "table_specs"), warehouse, f"load_{warehouse.split('/')[-2]}_")
    load_tables(spark, change_stream(spark, folder), list(tables.values()), CATCH_UP_TRIGGER)
    parts = []
    for (namespace, name), spec in tables.items():
        columns = [(F.col(f.name) if f.name in spec.columns else F.lit(None)).cast(f.spark_type).alias(f.name) for f in CUSTOMER_IMAGE]
        rows = spark.table(f"spark_catalog.{spec.name}")
        parts.append(rows.select(F.lit(namespace).alias("namespace"), F.lit(name).alias("table_name"), *columns))
    empty = spark.createDataFrame([], "namespace string, table_name string").select("*", *[F.lit(None).cast(f.spark_type).alias(f.name) for f in CUSTOMER_IMAGE])
    return reduce(DataFrame.unionByName, parts, empty)


# DuckDB: changes compare under a table's key when all of that key's columns are equal.
LOAD_REQUESTED_TABLES_SQL = with_ctes(PARSED_CTE, DECODED_LENIENT_CTE) + """
, created AS (
  SELECT lower(namespace) AS namespace, lower(table_name) AS table_name,
    [lower(c.name) FOR c IN columns] AS declared, [lower(k) FOR k IN key_columns] AS keys
  FROM table_specs
  QUALIFY row_number() OVER (PARTITION BY lower(namespace), lower(table_name) ORDER BY requested_at, spec_id) = 1
), applied AS (
  SELECT * FROM created, decoded
  WHERE len(keys) > 0 AND list_has_all(declared, keys)
    AND list_has_all(['id', 'name', 'date_of_joining', 'updated_at', 'address'], keys)
  QUALIFY row_number() OVER (
    PARTITION BY namespace, table_name, CASE WHEN 'id' IN keys THEN id END, CASE WHEN 'name' IN keys THEN name END,
      CASE WHEN 'date_of_joining' IN keys THEN date_of_joining END, CASE WHEN 'updated_at' IN keys THEN updated_at END,
      CASE WHEN 'address' IN keys THEN address END
    ORDER BY topic DESC, "partition" DESC, "offset" DESC) = 1
)
SELECT namespace, table_name, CASE WHEN 'id' IN declared THEN id END AS id, CASE WHEN 'name' IN declared THEN name END AS name,
  CASE WHEN 'date_of_joining' IN declared THEN date_of_joining END AS date_of_joining,
  CASE WHEN 'updated_at' IN declared THEN updated_at END AS updated_at,
  CASE WHEN 'address' IN declared THEN address END AS address
FROM applied WHERE row_kind <> 'DELETE'
"""
