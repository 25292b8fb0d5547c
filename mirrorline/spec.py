"""Declared shapes: the row image carried by change events and the target table definition."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

# Kinds of image fields and the Spark type each decodes to.
#   int, long  -> JSON number
#   string     -> JSON string
#   date       -> JSON number of days since 1970-01-01
#   timestamp  -> JSON number of microseconds since 1970-01-01 00:00:00, kept to milliseconds
#   text       -> JSON string, or NULL for anything else: a column that the source gained later
FIELD_TYPES = {
    "int": T.IntegerType(),
    "long": T.LongType(),
    "string": T.StringType(),
    "text": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class ImageField:
    """One declared field of a row image, in wire order."""

    name: str
    kind: str

    @property
    def spark_type(self) -> T.DataType:
        return FIELD_TYPES[self.kind]

    @property
    def numeric(self) -> bool:
        return self.kind in ("int", "long", "date", "timestamp")


# The customers row image: id, name, date_of_joining (epoch days), updated_at (epoch µs), address.
CUSTOMER_IMAGE: tuple[ImageField, ...] = (
    ImageField("id", "int"),
    ImageField("name", "string"),
    ImageField("date_of_joining", "date"),
    ImageField("updated_at", "timestamp"),
    ImageField("address", "string"),
)

# Column order of a record position.
POSITION = ("topic", "partition", "offset")
# Arrival order of a sequence: offset first, ties broken by topic, then partition.
ARRIVAL_ORDER = ("offset", "topic", "partition")
# Which change of a key is the latest: offsets compare only within one topic partition, so when a
# key value occurs in several, the larger topic, then the larger partition, wins.
LATEST_ORDER = ("topic", "partition", "offset")

# Row kinds of a decoded changelog.
INSERT, UPDATE_AFTER, DELETE = "INSERT", "UPDATE_AFTER", "DELETE"


@dataclass(frozen=True)
class TableSpec:
    """A keyed target table: qualified name, location, image, upsert key and day partitioning.

    ``keys`` is the equality key used for upserts and deletes. ``partition_column`` names the
    timestamp whose calendar day partitions the files (``partition_transform`` is ``"day"``), or is
    ``None`` for an unpartitioned table. With ``truncates``, a TRUNCATE of the source empties the table, whichever topic
    partition announces it; without, it is set aside as a record that cannot be applied.
    """

    name: str
    location: str
    image: tuple[ImageField, ...] = CUSTOMER_IMAGE
    keys: tuple[str, ...] = ("id", "updated_at")
    partition_column: str | None = "updated_at"
    partition_transform: str | None = "day"
    required: tuple[str, ...] | None = None
    properties: dict[str, str] = field(default_factory=dict)
    truncates: bool = False

    @property
    def namespace(self) -> str:
        return self.name.rsplit(".", 1)[0] if "." in self.name else "default"

    @property
    def table(self) -> str:
        return self.name.rsplit(".", 1)[-1]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.image]

    @property
    def required_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.image if f.kind != "text") if self.required is None else self.required

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, f.spark_type, f.name not in self.required_columns) for f in self.image]
        )

    def with_location(self, location: str) -> "TableSpec":
        return replace(self, location=location)

    def with_keys(self, *keys: str) -> "TableSpec":
        return replace(self, keys=tuple(keys))

    def with_text_column(self, name: str) -> "TableSpec":
        """The same table with a text column that the source gained; NULL where a row image has none."""
        return replace(self, image=(*self.image, ImageField(name, "text")))


# The project's target table: keyed by (id, updated_at), partitioned by day(updated_at).
CUSTOMERS = TableSpec(
    name="default_database.customers",
    location="",
    properties={"format-version": "2", "write.upsert.enabled": "true"},
)

# Wire schema of change records: the columns a Kafka source delivers.
CHANGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
