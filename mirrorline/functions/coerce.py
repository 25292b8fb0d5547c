"""Typed reads of JSON values held as VARIANT.

A field of a parsed JSON object is read with ``variant_get`` without a type, which keeps three
cases apart: SQL NULL when the field is absent, a variant null when it is JSON ``null``, and a
value otherwise. ``schema_of_variant`` names the JSON type of a value.

Two readings exist. The *strict* one returns a value only when the JSON type is the declared one.
The *lenient* one follows the ``asInt`` / ``asLong`` / ``asText`` conventions of Jackson's JSON
tree, which Java change-event decoders commonly use: numbers and numeric strings become numbers,
anything else becomes 0; a JSON null becomes the text ``'null'``, an absent field ``''``, and
objects or arrays ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types, as schema_of_variant names them, that count as numbers.
_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def field(obj: Column, name: str) -> Column:
    """Member ``name`` of a JSON object as VARIANT: SQL NULL if absent, variant null if JSON null."""
    return F.variant_get(obj, f"$.{name}", "variant")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: 'BIGINT', 'DECIMAL(p,s)', 'STRING', 'VOID' (null), 'OBJECT<..>' ..."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def is_json_number(value: Column) -> Column:
    kind = json_kind(value)
    return kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")


def is_json_string(value: Column) -> Column:
    return json_kind(value) == F.lit("STRING")


def is_json_object(value: Column, path: str = "$") -> Column:
    """True if there is a JSON object at ``path``; a cheap cast that neither walks nor copies the whole value."""
    return F.try_variant_get(value, path, "struct<_probe: variant>").isNotNull()


def json_number(value: Column, spark_type: str) -> Column:
    """The value when it is a JSON number, cast to ``spark_type``; NULL otherwise (strict)."""
    return F.when(is_json_number(value), F.try_variant_get(value, "$", spark_type))


def json_text(value: Column) -> Column:
    """The value when it is a JSON string; NULL otherwise (strict)."""
    return F.when(is_json_string(value), F.variant_get(value, "$", "string"))


def lenient_number(value: Column, spark_type: str) -> Column:
    """Numbers and numeric strings as ``spark_type``, fractions cut off; null, absent or anything else gives 0."""
    whole = F.try_variant_get(value, "$", spark_type)
    cut = F.try_variant_get(value, "$", "double").try_cast(spark_type)
    return F.coalesce(whole, cut, F.lit(0).cast(spark_type))


def lenient_text(value: Column) -> Column:
    """Text as given; JSON null gives 'null', absent gives '', objects and arrays give ''."""
    kind = json_kind(value)
    return (
        F.when(value.isNull(), F.lit(""))
        .when(is_json_null(value), F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        .otherwise(F.variant_get(value, "$", "string"))
    )


def value_case(value: Column, numeric: bool) -> Column:
    """How lenient decoding treats a field: 'json_null', 'missing', 'numeric_string' or NULL (as is)."""
    case = F.when(value.isNull(), F.lit("missing")).when(is_json_null(value), F.lit("json_null"))
    if numeric:
        case = case.when(is_json_string(value), F.lit("numeric_string"))
    return case


def coerce_lenient(value: Column, kind: str) -> Column:
    """Lenient reading of a VARIANT as ``kind``: 'int', 'long' or 'string' (see module notes)."""
    if kind == "string":
        return lenient_text(value)
    if kind == "int":
        number = lenient_number(value, "bigint")
        in_range = (number >= F.lit(-(2**31))) & (number <= F.lit(2**31 - 1))
        return F.coalesce(F.when(in_range, number.cast("int")), F.lit(0))
    if kind == "long":
        return lenient_number(value, "bigint")
    raise ValueError(f"kind must be 'int', 'long' or 'string', not {kind!r}")
