"""Decoding of change records: JSON envelopes in, typed changelog rows out.

A change record carries a UTF-8 JSON envelope ``{"payload": {"op", "before", "after", "source"}}``
in ``value``; a null ``value`` is a tombstone. Decoding is a chain of narrow transforms, so it runs
inside one stage of a batch job or a streaming micro-batch, with no Python in the rows' path:

    drop_tombstones -> parse_envelope -> with_reject_reason -> project_row_image -> decode_changes

The value is parsed once into a VARIANT; every later step navigates that binary form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorline.functions import coerce
from mirrorline.functions.temporal import epoch_days_to_date, epoch_micros_to_timestamp
from mirrorline.spec import CUSTOMER_IMAGE, DELETE, INSERT, POSITION, UPDATE_AFTER, ImageField

# Envelope operations and the row kind each becomes: creates and snapshot reads insert.
OP_ROW_KINDS = {"c": INSERT, "r": INSERT, "u": UPDATE_AFTER, "d": DELETE}

# Reasons a non-tombstone record cannot be decoded, in the order they are checked.
REJECT_REASONS = ("empty", "bad_json", "no_payload", "no_op", "bad_op")

ENVELOPE = "_envelope"
IMAGE = "_image"
_WRAPPED = "_wrapped"


def with_parsed_json(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the binary ``column`` parsed as UTF-8 JSON into a VARIANT (NULL if invalid).

    Spark's parser stops after the first value, so the text is parsed as the first of two elements of an array.
    Text that holds more or less than one value gives another number of elements. Of repeated members the last counts.

    The parse sits behind a one-element explode: filters on the parsed value cannot be pushed
    below it, so the optimizer never copies the parse into each filter condition and every value
    is parsed exactly once.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    raw = F.col(column)
    wrapped = F.concat(F.lit("["), raw.cast("string"), F.lit(",1]"))
    parsed = F.when(F.is_valid_utf8(raw), F.try_parse_json(wrapped))
    whole = df.select("*", F.explode(F.array(parsed)).alias(_WRAPPED))
    first, second, third = (F.variant_get(_WRAPPED, f"$[{i}]", "variant") for i in range(3))
    return whole.withColumn(name, F.when(second.isNotNull() & third.isNull(), first)).drop(_WRAPPED)


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Remove tombstones (null ``value``). A zero-length value is not a tombstone and stays."""
    return records.where(F.col("value").isNotNull())


def parse_envelope(records: DataFrame) -> DataFrame:
    """Parse ``value`` into a VARIANT envelope and expose op, image presence and source time.

    Adds ``_envelope`` (NULL unless the value is valid UTF-8 JSON), ``payload_ok`` (the envelope has
    an object member ``payload``), ``op`` (``payload.op`` as text), ``has_before``, ``has_after`` and
    ``source_ts_ms``.
    """
    parsed = with_parsed_json(records, "value", ENVELOPE)
    before = F.variant_get(F.col(ENVELOPE), "$.payload.before", "variant")
    after = F.variant_get(F.col(ENVELOPE), "$.payload.after", "variant")
    return parsed.withColumns(
        {
            "payload_ok": F.coalesce(coerce.is_json_object(F.col(ENVELOPE), "$.payload"), F.lit(False)),
            "op": F.try_variant_get(F.col(ENVELOPE), "$.payload.op", "string"),
            "has_before": before.isNotNull() & ~coerce.is_json_null(before),
            "has_after": after.isNotNull() & ~coerce.is_json_null(after),
            "source_ts_ms": F.try_variant_get(F.col(ENVELOPE), "$.payload.source.ts_ms", "bigint"),
        }
    )


def classify_op(op: Column) -> Column:
    """Row kind of an envelope op: c and r insert, u updates, d deletes; anything else is NULL."""
    kind = F.when(op.isNull(), F.lit(None).cast("string"))
    for code, row_kind in OP_ROW_KINDS.items():
        kind = kind.when(op == F.lit(code), F.lit(row_kind))
    return kind


def reject_reason(records: DataFrame) -> Column:
    """Why a parsed non-tombstone record cannot be decoded, or NULL when it can."""
    return (
        F.when(F.octet_length("value") == 0, F.lit("empty"))
        .when(F.col(ENVELOPE).isNull(), F.lit("bad_json"))
        .when(~F.col("payload_ok"), F.lit("no_payload"))
        .when(F.col("op").isNull(), F.lit("no_op"))
        .when(~F.col("op").isin(*OP_ROW_KINDS), F.lit("bad_op"))
    )


def with_reject_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for decodable records) to the output of :func:`parse_envelope`."""
    return parsed.withColumn("reason", reject_reason(parsed))


def validate_changes(records: DataFrame, on_error: str = "fail") -> DataFrame:
    """Check that every non-tombstone record can be decoded.

    ``on_error="fail"`` raises inside the job at the first undecodable record, as a strict
    pipeline must; ``"flag"`` keeps every record and its ``reason``; ``"drop"`` keeps only
    decodable records. The check sits in a filter so that column pruning cannot remove it.
    """
    flagged = with_reject_reason(parse_envelope(drop_tombstones(records)))
    if on_error == "flag":
        return flagged
    if on_error == "drop":
        return flagged.where(F.col("reason").isNull())
    if on_error == "fail":
        failing = F.raise_error(
            F.concat(
                F.lit("undecodable change record at "),
                F.col("topic"),
                F.lit("/"),
                F.col("partition").cast("string"),
                F.lit("/"),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        )
        return flagged.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(failing.isNull()))
    raise ValueError(f"on_error must be 'fail', 'flag' or 'drop', not {on_error!r}")


def project_row_image(parsed: DataFrame, image: Sequence[ImageField] = CUSTOMER_IMAGE) -> DataFrame:
    """Pick the image a change carries (``before`` for deletes, ``after`` otherwise).

    Adds ``image`` ('before' or 'after'), ``image_null`` (the image is absent or JSON null), the
    image as ``_image`` (VARIANT), and ``missing_fields``: the declared fields absent from a
    non-null image, comma-joined in declared order ('' when none, NULL when ``image_null``).
    """
    env = F.col(ENVELOPE)
    is_delete = F.col("op") == F.lit("d")
    picked = F.when(is_delete, F.variant_get(env, "$.payload.before", "variant")).otherwise(
        F.variant_get(env, "$.payload.after", "variant")
    )
    out = parsed.withColumns(
        {"image": F.when(is_delete, F.lit("before")).otherwise(F.lit("after")), IMAGE: picked}
    )
    image_null = F.col(IMAGE).isNull() | coerce.is_json_null(F.col(IMAGE))
    missing = F.concat_ws(
        ",", *[F.when(coerce.field(F.col(IMAGE), f.name).isNull(), F.lit(f.name)) for f in image]
    )
    return out.withColumns({"image_null": image_null, "missing_fields": F.when(~image_null, missing)})


def raw_image_fields(projected: DataFrame, image: Sequence[ImageField] = CUSTOMER_IMAGE) -> list[Column]:
    """The image's fields with their JSON types checked: numbers as BIGINT, text as STRING."""
    cols = []
    for f in image:
        value = coerce.field(F.col(IMAGE), f.name)
        typed = coerce.json_number(value, "bigint") if f.numeric else coerce.json_text(value)
        cols.append(F.when(~F.col("image_null"), typed).alias(f.name))
    return cols


def _decode_field(f: ImageField, mode: str) -> Column:
    value = coerce.field(F.col(IMAGE), f.name)
    if f.kind == "text":
        return coerce.json_text(value)
    if f.kind == "string":
        return coerce.lenient_text(value) if mode == "lenient" else coerce.json_text(value)
    if mode == "lenient":
        number = coerce.lenient_number(value, "bigint")
    else:
        number = coerce.json_number(value, "bigint")
    if f.kind == "date":
        date = epoch_days_to_date(number)
        return F.coalesce(date, epoch_days_to_date(F.lit(0))) if mode == "lenient" else date
    if f.kind == "timestamp":
        return epoch_micros_to_timestamp(number)
    if f.kind == "int":
        return _narrow_to_int(number, mode)
    return number


def _narrow_to_int(number: Column, mode: str) -> Column:
    # An int field keeps the number when it fits; otherwise it falls back to the default (or NULL).
    as_int = F.when((number >= F.lit(-(2**31))) & (number <= F.lit(2**31 - 1)), number.cast("int"))
    return F.coalesce(as_int, F.lit(0)) if mode == "lenient" else as_int


def out_of_range_fields(image: Sequence[ImageField]) -> Column:
    """Names of the INT and DATE fields whose number is too large for them, comma-joined; NULL when there are none.

    Decoding gives such a field its default (or NULL), so the record itself is worth keeping.
    """
    names = []
    for f in image:
        if f.kind in ("int", "date"):
            number = coerce.lenient_number(coerce.field(F.col(IMAGE), f.name), "bigint")
            names.append(F.when(number.try_cast("int").isNull(), F.lit(f.name)))
    listed = F.concat_ws(",", *names)
    return F.when(listed != F.lit(""), listed)


def undeclared_text(image: Sequence[ImageField]) -> Column:
    """The text fields of a row image that ``image`` does not declare, as a JSON object; NULL if there are none.

    Kept beside the row, they let a column be declared later without losing what came before.
    """
    fields = F.try_variant_get(F.col(IMAGE), "$", "map<string,variant>")
    declared = [f.name for f in image]
    others = F.map_filter(fields, lambda k, v: ~k.isin(declared) & coerce.is_json_string(v))
    text = F.transform_values(others, lambda k, v: F.variant_get(v, "$", "string"))
    return F.when(F.size(others) > 0, F.to_json(text))


def decode_image(image: Sequence[ImageField], mode: str) -> list[Column]:
    """Typed image columns. Lenient mode fills defaults (0, '', 'null', 1970-01-01); strict keeps NULL.

    A null image decodes to all defaults in lenient mode and to all NULLs in strict mode.
    """
    if mode not in ("lenient", "strict"):
        raise ValueError(f"mode must be 'lenient' or 'strict', not {mode!r}")
    cols = []
    for f in image:
        decoded = _decode_field(f, mode)
        if mode == "strict":
            decoded = F.when(~F.col("image_null"), decoded)
        cols.append(decoded.cast(f.spark_type).alias(f.name))
    return cols


def decode_changes(
    records: DataFrame,
    image: Sequence[ImageField] = CUSTOMER_IMAGE,
    mode: str = "lenient",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode change records into changelog rows: position, ``row_kind`` and the typed image.

    Tombstones give no row and undecodable records are left out (see :func:`validate_changes` to
    quarantine them instead). ``keep`` names extra columns to carry, such as ``timestamp`` or
    ``source_ts_ms``. Duplicated deliveries are not removed here; see :func:`distinct_records`.
    """
    decodable = project_row_image(with_reject_reason(parse_envelope(drop_tombstones(records))), image)
    decodable = decodable.where(F.col("reason").isNull())
    return decodable.select(
        *POSITION,
        classify_op(F.col("op")).alias("row_kind"),
        *decode_image(image, mode),
        *keep,
    )


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset); repeated deliveries are identical."""
    return df.dropDuplicates(list(POSITION))


def require_columns(
    decoded: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    on_error: str = "flag",
) -> DataFrame:
    """Enforce required columns on strictly decoded rows.

    A non-DELETE row violates when any required column is NULL; a DELETE row only when a key
    column is. ``on_error="flag"`` adds ``null_columns`` (comma-joined, in column order; NULL when
    the row is valid); ``"drop"`` keeps valid rows only; ``"fail"`` raises on the first violation.
    """
    is_delete = F.col("row_kind") == F.lit(DELETE)
    named = [
        F.when(F.col(c).isNull() & (~is_delete | F.lit(c in keys)), F.lit(c)) for c in columns
    ]
    listed = F.concat_ws(",", *named)
    flagged = decoded.withColumn("null_columns", F.when(listed != F.lit(""), listed))
    if on_error == "flag":
        return flagged
    if on_error == "drop":
        return flagged.where(F.col("null_columns").isNull()).drop("null_columns")
    if on_error == "fail":
        failing = F.raise_error(F.concat(F.lit("required columns are NULL: "), F.col("null_columns")))
        return flagged.where(
            F.when(F.col("null_columns").isNull(), F.lit(True)).otherwise(failing.isNull())
        ).drop("null_columns")
    raise ValueError(f"on_error must be 'fail', 'flag' or 'drop', not {on_error!r}")
