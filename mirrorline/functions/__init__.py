"""Scalar column functions: epoch conversions and JSON value coercion."""

from mirrorline.functions.coerce import (
    coerce_lenient,
    json_kind,
    json_number,
    json_text,
    lenient_number,
    lenient_text,
)
from mirrorline.functions.temporal import (
    date_to_epoch_days,
    epoch_days_to_date,
    epoch_micros_to_timestamp,
    timestamp_to_epoch_micros,
    truncate_to_millis,
)

__all__ = [
    "coerce_lenient",
    "date_to_epoch_days",
    "epoch_days_to_date",
    "epoch_micros_to_timestamp",
    "json_kind",
    "json_number",
    "json_text",
    "lenient_number",
    "lenient_text",
    "timestamp_to_epoch_micros",
    "truncate_to_millis",
]
