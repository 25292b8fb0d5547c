"""Epoch conversions that never depend on the session time zone.

Timestamps without zone are built by adding an interval to ``TIMESTAMP_NTZ'1970-01-01 00:00:00'``
instead of going through ``timestamp_millis``, whose result is zoned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a TIMESTAMP_NTZ literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def div_toward_zero(value: Column, divisor: int) -> Column:
    """Integral division truncating toward zero (SQL ``div``), exact for every BIGINT."""
    return F.call_function("div", value, F.lit(divisor))


def epoch_days_to_date(days: Column) -> Column:
    """Days since 1970-01-01 as a DATE; NULL for a count that no DATE can hold."""
    return F.date_from_unix_date(days.try_cast("int"))


def date_to_epoch_days(date: Column) -> Column:
    """A DATE as days since 1970-01-01."""
    return F.unix_date(date)


def epoch_micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch as a millisecond TIMESTAMP_NTZ.

    The microseconds are divided by 1000 with truncation toward zero, so -1500 gives
    1969-12-31 23:59:59.999 and 1 and 999 both give 1970-01-01 00:00:00.
    """
    return F.timestamp_add("MILLISECOND", div_toward_zero(micros.cast("long"), 1000), epoch_ntz())


def epoch_micros_to_exact_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch as a TIMESTAMP_NTZ, none of them cut off."""
    return F.timestamp_add("MICROSECOND", micros.cast("long"), epoch_ntz())


def timestamp_to_epoch_micros(ts: Column) -> Column:
    """A TIMESTAMP_NTZ as microseconds since 1970-01-01 00:00:00."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def truncate_to_millis(ts: Column) -> Column:
    """Cut a TIMESTAMP_NTZ to whole milliseconds, toward zero."""
    return epoch_micros_to_timestamp(timestamp_to_epoch_micros(ts))


def epoch_millis_to_utc_timestamp(millis: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC as a TIMESTAMP (an instant)."""
    return F.timestamp_millis(millis.cast("long"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))
