"""Durations and UTC date parts, computed from epoch offsets to ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    regexp_replace,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from saleclock.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_COMMON_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
_ISO_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal, avoiding the local time zone conversion of a Python datetime."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in fractional days, assuming 86,400 seconds per day."""
    return micros_between(start, end) / MICROS_PER_DAY


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_year(timestamp: ColumnOrName) -> Column:
    return year(utc_date(timestamp))


def utc_month(timestamp: ColumnOrName) -> Column:
    return month(utc_date(timestamp))


def utc_midnight(date: ColumnOrName) -> Column:
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def parse_utc_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd date as midnight UTC, or return null if it is invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), utc_midnight(text.try_cast("date")))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with an explicit UTC offset; return null for anything else.

    A plain cast assumes a time zone when the offset is missing. It also rejects compact formats,
    so those are normalized to the extended format first.
    """
    text = as_column(text)
    normalized = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7\\0$8"
    )
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return (
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds)
        .try_cast("timestamp")
    )
