"""Strict parsers for values stored as strings. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    substring,
    timestamp_add,
    when,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?\z"
)


def parse_local_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and UTC offset as a local timestamp. The time defaults to midnight."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset of an ISO timestamp string in minutes: 0 for ``Z``, null if it has none."""
    suffix = substring(text, -6, 6)
    offset = when(
        suffix.rlike(_OFFSET_PATTERN),
        suffix.try_cast("interval hour to minute").cast("int"),
    )
    return when(
        isnotnull(parse_local_timestamp(text)),
        when(text.endswith("Z"), 0).otherwise(offset),
    )


def convert_to_utc(local_timestamp: Column, offset: Column) -> Column:
    """Convert a local timestamp to UTC using its offset in minutes. A null offset is treated as UTC."""
    return timestamp_add("minute", -coalesce(offset, lit(0)), local_timestamp)


def parse_digits(text: Column) -> Column:
    """Parse a string of up to 18 ASCII digits, which always fits in a ``bigint``."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
