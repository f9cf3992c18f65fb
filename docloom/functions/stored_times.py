"""Parse timestamps from a dynamically typed database that stores them as strings or numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    floor,
    lit,
    make_date,
    substring,
    unix_date,
    when,
)

from docloom.functions import dates
from docloom.functions.numbers import NUMBER_PATTERN

_DATE_PATTERN = r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = (
    rf"{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?"
)
_WRITTEN = rf"\A(?:{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN})?|{_TIME_PATTERN})\z"

# Supported range in epoch seconds: Julian day 0 through the end of year 9999.
_FIRST_SECOND = -210_866_760_000
_LAST_SECOND = 253_402_300_799


def parse_epoch_seconds(value: Column, now: Column, is_unix_time: Column) -> Column:
    """Parse a stored value into whole epoch seconds (UTC), or null if it cannot be parsed.

    The format is inferred from the value: a date, a time with optional seconds, fraction and offset, both, "now", or a
    number. Missing fields default to 2000-01-01, midnight and UTC; days past the end of a month overflow into the next.
    Numbers are interpreted as Julian days, or as epoch seconds where ``is_unix_time`` is true.
    """
    text = value.cast("string")
    return (
        when(text.rlike(_WRITTEN), _text_to_epoch_seconds(text))
        .when(
            text.rlike(NUMBER_PATTERN),
            _number_to_epoch_seconds(text.try_cast("double"), is_unix_time),
        )
        .when(text == "now", floor(dates.epoch_seconds(now)).cast("long"))
    )


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    return dates.add_units("second", seconds, expr("DATE '1970-01-01'"))


def _text_to_epoch_seconds(text: Column) -> Column:
    """Parse a validated date/time string by fixed field positions, avoiding further regex matches."""
    normalized = when(
        substring(text, 3, 1) == ":", concat(lit("2000-01-01 "), text)
    ).otherwise(text)

    def parse_int(start: int, length: int = 2) -> Column:
        return coalesce(substring(normalized, start, length).try_cast("int"), lit(0))

    days = (
        unix_date(make_date(parse_int(1, 4), parse_int(6), lit(1))).cast("long")
        + parse_int(9)
        - 1
    )
    seconds = when(substring(normalized, 17, 1) == ":", parse_int(18)).otherwise(0)
    offset_sign = when(F.length(normalized) > 16, substring(normalized, -6, 1))
    offset_minutes = when(offset_sign == "+", 1).when(offset_sign == "-", -1).otherwise(
        0
    ) * (60 * parse_int(-5) + parse_int(-2))
    return (
        (days * 24 + parse_int(12)) * 60 + parse_int(15) - offset_minutes
    ) * 60 + seconds


def _number_to_epoch_seconds(number: Column, is_unix_time: Column) -> Column:
    # A Julian day stored as a double is accurate to the millisecond and may fall just below the intended second.
    seconds_from_julian = (number - dates.JULIAN_DAY_OF_EPOCH) * 86_400 + 0.0005
    seconds = when(is_unix_time, number).otherwise(seconds_from_julian)
    return when(
        (seconds >= _FIRST_SECOND) & (seconds < _LAST_SECOND + 1), floor(seconds)
    )
