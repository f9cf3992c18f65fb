"""Date functions for ``timestamp_ntz`` values that are independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` first convert these values to the session time zone,
which shifts times that fall in a daylight saving gap. The functions here operate on wall-clock time instead.
"""

import re
from collections.abc import Callable, Mapping
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    datediff,
    dayofweek,
    dayofyear,
    expr,
    hour,
    isnotnull,
    lit,
    lpad,
    month,
    pmod,
    signum,
    timestamp_add,
    trunc,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from docloom.functions.literals import as_column

MONTHS_PER_UNIT = {"year": 12, "quarter": 3, "month": 1}
MICROSECONDS_PER_UNIT = {
    "week": 604_800_000_000,
    "day": 86_400_000_000,
    "hour": 3_600_000_000,
    "minute": 60_000_000,
    "second": 1_000_000,
    "millisecond": 1_000,
    "microsecond": 1,
}

JULIAN_DAY_OF_EPOCH = 2440587.5

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
_FIRST_SUNDAY = "TIMESTAMP_NTZ '1970-01-04'"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as an exact decimal, negative if ``end`` is before ``start``."""
    return (_to_timestamp_ntz(end) - _to_timestamp_ntz(start)).cast("decimal(18, 6)")


def epoch_seconds(moment: Column | str) -> Column:
    """Return the fractional seconds since the Unix epoch."""
    return seconds_between(expr(_EPOCH), moment)


def julian_day(seconds_since_epoch: Column) -> Column:
    """Convert epoch seconds to a fractional Julian day."""
    return seconds_since_epoch.cast("double") / 86_400 + JULIAN_DAY_OF_EPOCH


def date_of(moment: Column | str) -> Column:
    return as_column(moment).cast("date")


def time_of_day(moment: Column | str) -> Column:
    """Return the time since midnight as an interval."""
    return _to_timestamp_ntz(moment) - _to_timestamp_ntz(date_of(moment))


def replace_date(new_date: Column, moment: Column | str) -> Column:
    """Replace the date part of ``moment``, preserving its time of day."""
    return _to_timestamp_ntz(new_date) + time_of_day(moment)


def start_of(unit: str, moment: Column | str) -> Column:
    """Truncate a timestamp to the start of the year, quarter, month, week (Monday), day, hour, etc."""
    if _validate_unit(unit) in (*MONTHS_PER_UNIT, "week"):
        return _to_timestamp_ntz(trunc(date_of(moment), unit))
    midnight = _to_timestamp_ntz(date_of(moment))
    return timestamp_add(unit, diff_whole_units(unit, midnight, moment), midnight)


def seconds_into_month(moment: Column | str) -> Column:
    """Return the seconds elapsed since the start of the month."""
    return seconds_between(start_of("month", moment), moment)


def add_units(unit: str, amount: Column, moment: Column | str) -> Column:
    """Add ``amount`` units to a timestamp, clamping to the last day of the target month if necessary."""
    return timestamp_add(_validate_unit(unit), amount, _to_timestamp_ntz(moment))


def try_add_units(unit: str, amount: Column, moment: Column | str) -> Column:
    """Like :func:`add_units`, but return null for results outside years 1 to 9999. Fractional amounts are truncated."""
    units_per_year = (
        12 / MONTHS_PER_UNIT[unit]
        if _validate_unit(unit) in MONTHS_PER_UNIT
        else 366 * 86_400e6 / MICROSECONDS_PER_UNIT[unit]
    )
    int_amount = amount.try_cast("long")
    max_amount = int(10_000 * units_per_year)
    shifted = add_units(
        unit, when(int_amount.between(-max_amount, max_amount), int_amount), moment
    )
    return when(F.year(shifted).between(1, 9999), shifted)


def first_of_year(year: Column) -> Column:
    return try_make_timestamp_ntz(
        year.cast("int"), lit(1), lit(1), lit(0), lit(0), lit(0)
    )


def diff_whole_units(unit: str, start: Column | str, end: Column | str) -> Column:
    """Return the number of whole units between two timestamps, truncated toward zero."""
    if _validate_unit(unit) in MICROSECONDS_PER_UNIT:
        return _integer_divide(
            seconds_between(start, end) * 1_000_000, MICROSECONDS_PER_UNIT[unit]
        )
    months = count_unit_boundaries("month", start, end)
    month_offset_diff = seconds_into_month(end) - seconds_into_month(start)
    partial_month_adjustment = when(
        months * month_offset_diff < 0, signum(months).cast("int")
    ).otherwise(0)
    return _integer_divide(months - partial_month_adjustment, MONTHS_PER_UNIT[unit])


def count_unit_boundaries(unit: str, start: Column | str, end: Column | str) -> Column:
    """Count the unit boundaries crossed, so 23:00 to 01:00 counts as one day. Weeks start on Sunday here."""

    def to_unit_index(moment: Column | str) -> Column:
        if unit in MONTHS_PER_UNIT:
            return _integer_divide(
                F.year(moment) * 12 + month(moment) - 1, MONTHS_PER_UNIT[unit]
            )
        elapsed = (seconds_between(expr(_FIRST_SUNDAY), moment) * 1_000_000).cast(
            "bigint"
        )
        return _integer_divide(
            elapsed - pmod(elapsed, lit(MICROSECONDS_PER_UNIT[unit])),
            MICROSECONDS_PER_UNIT[unit],
        )

    return (
        datediff(end, start)
        if _validate_unit(unit) == "day"
        else to_unit_index(end) - to_unit_index(start)
    )


def format_timestamp(moment: Column | str, pattern: str) -> Column:
    """Format with a Spark datetime pattern. Time fields use a fixed date with no DST transition in any time zone."""
    date_part = date_of(moment)
    time_part = replace_date(expr("DATE '2001-01-10'"), moment)
    tokens = re.findall(r"(?:^|[A-Za-z])(?:[^A-Za-z']|'[^']*')*", pattern)
    runs = groupby(filter(None, tokens), lambda token: token[0] in "HhKkmsSa")
    return concat(
        *(
            date_format(time_part if is_time else date_part, "".join(run))
            for is_time, run in runs
        )
    )


def format_template(
    moment: Column, template: str, codes: Mapping[str, str | Callable[[Column], Column]]
) -> Column:
    """Format with a strftime-style template. Codes map to Spark patterns or functions; unknown codes drop the ``%``."""

    def format_code(code: str) -> Column:
        formatter = codes.get(code, lambda _: lit(code[1]))
        return (
            format_timestamp(moment, formatter)
            if isinstance(formatter, str)
            else formatter(moment).cast("string")
        )

    tokens = enumerate(re.split("(%.)", template, flags=re.DOTALL))
    return when(
        isnotnull(moment),
        concat(*(format_code(token) if i % 2 else lit(token) for i, token in tokens)),
    )


def padded(
    extract_field: Callable[[Column], Column], width: int = 2, pad: str = "0"
) -> Callable[[Column], Column]:
    """Return a formatter that left-pads a numeric timestamp field to a fixed width."""
    return lambda moment: lpad(extract_field(moment).cast("string"), width, pad)


def iso_year(moment: Column) -> Column:
    """Return the ISO week-numbering year."""
    return F.date_part(lit("yearofweek"), moment)


def sundays_so_far(moment: Column) -> Column:
    """Return the week of the year, where week 1 starts on the first Sunday."""
    return _integer_divide(dayofyear(moment) + 7 - dayofweek(moment), 7)


def mondays_so_far(moment: Column) -> Column:
    """Return the week of the year, where week 1 starts on the first Monday."""
    return _integer_divide(dayofyear(moment) + 6 - weekday(moment), 7)


def clock_hour(moment: Column) -> Column:
    """Return the hour in 12-hour format (1 to 12)."""
    return (hour(moment) + 11) % 12 + 1


def _to_timestamp_ntz(value: Column | str) -> Column:
    return as_column(value).cast("timestamp_ntz")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _validate_unit(unit: str) -> str:
    if unit not in MONTHS_PER_UNIT and unit not in MICROSECONDS_PER_UNIT:
        raise ValueError(f"unknown unit of time {unit!r}")
    return unit
