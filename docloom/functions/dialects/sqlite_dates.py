"""SQLite time values, modifiers and format codes. Times are UTC with millisecond precision; invalid input is null."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    current_timezone,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    lower,
    make_date,
    minute,
    pmod,
    regexp_extract,
    typeof,
    weekday,
    weekofyear,
    when,
    year,
)

from docloom.functions import dates
from docloom.functions.binding import bind_once
from docloom.functions.dialects.shared import Clock, utc_now
from docloom.functions.strings import format_general_number
from docloom.functions.typed import try_cast_to

_NUMBER_PATTERN = r"\A\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*\z"
_WRITTEN = (
    r"\A(?=\d)(?:(\d{4})-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])[\sT]*)?"
    r"(?:([01]\d|2[0-4]):([0-5]\d)(?::([0-5]\d(?:\.\d+)?))?\s*(?:[Zz]|([+-](?:0\d|1[0-4]):[0-5]\d))?)?\s*\z"
)
_MAX_JULIAN_DAY = 5373484.5
_DAYS_PER_UNIT = {"month": 30, "year": 365}

# Maps each strftime code to a Spark datetime pattern or a formatter function.
_FORMAT_CODES = {
    "%Y": "yyyy",
    "%G": dates.padded(dates.iso_year, 4),
    "%g": dates.padded(lambda ts: dates.iso_year(ts) % 100),
    "%m": "MM",
    "%U": dates.padded(dates.sundays_so_far),
    "%V": dates.padded(weekofyear),
    "%W": dates.padded(dates.mondays_so_far),
    "%d": "dd",
    "%e": dates.padded(dayofmonth, pad=" "),
    "%j": "DDD",
    "%u": lambda ts: weekday(ts) + 1,
    "%w": lambda ts: dayofweek(ts) - 1,
    "%H": "HH",
    "%k": dates.padded(hour, pad=" "),
    "%I": "hh",
    "%l": dates.padded(dates.clock_hour, pad=" "),
    "%M": "mm",
    "%S": "ss",
    "%f": "ss.SSS",
    "%p": "a",
    "%P": lambda ts: lower(dates.format_timestamp(ts, "a")),
    "%F": "yyyy-MM-dd",
    "%T": "HH:mm:ss",
    "%R": "HH:mm",
    "%s": lambda ts: floor(dates.epoch_seconds(ts)),
    "%J": lambda ts: format_general_number(
        floor(day := _julian_day(ts)) + F.round(day % 1, 9), "%.16g"
    ),
    "%%": lambda ts: lit("%"),
}


def strftime(
    template: str, value: Column | None = None, *modifiers: str, clock: Clock
) -> Column:
    if not set(re.findall("%.?", template)) <= set(_FORMAT_CODES):
        return lit(None).cast("string")
    codes = _FORMAT_CODES | (
        {"%s": _fractional_epoch_seconds} if _has_subsec_modifier(modifiers) else {}
    )
    return bind_once(
        _resolve_timestamp(value, modifiers, clock),
        lambda ts: dates.format_template(ts, template, codes),
    )


def with_time(
    date_part: str, value: Column | None = None, *modifiers: str, clock: Clock
) -> Column:
    return strftime(
        date_part + ("%R:%f" if _has_subsec_modifier(modifiers) else "%T"),
        value,
        *modifiers,
        clock=clock,
    )


def julianday(value: Column | None = None, *modifiers: str, clock: Clock) -> Column:
    return _julian_day(_resolve_timestamp(value, modifiers, clock))


def unixepoch(value: Column | None = None, *modifiers: str, clock: Clock) -> Column:
    seconds = _fractional_epoch_seconds(_resolve_timestamp(value, modifiers, clock))
    return (
        seconds.cast("double")
        if _has_subsec_modifier(modifiers)
        else floor(seconds).cast("bigint")
    )


def _has_subsec_modifier(modifiers: tuple[str, ...]) -> bool:
    return any(modifier.lower() in ("subsec", "subsecond") for modifier in modifiers)


def _fractional_epoch_seconds(moment: Column) -> Column:
    return dates.epoch_seconds(moment).cast("decimal(15, 3)")


def _julian_day(moment: Column) -> Column:
    return (
        (dates.epoch_seconds(moment) * 1000).cast("double")
        + dates.JULIAN_DAY_OF_EPOCH * 86_400_000
    ) / 86_400_000


def _resolve_timestamp(
    value: Column | None, modifiers: tuple[str, ...], clock: Clock
) -> Column:
    normalized = [modifier.lower() for modifier in modifiers]
    numeric_mode = (
        normalized.pop(0)
        if normalized and normalized[0] in ("unixepoch", "julianday", "auto")
        else None
    )
    now = utc_now(clock=clock)
    ts = (
        now
        if value is None
        else bind_once(
            value.cast("string"),
            partial(_parse_time_value, counting=numeric_mode, now=now),
        )
    )
    if value is not None and numeric_mode in (None, "auto"):
        ts = coalesce(_cast_temporal_value(value), ts)
    for modifier, next_modifier in zip(normalized, [*normalized[1:], None]):
        ts = bind_once(
            ts, _parse_modifier(modifier, keeps_month=next_modifier == "floor")
        )
    return bind_once(ts, lambda result: when(year(result) <= 9999, result))


def _cast_temporal_value(value: Column) -> Column:
    """Fast path of :func:`_parse_time_value` for ``date`` and ``timestamp_ntz``; return null for other types."""
    is_temporal = typeof(value).isin("date", "timestamp_ntz")

    def round_to_millis(ts: Column) -> Column:
        minutes = ((dayofmonth(ts) - 1) * 24 + hour(ts)) * 60 + minute(ts)
        seconds = F.date_part(lit("second"), ts).cast("double")
        return when(
            year(ts).between(1, 9999),
            _add_month_start_offset(dates.start_of("month", ts), minutes, seconds),
        )

    return when(
        is_temporal,
        bind_once(try_cast_to(value, lit("timestamp_ntz")), round_to_millis),
    )


def _add_month_start_offset(
    month_start: Column, minutes: Column, seconds: Column
) -> Column:
    return dates.add_units(
        "millisecond", floor((minutes * 60 + seconds) * 1000 + 0.5), month_start
    )


def _parse_time_value(text: Column, counting: str | None, now: Column) -> Column:
    """Parse a time value. ``counting`` selects Julian days or Unix time for numbers; the default date is 2000-01-01."""

    def extract_group(group: int, data_type: str, default: int = 0) -> Column:
        return coalesce(
            regexp_extract(text, _WRITTEN, group).try_cast(data_type),
            lit(default).cast(data_type),
        )

    number = when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    millis_from_julian = number * 86_400_000 - dates.JULIAN_DAY_OF_EPOCH * 86_400_000
    auto_millis = when(
        number.between(0, _MAX_JULIAN_DAY), millis_from_julian
    ).otherwise(number * 1000)
    epoch_millis = {"unixepoch": number * 1000, "auto": auto_millis}.get(
        counting, millis_from_julian
    )
    numeric_ts = when(
        (epoch_millis / 86_400_000 + dates.JULIAN_DAY_OF_EPOCH).between(
            0, _MAX_JULIAN_DAY
        ),
        dates.add_units(
            "millisecond", floor(epoch_millis + 0.5), expr("DATE '1970-01-01'")
        ),
    )
    if counting in ("unixepoch", "julianday"):
        return numeric_ts
    utc_offset = extract_group(7, "interval hour to minute").cast("int")
    minutes = (
        ((extract_group(3, "int", 1) - 1) * 24 + extract_group(4, "int")) * 60
        + extract_group(5, "int")
        - utc_offset
    )
    iso_ts = _add_month_start_offset(
        make_date(extract_group(1, "int", 2000), extract_group(2, "int", 1), lit(1)),
        minutes,
        extract_group(6, "double"),
    )
    return (
        when(lower(text) == "now", now)
        .when(text.rlike(_WRITTEN), iso_ts)
        .otherwise(numeric_ts)
    )


def _parse_modifier(modifier: str, keeps_month: bool) -> Callable[[Column], Column]:
    def make_shift(months: int, seconds: float) -> Callable[[Column], Column]:
        def shift(ts: Column) -> Column:
            # Days past the end of the target month overflow into the next month, unless the next modifier is "floor".
            anchor = ts if keeps_month else dates.start_of("month", ts)
            month_shifted = dates.add_units("month", lit(months), anchor) + (
                ts - anchor
            )
            return dates.add_units(
                "millisecond", lit(round(seconds * 1000)), month_shifted
            )

        return shift

    if unit_match := re.fullmatch(
        r"([-+]?\d+(?:\.\d*)?)\s+(year|month|day|hour|minute|second)s?", modifier
    ):
        amount, unit = float(unit_match[1]), unit_match[2]
        if unit in _DAYS_PER_UNIT:
            return make_shift(
                int(amount) * dates.MONTHS_PER_UNIT[unit],
                (amount - int(amount)) * _DAYS_PER_UNIT[unit] * 86_400,
            )
        return make_shift(0, amount * dates.MICROSECONDS_PER_UNIT[unit] / 1e6)
    interval_pattern = r"[-+]?(?=\d)(?:(?<=[-+])(\d{4})-(\d\d)-(\d\d) ?)?(?:(\d\d):(\d\d)(?::(\d\d(?:\.\d+)?))?)?"
    if interval_match := re.fullmatch(interval_pattern, modifier):
        sign = -1 if modifier.startswith("-") else 1
        years, months, days, hours, minutes, seconds = (
            sign * float(amount) for amount in interval_match.groups("0")
        )
        return make_shift(
            int(12 * years + months),
            ((days * 24 + hours) * 60 + minutes) * 60 + seconds,
        )
    match modifier.split(" "):
        case ["start", "of", "day" | "month" | "year" as unit]:
            return partial(dates.start_of, unit)
        case ["weekday", "0" | "1" | "2" | "3" | "4" | "5" | "6" as day]:
            return lambda ts: dates.add_units(
                "day", pmod(int(day) + 1 - dayofweek(ts), lit(7)), ts
            )
        case ["localtime"]:
            return partial(convert_timezone, lit("UTC"), current_timezone())
        case ["utc"]:
            return partial(convert_timezone, current_timezone(), lit("UTC"))
        case ["floor" | "ceiling" | "subsec" | "subsecond"]:
            return lambda ts: ts
    return lambda ts: lit(None).cast("timestamp_ntz")
