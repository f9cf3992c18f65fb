"""PostgreSQL functions: negative lengths count from the opposite end, and ``age`` returns a calendar interval."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    ceil,
    char_length,
    date_part,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    greatest,
    instr,
    isnotnull,
    last_day,
    least,
    left,
    lit,
    make_dt_interval,
    nullif,
    pmod,
    position,
    right,
    struct,
    try_make_timestamp_ntz,
    try_mod,
    weekday,
    weekofyear,
    when,
)

from docloom.functions import dates, numbers, strings
from docloom.functions.binding import bind_once
from docloom.functions.dialects import shared


def _seconds(moment: Column) -> Column:
    return date_part(lit("second"), moment)


_DATE_FIELDS = shared.DATE_FIELDS | {
    "millennium": lambda moment: ceil(F.year(moment) / 1000),
    "century": lambda moment: ceil(F.year(moment) / 100),
    "decade": lambda moment: floor(F.year(moment) / 10),
    "isoyear": lambda moment: date_part(lit("yearofweek"), moment),
    "week": weekofyear,
    "doy": dayofyear,
    "dow": lambda moment: dayofweek(moment) - 1,
    "isodow": lambda moment: weekday(moment) + 1,
    "second": _seconds,
    "milliseconds": lambda moment: _seconds(moment) * 1_000,
    "microseconds": lambda moment: _seconds(moment) * 1_000_000,
    "epoch": dates.epoch_seconds,
    "julian": lambda moment: dates.julian_day(dates.epoch_seconds(moment)) + 0.5,
}

# Maps multi-year units to (length in years, start year offset). For example, centuries start in years ending in 01.
_MULTI_YEAR_UNITS = {"decade": (10, 0), "century": (100, 1), "millennium": (1000, 1)}

_STRING_FUNCTIONS = shared.BoundedStringFunctions(10**9)


def _resolve_substring_length(text: Column, count: Column) -> Column:
    return when(count < 0, char_length(text)).otherwise(0) + numbers.to_clamped_int(
        count
    )


def _date_part(field: str, moment: Column) -> Column:
    return shared.extract_date_field(_DATE_FIELDS, field, moment).cast("double")


def _date_trunc(field: str, moment: Column) -> Column:
    if (unit := field.lower().removesuffix("s")) not in _MULTI_YEAR_UNITS:
        return dates.start_of(unit, moment)
    years_per_unit, start_offset = _MULTI_YEAR_UNITS[unit]
    return dates.first_of_year(
        F.year(moment) - pmod(F.year(moment) - start_offset, lit(years_per_unit))
    )


def _make_date(year: Column, month: Column, day: Column) -> Column:
    date_parts = (
        nullif(year.try_cast("int"), lit(0)),
        month.try_cast("int"),
        day.try_cast("int"),
    )
    midnight = try_make_timestamp_ntz(*date_parts, *[lit(0)] * 3)
    return when(date_parts[0].between(-290_000, 290_000), dates.date_of(midnight))


def _make_time(hours: Column, minutes: Column, seconds: Column) -> Column:
    """Build a time between 00:00:00 and 24:00:00 inclusive. ``seconds`` may be 60 to allow for a leap second."""
    in_range = hours.between(0, 24) & minutes.between(0, 59) & seconds.between(0, 60)
    time = when(in_range, make_dt_interval(lit(0), hours, minutes, seconds))
    return when(time <= expr("INTERVAL 24 HOURS"), time)


def _age(moment: Column, since: Column | None = None, *, clock: shared.Clock) -> Column:
    """Return the interval between two timestamps as a struct of ``months``, ``days`` and ``seconds``.

    With one argument, return the interval from that timestamp to the current date.
    """
    if since is None:
        moment, since = shared.current_date(clock=clock).cast("timestamp_ntz"), moment
    earlier = least(moment, since)
    later = greatest(moment, since)
    sign = when(moment < since, -1).when(moment >= since, 1)

    def build_interval(offset_seconds: Column) -> Column:
        months = dates.count_unit_boundaries("month", earlier, later) - (
            offset_seconds < 0
        ).cast("int")
        # A partial month uses the length of the earlier timestamp's month.
        remaining_seconds = when(
            offset_seconds < 0, offset_seconds + dayofmonth(last_day(earlier)) * 86_400
        ).otherwise(offset_seconds)
        return struct(
            (sign * months).cast("int").alias("months"),
            (sign * floor(remaining_seconds.cast("long") / 86_400))
            .cast("int")
            .alias("days"),
            (
                sign
                * (
                    remaining_seconds
                    - floor(remaining_seconds.cast("long") / 86_400) * 86_400
                )
            )
            .cast("decimal(11, 6)")
            .alias("seconds"),
        )

    offset_seconds = dates.seconds_into_month(later) - dates.seconds_into_month(earlier)
    return when(isnotnull(sign), bind_once(offset_seconds, build_interval))


FUNCTIONS = shared.COMMON_SERVER_FUNCTIONS | {
    "char_length": char_length,
    "character_length": char_length,
    "length": char_length,
    "btrim": btrim,
    "substring": shared.standard_substring,
    "position": position,
    "strpos": instr,
    "concat": strings.concat_present,
    "concat_ws": shared.join_present,
    "left": lambda text, count: left(text, _resolve_substring_length(text, count)),
    "right": lambda text, count: right(text, _resolve_substring_length(text, count)),
    "repeat": _STRING_FUNCTIONS.repeat,
    "lpad": _STRING_FUNCTIONS.lpad,
    "rpad": _STRING_FUNCTIONS.rpad,
    "initcap": strings.capitalize_words,
    "ceil": ceil,
    "ceiling": ceil,
    "mod": try_mod,
    "trunc": numbers.round_toward_zero,
    "now": shared.instant,
    "current_timestamp": shared.instant,
    "current_date": shared.current_date,
    "current_time": shared.current_time,
    "date_trunc": _date_trunc,
    "date_part": _date_part,
    "extract": _date_part,
    "age": _age,
    "make_date": _make_date,
    "make_time": _make_time,
}
