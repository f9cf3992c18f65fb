"""MySQL functions: ``LENGTH`` counts bytes, ``CONCAT`` propagates nulls, and casts parse the longest valid prefix."""

import re
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    char_length,
    concat,
    conv,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    floor,
    ifnull,
    instr,
    last_day,
    lit,
    octet_length,
    position,
    rand,
    substring,
    try_mod,
    try_validate_utf8,
    unhex,
    weekday,
    weekofyear,
    when,
    year,
)

from docloom.functions import dates, numbers
from docloom.functions.dialects import shared
from docloom.functions.dialects.mysql_casts import cast


def _format_ordinal_day(moment: Column) -> Column:
    day = dayofmonth(moment)
    suffix = (
        when(day.isin(1, 21, 31), "st")
        .when(day.isin(2, 22), "nd")
        .when(day.isin(3, 23), "rd")
        .otherwise("th")
    )
    return concat(day.cast("string"), suffix)


def _sunday_week_start(moment: Column) -> Column:
    return date_sub(moment, dayofweek(moment) - 1)


# DATE_FORMAT specifiers, mapped to Spark datetime patterns or formatter functions.
_FORMAT_CODES = {
    "%Y": "yyyy",
    "%y": "yy",
    "%X": dates.padded(lambda moment: year(_sunday_week_start(moment)), 4),
    "%x": dates.padded(dates.iso_year, 4),
    "%M": "MMMM",
    "%b": "MMM",
    "%m": "MM",
    "%c": "M",
    "%U": dates.padded(dates.sundays_so_far),
    "%u": dates.padded(
        lambda moment: floor((dayofyear(moment) - weekday(moment) + 9) / 7)
    ),
    "%V": dates.padded(lambda moment: dates.sundays_so_far(_sunday_week_start(moment))),
    "%v": dates.padded(weekofyear),
    "%D": _format_ordinal_day,
    "%d": "dd",
    "%e": "d",
    "%j": "DDD",
    "%W": "EEEE",
    "%a": "EEE",
    "%w": lambda moment: dayofweek(moment) - 1,
    "%H": "HH",
    "%k": "H",
    "%h": "hh",
    "%I": "hh",
    "%l": "h",
    "%i": "mm",
    "%S": "ss",
    "%s": "ss",
    "%f": "SSSSSS",
    "%p": "a",
    "%T": "HH:mm:ss",
    "%r": "hh:mm:ss a",
}

# Ordered fields that a compound unit such as DAY_MINUTE can span, with their widths in digits.
_FIELD_DIGITS = {
    "year": 4,
    "month": 2,
    "day": 2,
    "hour": 2,
    "minute": 2,
    "second": 2,
    "microsecond": 6,
}
_DATE_FIELDS = shared.DATE_FIELDS | {
    "microsecond": shared.microseconds,
    "week": dates.sundays_so_far,
}

# MySQL's default max_allowed_packet. String functions return null for results above this size.
_STRING_FUNCTIONS = shared.BoundedStringFunctions(2**26)


def _split_compound_unit(unit: str) -> list[str]:
    """Return the fields spanned by a compound unit, or a single-element list for a simple unit."""
    names, (first, _, last) = list(_FIELD_DIGITS), unit.lower().partition("_")
    if not last:
        return [first]
    fields = (
        names[names.index(first) : names.index(last) + 1]
        if {first, last} <= set(names)
        else []
    )
    if len(fields) < 2 or {"month", "day"} <= set(fields):
        raise ValueError(f"unknown unit of time {unit!r}")
    return fields


def _apply_interval(moment: Column, interval: str, sign: int) -> Column:
    """Add or subtract an interval. Any punctuation delimits compound values; omitted fields are the leading ones."""
    match = re.fullmatch(
        r"(?:interval\s+)?(['\"]?)\s*([-+]?)(\.?\d.*?)\s*\1\s+([a-z_]+)",
        interval.strip().lower(),
    )
    amounts, fields = (
        (re.findall(r"\d+", match[3]), _split_compound_unit(match[4]))
        if match
        else ([], [])
    )
    if (
        not match
        or len(amounts) > max(len(fields), 2)
        or (len(fields) == 1 and not re.fullmatch(r"[\d.]+", match[3]))
    ):
        raise ValueError(f"unreadable interval {interval!r}")
    if fields == ["second"]:
        unit = "microsecond"
        amount = int(Decimal(match[3]) * 1_000_000)
    elif len(fields) == 1:
        unit = fields[0]
        amount = int(
            Decimal(match[3]).to_integral_value(
                ROUND_DOWN if match[1] else ROUND_HALF_UP
            )
        )
    else:
        unit, multipliers = (
            ("month", dates.MONTHS_PER_UNIT)
            if "month" in fields
            else ("microsecond", dates.MICROSECONDS_PER_UNIT)
        )
        amounts[-1] = (
            amounts[-1].ljust(6, "0") if fields[-1] == "microsecond" else amounts[-1]
        )
        amount = sum(
            int(part) * multipliers[field]
            for part, field in zip(reversed(amounts), reversed(fields))
        )
    return dates.try_add_units(
        unit, lit(Decimal(-amount if match[2] == "-" else amount) * sign), moment
    )


def _date_add(moment: Column, interval: str) -> Column:
    return _apply_interval(moment, interval, 1)


def _date_sub(moment: Column, interval: str) -> Column:
    return _apply_interval(moment, interval, -1)


def _extract(field: str, moment: Column) -> Column:
    """Extract a datetime field. For a compound unit, concatenate the digits of its fields into one number."""

    def append_field(acc: Column, field_name: str) -> Column:
        return acc.cast("long") * 10 ** _FIELD_DIGITS[field_name] + _DATE_FIELDS[
            field_name
        ](moment)

    first, *rest = _split_compound_unit(field)
    return reduce(
        append_field, rest, shared.extract_date_field(_DATE_FIELDS, first, moment)
    )


def _timestampdiff(unit: str, start: Column, end: Column) -> Column:
    return dates.diff_whole_units(unit.lower(), start, end)


def _date_format(moment: Column, template: str) -> Column:
    return dates.format_template(moment, template, _FORMAT_CODES)


def _first_byte(text: Column) -> Column:
    return conv(
        concat(lit("0"), substring(F.hex(substring(text, 1, 1)), 1, 2)), 16, 10
    ).cast("int")


FUNCTIONS = shared.COMMON_SERVER_FUNCTIONS | {
    "char_length": char_length,
    "character_length": char_length,
    "length": octet_length,
    "substring": shared.substring_from_either_end,
    "substr": shared.substring_from_either_end,
    "mid": shared.substring_from_either_end,
    "instr": instr,
    "locate": shared.position,
    "position": position,
    "concat": concat,
    "concat_ws": shared.join_present,
    "left": shared.left,
    "right": shared.right,
    "repeat": _STRING_FUNCTIONS.repeat,
    "lpad": lambda text, length, pad: when(
        length >= 0, _STRING_FUNCTIONS.lpad(text, length, pad)
    ),
    "rpad": lambda text, length, pad: when(
        length >= 0, _STRING_FUNCTIONS.rpad(text, length, pad)
    ),
    "space": lambda count: _STRING_FUNCTIONS.repeat(lit(" "), count),
    "ascii": _first_byte,
    "char": lambda code: try_validate_utf8(unhex(F.hex(code)).cast("string")),
    "ifnull": ifnull,
    "if": shared.choose,
    "ceil": ceil,
    "ceiling": ceil,
    "pow": F.pow,
    "mod": try_mod,
    "truncate": numbers.round_toward_zero,
    "rand": lambda seed=None: (
        rand() if seed is None else numbers.deterministic_uniform(0, seed)
    ),
    "now": shared.local_now,
    "sysdate": shared.local_now,
    "current_timestamp": shared.local_now,
    "curdate": shared.current_date,
    "current_date": shared.current_date,
    "curtime": shared.current_time,
    "current_time": shared.current_time,
    "extract": _extract,
    **shared.DATE_FIELDS,
    "dayofweek": dayofweek,
    "dayofyear": dayofyear,
    "date_add": _date_add,
    "date_sub": _date_sub,
    "datediff": datediff,
    "timestampdiff": _timestampdiff,
    "date_format": _date_format,
    "last_day": last_day,
    "cast": cast,
    "convert": cast,
}
