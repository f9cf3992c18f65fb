"""Formatting and parsing with Oracle datetime format models."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    concat,
    dayofmonth,
    dayofweek,
    dayofyear,
    initcap,
    isnotnull,
    length,
    lit,
    lower,
    minute,
    nullif,
    quarter,
    regexp_extract,
    rpad,
    second,
    try_make_timestamp_ntz,
    unix_date,
    upper,
    weekofyear,
    when,
)

from docloom.functions import dates
from docloom.functions.dialects.shared import Clock, current_date

# Maps numeric format elements to (width, extractor function).
_NUMERIC_ELEMENTS = {
    "YYYY": (4, F.year),
    "RRRR": (4, F.year),
    "IYYY": (4, dates.iso_year),
    "YY": (2, lambda timestamp: F.year(timestamp) % 100),
    "RR": (2, lambda timestamp: F.year(timestamp) % 100),
    "Q": (1, quarter),
    "MM": (2, F.month),
    "WW": (2, lambda timestamp: ceil(dayofyear(timestamp) / 7)),
    "IW": (2, weekofyear),
    "W": (1, lambda timestamp: ceil(dayofmonth(timestamp) / 7)),
    "DDD": (3, dayofyear),
    "DD": (2, dayofmonth),
    "D": (1, dayofweek),
    "J": (7, lambda timestamp: unix_date(dates.date_of(timestamp)) + 2440588),
    "HH24": (2, F.hour),
    "HH12": (2, dates.clock_hour),
    "HH": (2, dates.clock_hour),
    "MI": (2, minute),
    "SS": (2, second),
    "SSSSS": (5, lambda timestamp: dates.time_of_day(timestamp).cast("int")),
}
# Maps text format elements to (width, Spark datetime pattern).
_TEXT_ELEMENTS = {
    "MONTH": (9, "MMMM"),
    "MON": (3, "MMM"),
    "DAY": (9, "EEEE"),
    "DY": (3, "EEE"),
    "AM": (2, "a"),
    "PM": (2, "a"),
}
_MONTH_NAMES = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
_OUTPUT_ONLY_ELEMENTS = ("IYYY", "Q", "WW", "IW", "W", "J")

_ELEMENT_PATTERN = re.compile(
    f'({"|".join(sorted([*_NUMERIC_ELEMENTS, *_TEXT_ELEMENTS], key=len, reverse=True))}|FF[1-9]?|FM)|"([^"]*)"|([^A-Z"]+)|(.)',
    re.IGNORECASE | re.ASCII,
)


def format_datetime(timestamp: Column, model: str) -> Column:
    """Format a timestamp. Text elements follow the capitalization used in the model, and each ``FM`` toggles padding."""
    parts, is_padded = [], True
    for element, literal in _tokenize_format_model(model):
        name = element.upper()
        if name in _NUMERIC_ELEMENTS:
            width, extractor = _NUMERIC_ELEMENTS[name]
            parts.append(
                dates.padded(extractor, width)(timestamp)
                if is_padded
                else extractor(timestamp).cast("string")
            )
        elif name in _TEXT_ELEMENTS:
            width, pattern = _TEXT_ELEMENTS[name]
            apply_case = (
                lower
                if element[0].islower()
                else initcap if element[1].islower() else upper
            )
            formatted = apply_case(dates.format_timestamp(timestamp, pattern))
            parts.append(rpad(formatted, width, " ") if is_padded else formatted)
        elif name.startswith("FF"):
            parts.append(dates.format_timestamp(timestamp, "S" * int(name[2:] or 6)))
        else:
            is_padded ^= name == "FM"
            parts.append(when(isnotnull(timestamp), literal))
    return concat(*parts)


def to_date(text: Column, model: str = "DD-MON-RR", *, clock: Clock) -> Column:
    """Parse a date string using Oracle's lenient rules.

    Leading zeros, punctuation and trailing time fields are optional, and months may be given by name. Fields missing
    from the model default to midnight on the first day of the current month.
    """
    month_names = [*_MONTH_NAMES, *(month[:3] for month in _MONTH_NAMES)]
    group_names, regex_parts = [], []
    for element, literal in _tokenize_format_model(model):
        name = {"MONTH": "MM", "MON": "MM", "HH12": "HH", "PM": "AM"}.get(
            element.upper(), element.upper()
        )
        if name in _OUTPUT_ONLY_ELEMENTS:
            raise ValueError(f"the date format element {element!r} cannot be read")
        if name in ("", "FM"):
            regex_parts += re.findall("[A-Za-z0-9]+", literal)
            continue
        element_regex = (
            rf"\d{{1,{_NUMERIC_ELEMENTS[name][0]}}}+"
            if name in _NUMERIC_ELEMENTS
            else "[AP]M" if name == "AM" else "[A-Z]+|[0-9]+"
        )
        fallback_regex = (
            "|".join(month_names)
            if name == "MM"
            else r"\z" if re.match("HH|MI|SS|FF|AM", name) else element_regex
        )
        group_names.append(name)
        regex_parts.append(f"({element_regex}|{fallback_regex})")
    pattern = "[^A-Z0-9]*".join([r"(?i)\A", *regex_parts, r"\z"])

    def extract_string(name: str) -> Column:
        return (
            upper(regexp_extract(text, pattern, group_names.index(name) + 1))
            if name in group_names
            else lit("")
        )

    def extract_int(name: str, default: int | None = None) -> Column:
        return coalesce(extract_string(name).try_cast("int"), lit(default))

    today = current_date(clock=clock)
    current_year = F.year(today)
    two_digit_year = coalesce(
        extract_int("RR"),
        when(length(extract_string("RRRR")) <= 2, extract_int("RRRR")),
    )
    rr_year = (
        current_year + 50 - (current_year + 50) % 100 + (two_digit_year + 50) % 100 - 50
    )
    year = coalesce(
        extract_int("YYYY"),
        current_year - current_year % 100 + extract_int("YY"),
        rr_year,
        extract_int("RRRR"),
        current_year,
    )
    month_from_name = (
        nullif(array_position(lit(month_names), extract_string("MM")), lit(0)) - 1
    ) % 12 + 1
    month = coalesce(
        extract_int("MM"),
        month_from_name.cast("int"),
        lit(1) if "DDD" in group_names else F.month(today),
    )
    hour = coalesce(
        extract_int("HH24"),
        extract_int("HH", 12) % 12 + 12 * (extract_string("AM") == "PM").cast("int"),
    )
    timestamp = try_make_timestamp_ntz(
        year,
        month,
        extract_int("DD", 1),
        hour,
        extract_int("MI", 0),
        extract_int("SS", 0),
    )
    timestamp = dates.add_units(
        "second",
        (extract_int("DDD", 1) - 1) * 86_400 + extract_int("SSSSS", 0),
        timestamp,
    )
    in_range = (
        extract_int("HH", 12).between(1, 12)
        & (extract_int("SS", 0) < 60)
        & (extract_int("SSSSS", 0) < 86_400)
    )
    return when(text.rlike(pattern) & in_range & (F.year(timestamp) == year), timestamp)


def _tokenize_format_model(model: str) -> list[tuple[str, str]]:
    """Split a format model into (element, literal) pairs, where one item of each pair is empty."""
    matches = _ELEMENT_PATTERN.findall(model)
    if unsupported := "".join(char for *_, char in matches):
        raise ValueError(
            f"{unsupported!r} in the date format {model!r} is not supported"
        )
    return [(element, quoted + unquoted) for element, quoted, unquoted, _ in matches]
