"""MySQL ``CAST`` semantics: conversion depends on the source type and never fails on invalid values.

In numeric casts, strings are parsed from their numeric prefix (0 if there is none) and dates convert to their digits.
Out-of-range numbers are clamped to the target type's range. Invalid dates and times become null.
"""

import re
import sys
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rint,
    rpad,
    signum,
    substring,
    trim,
    typeof,
    when,
)

from docloom.functions import dates
from docloom.functions.binding import bind_once
from docloom.functions.typed import dispatch_by_type

_TARGET_TYPE_PATTERN = re.compile(
    r"([a-z]+)(?: int(?:eger)?)?\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?"
)
_LEADING_INTEGER_PATTERN = r"\A\s*([-+]?\d+)"
_LEADING_NUMBER_PATTERN = r"\A\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d{1,3})?)"
_COMPACT_TIMESTAMP_PATTERN = r"\A(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d(?:\.\d*)?)\z"
_DELIMITED_DATE_PATTERN = r"\A(\d{4})\p{Punct}(\d\d?)\p{Punct}(\d\d?)"

# MySQL TIME values range from -838:59:59 to 838:59:59.
_MAX_TIME_SECONDS = 3_020_399


def cast(value: Column, target: str) -> Column:
    type_match = _TARGET_TYPE_PATTERN.fullmatch(target.strip().lower())
    type_name, type_args = (
        (type_match[1], [int(arg) for arg in type_match.groups()[1:] if arg])
        if type_match
        else ("", [])
    )
    match type_name, type_args:
        case "signed", []:
            return _cast_to_decimal(
                value, 20, 0, Decimal(-(2**63)), Decimal(2**63 - 1), is_integer=True
            ).cast("long")
        case "unsigned", []:
            integer_value = _cast_to_decimal(
                value, 20, 0, Decimal(-(2**63)), Decimal(2**64 - 1), is_integer=True
            )
            return pmod(integer_value, lit(Decimal(2**64)))
        case "decimal", _:
            precision, scale = [*type_args, 0][:2] if type_args else (10, 0)
            return _cast_to_decimal(
                value,
                precision,
                scale,
                *(Decimal((sign, (9,) * precision, -scale)) for sign in (1, 0)),
            )
        case "double" | "real", []:
            return _cast_to_double(value)
        case "float", [] | [_]:
            float_value = _cast_to_double(value).cast("float")
            return (
                _cast_to_double(value)
                if type_args > [24]
                else when(F.abs(float_value) < float("inf"), float_value)
            )
        case "char" | "nchar", [] | [_]:
            return (
                substring(_cast_to_string(value), 1, *type_args)
                if type_args
                else _cast_to_string(value)
            )
        case "binary", [] | [_]:
            binary_value = _cast_to_string(value).cast("binary")
            return (
                rpad(binary_value, *type_args, lit(b"\0"))
                if type_args
                else binary_value
            )
        case "date", []:
            return dates.date_of(_cast_to_timestamp(value))
        case "datetime", [] | [0 | 1 | 2 | 3 | 4 | 5 | 6]:
            return bind_once(
                _cast_to_timestamp(value),
                lambda moment: dates.start_of("day", moment)
                + _seconds_to_interval(_seconds_since_midnight(moment), *type_args),
            )
        case "time", [] | [0 | 1 | 2 | 3 | 4 | 5 | 6]:
            return _seconds_to_interval(
                dispatch_by_type(
                    value,
                    moment=_seconds_since_midnight,
                    number=_parse_time_seconds,
                    text=_parse_time_seconds,
                ),
                *type_args,
            )
    raise ValueError(f"cannot cast to {target!r}")


def _cast_to_string(value: Column) -> Column:
    text = value.try_cast("string")
    return when(
        typeof(value) == "boolean", (text == "true").cast("int").cast("string")
    ).otherwise(text)


def _coerce_to_number(
    value: Column, convert: Callable[[Column], Column], is_integer: bool = False
) -> Column:
    """Apply ``convert`` to the numeric representation of a value.

    With ``is_integer``, doubles are rounded half to even and strings are truncated to their integer part.
    """

    def convert_string(text: Column) -> Column:
        numeric_prefix = regexp_extract(
            text, _LEADING_INTEGER_PATTERN if is_integer else _LEADING_NUMBER_PATTERN, 1
        )
        return convert(when(numeric_prefix == "", "0").otherwise(numeric_prefix))

    return dispatch_by_type(
        value,
        exact=convert,
        approximate=lambda number: convert(rint(number) if is_integer else number),
        text=convert_string,
        truth=lambda boolean: convert(boolean.cast("int")),
        day=lambda date: convert(dates.format_timestamp(date, "yyyyMMdd")),
        moment=lambda moment: bind_once(
            dates.format_timestamp(moment, "yyyyMMddHHmmss.SSSSSS"), convert
        ),
    )


def _cast_to_decimal(
    value: Column,
    precision: int,
    scale: int,
    lower_bound: Decimal,
    upper_bound: Decimal,
    is_integer: bool = False,
) -> Column:
    decimal_type = f"decimal({precision}, {scale})"
    min_value, max_value = (
        lit(bound).cast(decimal_type) for bound in (lower_bound, upper_bound)
    )

    def clamp(number: Column) -> Column:
        as_double = number.try_cast("double")
        as_decimal = coalesce(
            number.try_cast(decimal_type),
            when(as_double < 0, min_value).when(
                ~isnan(as_double) & (as_double > 0), max_value
            ),
        )
        return (
            when(as_decimal < min_value, min_value)
            .when(as_decimal > max_value, max_value)
            .otherwise(as_decimal)
        )

    return _coerce_to_number(value, clamp, is_integer)


def _cast_to_double(value: Column) -> Column:
    def clamp(number: Column) -> Column:
        as_double = number.try_cast("double")
        return when(
            F.abs(as_double) > sys.float_info.max,
            signum(as_double) * sys.float_info.max,
        ).otherwise(as_double)

    return _coerce_to_number(value, clamp)


def _cast_to_timestamp(value: Column) -> Column:
    def parse_timestamp(given: Column) -> Column:
        text = regexp_replace(
            trim(given.try_cast("string")), r"\A(\d{8})\z", "$1\\000000"
        )
        delimited = regexp_replace(
            text, _COMPACT_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
        )
        normalized = when(
            delimited.rlike(_DELIMITED_DATE_PATTERN),
            regexp_replace(delimited, _DELIMITED_DATE_PATTERN, "$1-$2-$3"),
        )
        return normalized.try_cast("timestamp_ntz")

    return dispatch_by_type(
        value,
        moment=lambda moment: moment.cast("timestamp_ntz"),
        exact=parse_timestamp,
        text=parse_timestamp,
    )


def _seconds_since_midnight(moment: Column) -> Column:
    return dates.time_of_day(moment).cast("decimal(18, 6)")


def _parse_time_seconds(given: Column) -> Column:
    """Parse ``[-][D ]H:MM[:SS]``, ``HHMMSS`` or the time portion of a full datetime into seconds."""
    text = trim(given.try_cast("string"))

    def parse_with_pattern(pattern: str) -> Column:
        sign, *parts = (regexp_extract(text, pattern, group) for group in range(1, 6))
        days, hours, minutes, seconds = (
            coalesce(part.try_cast("decimal(15, 6)"), lit(0)) for part in parts
        )
        total_seconds = ((days * 24 + hours) * 60 + minutes) * 60 + seconds
        clamped_seconds = least(total_seconds, lit(_MAX_TIME_SECONDS)).cast(
            "decimal(18, 6)"
        )
        is_valid_time = text.rlike(pattern) & (minutes < 60) & (seconds < 60)
        return when(
            is_valid_time,
            when(sign == "-", -clamped_seconds).otherwise(clamped_seconds),
        )

    return coalesce(
        parse_with_pattern(
            r"\A(-?)(?:(\d\d?) )?(\d{1,9}):(\d\d?)(?::(\d\d?(?:\.\d*)?))?\z"
        ),
        parse_with_pattern(
            r"\A(-?)()(\d{1,3}(?=\d{4}(?!\d))|)(\d\d?(?=\d\d(?!\d))|)(\d\d?(?:\.\d*)?)\z"
        ),
        _seconds_since_midnight(_cast_to_timestamp(text)),
    )


def _seconds_to_interval(seconds: Column, scale: int = 0) -> Column:
    return F.round(seconds, scale).cast("interval day to second")
