"""SQLite dialect: ASCII-only case conversion, dates stored as text, and null-propagating ``min`` and ``max``."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    concat,
    conv,
    format_string,
    greatest,
    ifnull,
    instr,
    isnotnull,
    isnull,
    least,
    left,
    lit,
    rand,
    regexp_extract,
    replace,
    typeof,
    when,
    xxhash64,
)

from docloom.functions import numbers, strings
from docloom.functions.dialects import shared, sqlite_dates

_FORMAT_SPECIFIER_PATTERN = re.compile(
    r"%([-+ 0#,]*)(\d*)(?:\.(\d+))?l*(.)|([^%]+)", re.DOTALL
)


def _substr(text: Column, start: Column, length: Column | None = None) -> Column:
    """Return a substring. A negative start counts from the end; a negative length selects characters before it."""
    start = numbers.to_clamped_int(start)
    length = None if length is None else numbers.to_clamped_int(length)
    end_pos = char_length(text) + 1
    start_pos = when(start < 0, end_pos + start).otherwise(start)
    if length is None:
        return strings.substring_between(text, start_pos, end_pos)
    lower_bound = when(length < 0, start_pos + length).otherwise(start_pos)
    return strings.substring_between(text, lower_bound, lower_bound + F.abs(length))


def _char(*codes: Column) -> Column:
    """Build a string from code points. Null is treated as 0, and invalid code points become U+FFFD."""
    characters = (strings.from_code_point(coalesce(code, lit(0))) for code in codes)
    return concat(
        *(
            coalesce(character, lit("\N{REPLACEMENT CHARACTER}"))
            for character in characters
        )
    )


def _typeof(value: Column) -> Column:
    spark_type = typeof(value)
    return (
        when(isnull(value), "null")
        .when(spark_type.rlike("^(boolean|(tiny|small|big)?int)$"), "integer")
        .when(spark_type.rlike("^(float|double|decimal)"), "real")
        .when(spark_type == "binary", "blob")
        .otherwise("text")
    )


def _hex(value: Column) -> Column:
    return coalesce(F.hex(value.cast("string")), lit(""))


def _quote(value: Column) -> Column:
    storage_class = _typeof(value)
    text = value.cast("string")
    return (
        when(storage_class.isin("integer", "real"), text)
        .when(storage_class == "blob", format_string("X'%s'", _hex(value)))
        .otherwise(strings.quote_sql_literal(text))
    )


def _printf(template: str, *values: Column) -> Column:
    """Format values, coercing each to its specifier's type. Null or missing values default to 0 or an empty string."""
    value_iter, segments = iter(values), []
    for (
        flags,
        width,
        precision,
        specifier,
        literal_text,
    ) in _FORMAT_SPECIFIER_PATTERN.findall(template):
        if literal_text or specifier == "%":
            segments.append(lit(literal_text or specifier))
        else:
            text = _format_value(
                next(value_iter, lit(None)), flags, width, precision, specifier
            )
            segments.append(
                format_string(f"%{'-' * ('-' in flags)}{width}s", text)
                if width
                else text
            )
    return concat(*segments)


def _format_value(
    value: Column, flags: str, width: str, precision: str, specifier: str
) -> Column:
    text = value.cast("string")
    if specifier in "szcqQw":
        truncated = (
            left(text, lit(int(precision or 1)))
            if precision or specifier == "c"
            else text
        )
        if specifier == "Q":
            return strings.quote_sql_literal(truncated)
        quote = {"q": "'", "w": '"'}.get(specifier, "")
        return coalesce(
            replace(truncated, lit(quote), lit(2 * quote)),
            lit("(NULL)" if quote else ""),
        )

    numeric_prefix = regexp_extract(
        text, r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", 0
    )
    as_double = coalesce(numeric_prefix.try_cast("double"), lit(0.0))
    as_long = coalesce(numeric_prefix.try_cast("bigint"), as_double.try_cast("bigint"))
    sign = "+" if "+" in flags else " " * (" " in flags)
    zero_padding = f"0{width}" if width and "0" in flags and "-" not in flags else ""
    if specifier in "diuxXo":
        int_flags = (
            f"{sign}{',' * (',' in flags)}"
            if specifier in "diu"
            else "#" * ("#" in flags)
        )
        padding = f"0{precision}" if int(precision or 0) else zero_padding
        formatted = format_string(
            f"%{int_flags}{padding}{'d' if specifier in 'iu' else specifier}", as_long
        )
        return (
            when(as_long < 0, conv(as_long.cast("string"), 10, 10)).otherwise(formatted)
            if specifier == "u"
            else formatted
        )
    if specifier in "feEgG":
        fmt = f"%{sign}{zero_padding}.{precision or 6}{specifier}"
        return (
            strings.format_general_number(as_double, fmt)
            if specifier in "gG"
            else format_string(fmt, as_double)
        )
    raise ValueError(f"the conversion %{specifier} is not supported")


def _round(number: Column, decimals: Column | int = 0) -> Column:
    scale = (
        when(decimals < 0, 0).otherwise(decimals)
        if isinstance(decimals, Column)
        else max(decimals, 0)
    )
    return numbers.round_half_away(number, scale).cast("double")


def _apply_if_not_null(
    extreme: Callable[..., Column], first: Column, second: Column
) -> Column:
    return when(isnotnull(first) & isnotnull(second), extreme(first, second))


FUNCTIONS = shared.COMMON_FUNCTIONS | {
    "length": F.length,
    "upper": strings.ascii_upper,
    "lower": strings.ascii_lower,
    "substr": _substr,
    "substring": _substr,
    "instr": instr,
    "printf": _printf,
    "char": _char,
    "unicode": strings.first_code_point,
    "hex": _hex,
    "quote": _quote,
    "zeroblob": lambda count: shared.BoundedStringFunctions(10**9)
    .repeat(lit("\0"), count)
    .cast("binary"),
    "typeof": _typeof,
    "ifnull": ifnull,
    "iif": shared.choose,
    "round": _round,
    "max": partial(_apply_if_not_null, greatest),
    "min": partial(_apply_if_not_null, least),
    "random": lambda: xxhash64(rand()),
    "date": partial(sqlite_dates.strftime, "%F"),
    "time": partial(sqlite_dates.with_time, ""),
    "datetime": partial(sqlite_dates.with_time, "%F "),
    "strftime": sqlite_dates.strftime,
    "julianday": sqlite_dates.julianday,
    "unixepoch": sqlite_dates.unixepoch,
}
