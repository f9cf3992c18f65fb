"""Oracle functions: empty strings are null, dates include a time, and month arithmetic preserves month ends."""

from collections.abc import Callable
from contextlib import suppress
from decimal import Decimal, InvalidOperation
from functools import partial, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    char_length,
    coalesce,
    dayofmonth,
    dayofweek,
    dayofyear,
    greatest,
    last_day,
    lit,
    nanvl,
    nullif,
    nvl,
    nvl2,
    regexp_replace,
    replace,
    reverse,
    substring,
    try_mod,
    typeof,
    upper,
    weekofyear,
    when,
    year,
)

from docloom.functions import dates, numbers, strings
from docloom.functions.binding import bind_once
from docloom.functions.dialects import oracle_dates, shared
from docloom.functions.dialects.oracle_numbers import parse_number_model
from docloom.functions.typed import dispatch_by_type, try_cast_to

_STRING_FUNCTIONS = shared.BoundedStringFunctions(32_767)


def _empty_to_null(value: Column) -> Column:
    """Convert empty strings to null, as Oracle does. Accepts a column of any type."""
    return when(value.cast("string") != "", value)


def _with_empty_as_null(function: Callable[..., Column]) -> Callable[..., Column]:
    @wraps(function)
    def wrapper(*args: Column | int | str) -> Column:
        return _empty_to_null(
            function(
                *(
                    _empty_to_null(arg) if isinstance(arg, Column) else arg
                    for arg in args
                )
            )
        )

    return wrapper


def _substr(text: Column, start: Column, length: Column | None = None) -> Column:
    return shared.substring_from_either_end(
        text, when(start == 0, 1).otherwise(start), length
    )


def _replace(text: Column, search: Column, replacement: Column) -> Column:
    return replace(text, coalesce(search, lit("")), coalesce(replacement, lit("")))


def _instr(
    text: Column, part: Column, start: Column | int = 1, occurrence: Column | int = 1
) -> Column:
    """Return the position of the nth occurrence. A negative ``start`` counts from the end and searches backward."""
    start = numbers.to_clamped_int(start)
    occurrence = (
        occurrence
        if isinstance(occurrence, int)
        else numbers.to_clamped_int(occurrence)
    )
    reversed_start = greatest(1 - start - char_length(part), lit(1))
    reversed_position = strings.find_nth_occurrence(
        reverse(text), reverse(part), occurrence, reversed_start
    )
    backward_result = when(
        reversed_position > 0,
        char_length(text) - char_length(part) - reversed_position + 2,
    ).otherwise(reversed_position)
    return when(lit(start) < 0, backward_result).otherwise(
        strings.find_nth_occurrence(text, part, occurrence, start)
    )


def _decode(value: Column, *choices: Column) -> Column:
    """Match ``value`` against search/result pairs, followed by an optional default, using null-safe equality."""
    result = choices[-1] if len(choices) % 2 else lit(None)
    for search, match_result in reversed(list(zip(choices[::2], choices[1::2]))):
        result = when(value.eqNullSafe(search), match_result).otherwise(result)
    return result


def _subtract_days(days: Callable[[Column], Column], moment: Column) -> Column:
    return dates.add_units("day", -days(moment), dates.date_of(moment))


# Maps TRUNC format models to functions that return the start of the corresponding period.
_PERIOD_STARTS = {
    "CC SCC": lambda moment: dates.first_of_year(
        year(moment) - (year(moment) - 1) % 100
    ),
    "SYYYY YYYY SYEAR YEAR YYY YY Y": partial(dates.start_of, "year"),
    "IYYY IYY IY I": partial(
        _subtract_days, lambda moment: 7 * (weekofyear(moment) - 1) + F.weekday(moment)
    ),
    "Q": partial(dates.start_of, "quarter"),
    "MONTH MON MM RM": partial(dates.start_of, "month"),
    "WW": partial(_subtract_days, lambda moment: (dayofyear(moment) - 1) % 7),
    "IW": partial(dates.start_of, "week"),
    "W": partial(_subtract_days, lambda moment: (dayofmonth(moment) - 1) % 7),
    "DAY DY D": partial(_subtract_days, lambda moment: dayofweek(moment) - 1),
    "DDD DD J": partial(dates.start_of, "day"),
    "HH HH12 HH24": partial(dates.start_of, "hour"),
    "MI": partial(dates.start_of, "minute"),
}
_TRUNC_MODELS = {
    model: truncate
    for models, truncate in _PERIOD_STARTS.items()
    for model in models.split()
}


def _trunc(value: Column, to: Column | int | str | None = None) -> Column:
    """Truncate a number to a scale (default 0) or a date to a format model's unit (default day)."""
    if to is None:
        truncated = dispatch_by_type(
            value,
            exact=lambda number: numbers.truncate(number).cast("variant"),
            approximate=lambda number: nanvl(number - number % 1, number).cast(
                "variant"
            ),
            moment=lambda moment: dates.date_of(moment).cast("variant"),
        )
        return try_cast_to(
            truncated, replace(typeof(value), lit("void"), lit("double"))
        )
    if not isinstance(to, str):
        return numbers.round_toward_zero(value, to)
    if to.upper() not in _TRUNC_MODELS:
        raise ValueError(f"a date cannot be truncated to {to!r}")
    return _TRUNC_MODELS[to.upper()](value)


def _is_last_day(moment: Column) -> Column:
    return dates.date_of(moment) == last_day(moment)


def _add_months(moment: Column, months: Column) -> Column:
    shifted_date = dates.date_of(dates.try_add_units("month", months, moment))
    return dates.replace_date(
        when(_is_last_day(moment), last_day(shifted_date)).otherwise(shifted_date),
        moment,
    )


def _months_between(later: Column, earlier: Column) -> Column:
    """Return the number of months between two dates.

    The result is a whole number if both fall on the same day of the month or both are month ends. Otherwise the
    fractional part is based on a 31-day month.
    """
    is_whole_months = (dayofmonth(later) == dayofmonth(earlier)) | (
        _is_last_day(later) & _is_last_day(earlier)
    )
    offset_seconds = (
        dates.seconds_into_month(later) - dates.seconds_into_month(earlier)
    ).cast("double")
    fraction = when(is_whole_months, 0.0).otherwise(offset_seconds / (31 * 86_400))
    return dates.count_unit_boundaries("month", earlier, later) + fraction


def _next_day(moment: Column, weekday: Column) -> Column:
    """Return the next date that falls on ``weekday``, which is matched on its first three letters only."""
    abbreviation = upper(substring(weekday, 1, 3))
    valid_weekday = when(
        abbreviation.isin("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"), abbreviation
    )
    return dates.replace_date(call_function("next_day", moment, valid_weekday), moment)


def _sysdate(*, clock: shared.Clock) -> Column:
    return dates.start_of("second", shared.local_now(clock=clock))


def _extract(field: str, moment: Column) -> Column:
    return shared.extract_date_field(shared.DATE_FIELDS, field, moment)


def _to_char(value: Column, model: str | None = None) -> Column:
    """Format a number or date using a format model of the matching type.

    Strings are coerced to the type the model expects. A type mismatch returns null.
    """
    if model is None or model.upper() in ("TM", "TM9"):
        # Strip trailing fractional zeros and the leading zero before the decimal point.
        text = value.try_cast("string")
        trimmed = regexp_replace(
            regexp_replace(text, r"(\.\d*[1-9])0*$|\.0*$", "$1"), r"^(-?)0\.", "$1."
        )
        return _empty_to_null(
            when(typeof(value).rlike("^(decimal|double|float)"), trimmed).otherwise(
                text
            )
        )
    if number_model := parse_number_model(model):
        return number_model.write(value)
    timestamp = dispatch_by_type(
        value,
        **dict.fromkeys(
            ("moment", "text"), lambda column: column.try_cast("timestamp_ntz")
        ),
    )
    return bind_once(
        timestamp,
        lambda bound_timestamp: _empty_to_null(
            oracle_dates.format_datetime(bound_timestamp, model)
        ),
    )


def _to_number(
    text: Column | int | str | None,
    model: str | None = None,
    scale: int = numbers.DEFAULT_SCALE,
) -> Column:
    """Parse a decimal, using the model's scale if given. Otherwise a literal keeps its own and a column uses ``scale``.

    Values are never rounded: those that need a larger scale return null, as do those that cannot be parsed.
    """
    if model is not None:
        if not (number_model := parse_number_model(model)):
            raise ValueError(f"{model!r} is no number format model")
        return number_model.read(lit(text).cast("string"))
    if isinstance(text, str | int):
        with suppress(InvalidOperation, TypeError):
            scale = min(
                max(-Decimal(text).as_tuple().exponent, 0), numbers.MAX_PRECISION
            )
    return numbers.to_exact_decimal(lit(text), scale)


_TEXT_FUNCTIONS = {
    **{
        name: shared.COMMON_SERVER_FUNCTIONS[name]
        for name in ("upper", "lower", "ltrim", "rtrim", "trim", "reverse")
    },
    "length": char_length,
    "substr": _substr,
    "replace": _replace,
    "instr": _instr,
    "concat": strings.concat_present,
    "lpad": _STRING_FUNCTIONS.lpad,
    "rpad": _STRING_FUNCTIONS.rpad,
    "initcap": strings.capitalize_words,
    "translate": lambda text, from_chars, to_chars: call_function(
        "translate", text, from_chars, to_chars
    ),
    "ascii": strings.first_code_point,
    "nvl": nvl,
    "nvl2": nvl2,
    "coalesce": coalesce,
    "nullif": nullif,
    "decode": _decode,
}

FUNCTIONS = shared.COMMON_SERVER_FUNCTIONS | {
    **{
        name: _with_empty_as_null(function)
        for name, function in _TEXT_FUNCTIONS.items()
    },
    "chr": strings.from_code_point,
    "ceil": ceil,
    "mod": lambda number, divisor: when(divisor == 0, number).otherwise(
        try_mod(number, divisor)
    ),
    "trunc": _trunc,
    "sysdate": _sysdate,
    "current_date": _sysdate,
    "systimestamp": shared.instant,
    "current_timestamp": shared.instant,
    "extract": _extract,
    "add_months": _add_months,
    "months_between": _months_between,
    "next_day": _next_day,
    "last_day": lambda moment: dates.replace_date(last_day(moment), moment),
    "to_char": _to_char,
    "to_date": oracle_dates.to_date,
    "to_number": _to_number,
}
