"""SQL Server dialect: ``len`` ignores trailing spaces, ``concat`` skips nulls, and ``datediff`` counts boundaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    dayofmonth,
    dayofweek,
    dayofyear,
    ifnull,
    last_day,
    lit,
    month,
    regexp_extract,
    typeof,
    weekofyear,
    when,
    year,
)

from docloom.functions import dates, strings
from docloom.functions.dialects import shared

# Maps each date part to its space-separated abbreviations.
_DATEPART_ABBREVIATIONS = {
    "year": "yy yyyy",
    "quarter": "qq q",
    "month": "mm m",
    "dayofyear": "dy y",
    "day": "dd d",
    "week": "wk ww",
    "iso_week": "isowk isoww",
    "weekday": "dw w",
    "hour": "hh",
    "minute": "mi n",
    "second": "ss s",
    "millisecond": "ms",
    "microsecond": "mcs",
}
_DATEPART_BY_ABBREVIATION = {
    abbr: part
    for part, abbrs in _DATEPART_ABBREVIATIONS.items()
    for abbr in abbrs.split()
}

_DATE_FIELDS = shared.DATE_FIELDS | {
    "dayofyear": dayofyear,
    "week": lambda ts: (
        dates.count_unit_boundaries("week", dates.start_of("year", ts), ts) + 1
    ).cast("int"),
    "iso_week": weekofyear,
    "weekday": dayofweek,
    "millisecond": lambda ts: (shared.microseconds(ts) / 1000).cast("int"),
    "microsecond": shared.microseconds,
}


def _normalize_datepart(name: str) -> str:
    return _DATEPART_BY_ABBREVIATION.get(name.lower(), name.lower())


def _datepart_to_unit(name: str) -> str:
    return (
        "day"
        if _normalize_datepart(name) in ("dayofyear", "weekday")
        else _normalize_datepart(name)
    )


def _charindex(part: Column, text: Column, start: Column | None = None) -> Column:
    start_pos = None if start is None else when(start < 1, 1).otherwise(start)
    return shared.position(part, text, start_pos) * (part != "").cast("int")


def _power(base: Column, exponent: Column) -> Column:
    """Compute a power at the base type's scale: truncated for integers, rounded for decimals."""
    base_type = typeof(base)
    power = F.pow(base, exponent)
    scale = coalesce(
        regexp_extract(base_type, r"^decimal\(\d+,(\d+)", 1).try_cast("int"), lit(0)
    )
    rounded = when(base_type.endswith("int"), power - power % 1).when(
        base_type.startswith("decimal"), F.round(power, scale)
    )
    return when(F.abs(power) < float("inf"), rounded.otherwise(power))


def _datepart(part: str, moment: Column) -> Column:
    return shared.extract_date_field(_DATE_FIELDS, _normalize_datepart(part), moment)


def _dateadd(part: str, amount: Column, moment: Column) -> Column:
    return dates.try_add_units(_datepart_to_unit(part), amount, moment)


def _datediff(part: str, start: Column, end: Column) -> Column:
    return dates.count_unit_boundaries(_datepart_to_unit(part), start, end).try_cast(
        "int"
    )


def _eomonth(moment: Column, months: Column | int = 0) -> Column:
    return last_day(dates.try_add_units("month", lit(months), moment))


FUNCTIONS = shared.COMMON_SERVER_FUNCTIONS | {
    "len": strings.trimmed_length,
    "datalength": strings.utf16_bytes,
    "substring": shared.standard_substring,
    "charindex": _charindex,
    "concat": strings.concat_present,
    "concat_ws": lambda separator, *parts: shared.join_present(
        coalesce(separator, lit("")), *parts
    ),
    "left": shared.left,
    "right": shared.right,
    "replicate": lambda text, times: when(
        times >= 0, shared.BoundedStringFunctions(10**9).repeat(text, times)
    ),
    "isnull": ifnull,
    "power": _power,
    "ceiling": ceil,
    "getdate": shared.local_now,
    "sysdatetime": shared.local_now,
    "getutcdate": shared.utc_now,
    "sysutcdatetime": shared.utc_now,
    "datepart": _datepart,
    "dateadd": _dateadd,
    "datediff": _datediff,
    "year": year,
    "month": month,
    "day": dayofmonth,
    "eomonth": _eomonth,
}
