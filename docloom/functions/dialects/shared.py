"""What several dialects have in common."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    char_length,
    coalesce,
    convert_timezone,
    current_timestamp,
    date_part,
    dayofmonth,
    floor,
    hour,
    lit,
    localtimestamp,
    lower,
    ltrim,
    minute,
    month,
    nullif,
    octet_length,
    quarter,
    replace,
    reverse,
    rtrim,
    second,
    substr,
    trim,
    upper,
    when,
    year,
)

from docloom.functions import dates, numbers, strings
from docloom.functions.literals import literal
from docloom.functions.numbers import to_clamped_int

DATE_FIELDS = {
    "year": year,
    "quarter": quarter,
    "month": month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "second": second,
}


@dataclass(frozen=True)
class Clock:
    """The session's clock, or that of a server in UTC that has stopped at ``as_of``."""

    as_of: datetime | None = None


def instant(*, clock: Clock) -> Column:
    return (
        literal(clock.as_of.replace(tzinfo=UTC)) if clock.as_of else current_timestamp()
    )


def local_now(*, clock: Clock) -> Column:
    return literal(clock.as_of) if clock.as_of else localtimestamp()


def utc_now(*, clock: Clock) -> Column:
    return (
        literal(clock.as_of)
        if clock.as_of
        else convert_timezone(None, lit("UTC"), localtimestamp())
    )


def current_date(*, clock: Clock) -> Column:
    return dates.date_of(local_now(clock=clock))


def current_time(*, clock: Clock) -> Column:
    return dates.time_of_day(local_now(clock=clock))


def extract_date_field(
    fields: Mapping[str, Callable[[Column], Column]], name: str, moment: Column
) -> Column:
    """The field of a moment that a dialect calls ``name``."""
    if name.lower() not in fields:
        raise ValueError(f"unknown date field {name!r}")
    return fields[name.lower()](moment)


def microseconds(moment: Column) -> Column:
    """The microseconds within the second."""
    return (date_part(lit("second"), moment) % 1 * 1_000_000).cast("int")


def standard_substring(text: Column, start: Column, length: Column) -> Column:
    """Positions before the first count against the length instead of counting from the end."""
    return strings.substring_between(
        text, to_clamped_int(start), to_clamped_int(start) + to_clamped_int(length)
    )


def substring_from_either_end(
    text: Column, start: Column, length: Column | None = None
) -> Column:
    """A negative start counts from the end; one outside the text gives empty text."""
    start = to_clamped_int(start)
    length = None if length is None else to_clamped_int(length)
    outside = (start == 0) | (start < -char_length(text))
    return substr(text, when(outside, char_length(text) + 1).otherwise(start), length)


def left(text: Column, count: Column) -> Column:
    return F.left(text, to_clamped_int(count))


def right(text: Column, count: Column) -> Column:
    return F.right(text, to_clamped_int(count))


def position(part: Column, text: Column, start: Column | None = None) -> Column:
    return F.position(part, text, None if start is None else to_clamped_int(start))


@dataclass(frozen=True)
class BoundedStringFunctions:
    """The functions that make text longer, in a dialect that has no text of more than ``most_bytes``."""

    most_bytes: int

    def repeat(self, text: Column, times: Column) -> Column:
        fits = (
            octet_length(text).cast("long") * to_clamped_int(times) <= self.most_bytes
        )
        return when(fits, F.repeat(text, to_clamped_int(times)))

    def lpad(self, text: Column, length: Column, pad: Column | None = None) -> Column:
        return when(
            length <= self.most_bytes,
            F.lpad(text, to_clamped_int(length), " " if pad is None else pad),
        )

    def rpad(self, text: Column, length: Column, pad: Column | None = None) -> Column:
        return when(
            length <= self.most_bytes,
            F.rpad(text, to_clamped_int(length), " " if pad is None else pad),
        )


def join_present(separator: Column, *parts: Column) -> Column:
    """Join the parts that aren't null. The separator may differ from row to row."""
    return call_function("concat_ws", separator, *parts)


def choose(condition: Column, if_true: Column, otherwise: Column) -> Column:
    return when(condition, if_true).otherwise(otherwise)


COMMON_FUNCTIONS = {
    "upper": upper,
    "lower": lower,
    "ltrim": ltrim,
    "rtrim": rtrim,
    "trim": trim,
    "replace": replace,
    "coalesce": coalesce,
    "nullif": nullif,
    "abs": numbers.absolute,
    "round": numbers.round_half_away,
    "sign": numbers.sign,
}

COMMON_SERVER_FUNCTIONS = COMMON_FUNCTIONS | {
    "reverse": reverse,
    "floor": floor,
    "power": numbers.real_power,
    "sqrt": numbers.square_root,
}
