"""Date math expressions such as ``now-30d/d``, resolved against a given reference time, never the system clock.

An expression is anchored at ``now``, ``today`` or an ISO date followed by ``||``. Operations apply from left to
right: ``+1M`` or ``-36h`` add an offset, ``/w`` rounds. Units are y, M, w, d, h, m and s; weeks start on Monday.
Bounds are resolved to literals on the driver, so date range filters are pushed down to the Parquet scan.
"""

import re
from calendar import monthrange
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column

from docloom.search.predicates import in_range

_MONTHS_PER_UNIT = {"y": 12, "M": 1}
_SECONDS_PER_UNIT = {"w": 604_800, "d": 86_400, "h": 3_600, "m": 60, "s": 1}
_STEP = r"([+-]\d+|/)([yMwdhms])"
_EXPRESSION = re.compile(
    rf"(?P<start>now|today|(?P<anchor>.+)\|\|)(?P<steps>(?:{_STEP})*)"
)


def resolve_date_math(
    expression: str, now: datetime, *, round_up: bool = False
) -> datetime:
    """Resolve an expression to a naive UTC datetime. ``round_up`` rounds to the last microsecond of the unit."""
    if not (parsed := _EXPRESSION.fullmatch(expression)):
        raise ValueError(f"unreadable date expression {expression!r}")
    timestamp = datetime.fromisoformat(parsed["anchor"]) if parsed["anchor"] else now
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    for operation, unit in re.findall(
        _STEP, ("/d" if parsed["start"] == "today" else "") + parsed["steps"]
    ):
        if operation != "/":
            timestamp = _add_interval(timestamp, int(operation), unit)
        elif round_up:
            timestamp = (
                _add_interval(_truncate_to_unit(timestamp, unit), 1, unit)
                - timedelta.resolution
            )
        else:
            timestamp = _truncate_to_unit(timestamp, unit)
    return timestamp


def date_window(field: Column | str, now: datetime, **bounds: str) -> Column:
    """Build a range predicate from the date math bounds ``gt``, ``gte``, ``lt`` and ``lte``.

    For rounded bounds, an inclusive bound includes the entire unit and an exclusive bound excludes it.
    """
    resolved_bounds = {
        op: resolve_date_math(bound, now, round_up=op in ("gt", "lte"))
        for op, bound in bounds.items()
    }
    return in_range(field, **resolved_bounds)


def _add_interval(timestamp: datetime, amount: int, unit: str) -> datetime:
    if unit in _SECONDS_PER_UNIT:
        return timestamp + timedelta(seconds=amount * _SECONDS_PER_UNIT[unit])
    year, month = divmod(
        timestamp.year * 12 + timestamp.month - 1 + amount * _MONTHS_PER_UNIT[unit], 12
    )
    return timestamp.replace(
        year=year,
        month=month + 1,
        day=min(timestamp.day, monthrange(year, month + 1)[1]),
    )


def _truncate_to_unit(timestamp: datetime, unit: str) -> datetime:
    if unit in _MONTHS_PER_UNIT:
        return datetime(timestamp.year, 1 if unit == "y" else timestamp.month, 1)
    # datetime.min is a Monday, so weeks truncate to Monday.
    return timestamp - (timestamp - datetime.min) % timedelta(
        seconds=_SECONDS_PER_UNIT[unit]
    )
