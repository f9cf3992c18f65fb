"""Scalar functions from five SQL dialects, with their native names and semantics.

``get_dialect_function("oracle", "INSTR")(F.col("name"), "e", 1, 2)`` returns a regular Column. As in SQL, a Python
string is a literal, not a column name. Strings are always compared by code point, regardless of the source
collation. Invalid values never fail a job: dialect-specific handling, such as MySQL's clamping to the valid range or
SQLite's replacement character, applies where it exists, and where the dialect would raise an error, the result is
null or empty. Arguments must match the function's declared types; SQLite's implicit type coercion, as in
``abs('x')``, is not supported.
"""

import inspect
from collections.abc import Callable
from datetime import datetime
from itertools import chain, repeat
from typing import Any

from pyspark.sql import Column

from docloom.functions.dialects import mysql, oracle, postgres, sqlite, sqlserver
from docloom.functions.dialects.shared import Clock
from docloom.functions.literals import literal

DIALECTS = {
    "sqlserver": sqlserver.FUNCTIONS,
    "postgres": postgres.FUNCTIONS,
    "sqlite": sqlite.FUNCTIONS,
    "mysql": mysql.FUNCTIONS,
    "oracle": oracle.FUNCTIONS,
}

# Parameters of these types (e.g. units and formats) control how the expression is built, so they get raw Python values.
_LITERAL_PARAM_TYPES = (str, int, str | None, Column | int, Column | int | str | None)


def get_dialect_function(
    dialect: str, name: str, as_of: datetime | None = None
) -> Callable[..., Column]:
    """Look up a dialect function by case-insensitive name. ``as_of`` freezes the current time at that UTC timestamp."""
    try:
        function = DIALECTS[dialect][name.lower()]
    except KeyError:
        raise LookupError(f"{dialect} has no function {name}") from None
    parameters = dict(inspect.signature(function).parameters)
    clock_kwargs = {"clock": Clock(as_of)} if parameters.pop("clock", None) else {}
    raw_flags = [
        parameter.annotation in _LITERAL_PARAM_TYPES
        for parameter in parameters.values()
    ] or [False]

    def wrapper(*args: Any) -> Column:
        flagged_args = zip(args, chain(raw_flags, repeat(raw_flags[-1])))
        return function(
            *(value if is_raw else literal(value) for value, is_raw in flagged_args),
            **clock_kwargs,
        )

    return wrapper
