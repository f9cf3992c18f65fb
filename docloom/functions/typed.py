"""Type-based dispatch for Column expressions, whose data type is unknown until the query is analyzed.

``typeof`` becomes a constant once the query is resolved, so Spark's optimizer prunes all but the branch for the actual
type. Every branch must still type-check for any input, so each receives the value through a variant cast: unchanged
if its type is in the branch's category, and cast to a placeholder type otherwise.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, typeof, when

from docloom.functions.binding import bind_once

# Maps each type category to (type name regex, placeholder type).
_TYPE_CATEGORIES = {
    "exact": (r"^((tiny|small|big)?int$|decimal)", "bigint"),
    "approximate": (r"^(float|double)$", "double"),
    "number": (r"^((tiny|small|big)?int$|decimal|float|double)", "bigint"),
    "truth": (r"^boolean$", "boolean"),
    "day": (r"^date$", "date"),
    "moment": (r"^(date|timestamp)", "timestamp_ntz"),
    "text": (r"^(string|char|varchar)", "string"),
}


def is_type_category(value: Column, category: str) -> Column:
    return typeof(value).rlike(_TYPE_CATEGORIES[category][0])


def try_cast_to(value: Column, type_name: Column) -> Column:
    """Cast ``value`` to a type whose name is built from constants and ``typeof``; return null if the cast fails."""
    return call_function("try_variant_get", value.cast("variant"), lit("$"), type_name)


def dispatch_by_type(value: Column, **branches: Callable[[Column], Column]) -> Column:
    """Apply the first branch whose name matches the value's type category, or return null if none matches.

    All branches must return compatible types.
    """

    def add_branch(fallback: Column, category: str) -> Column:
        branch_type = when(is_type_category(value, category), typeof(value)).otherwise(
            _TYPE_CATEGORIES[category][1]
        )
        return when(
            is_type_category(value, category),
            bind_once(try_cast_to(value, branch_type), branches[category]),
        ).otherwise(fallback)

    return reduce(add_branch, reversed(branches), lit(None))
