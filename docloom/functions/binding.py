"""Let bindings for column expressions, which have no native way to name an intermediate value."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` or a nested lambda references it repeatedly."""
    return transform(array(value), lambda x: func(x))[0]
