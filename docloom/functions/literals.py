"""Render Python values and names as Spark SQL literals and identifiers, escaped to prevent SQL injection."""

import re
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

_SAFE_LITERAL_PATTERN = re.compile(r'[\w .,:%*()<>\[\]/"$-]*', re.ASCII)


def sql_literal(value: Any) -> str:
    """Render a value as a SQL literal. Naive datetimes stay naive regardless of the session time zone."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case Decimal():
            return f"{value:f}BD"
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case datetime():
            return f"{'TIMESTAMP' if value.tzinfo else 'TIMESTAMP_NTZ'} '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case bytes():
            return f"X'{value.hex()}'"
        case str() if _SAFE_LITERAL_PATTERN.fullmatch(value):
            return f"'{value}'"
        case str():
            # Hex literals are unaffected by quoting modes and ${...} substitution; Spark constant-folds the cast.
            return f"CAST(X'{value.encode(errors='surrogatepass').hex()}' AS STRING)"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def sql_name(name: str) -> str:
    """Quote an identifier with backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> Column:
    """Create a literal column like ``lit``, but map naive datetimes to ``timestamp_ntz``."""
    if isinstance(value, Column):
        return value
    return expr(sql_literal(value)) if isinstance(value, datetime) else lit(value)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning existing Columns unchanged."""
    return col(column) if isinstance(column, str) else column
