"""Relational conditions, in SQL's three-valued logic, where Spark's own form needs a rule on top."""

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from docloom.functions.literals import as_column, literal


def is_in(column: Column | str, values: Collection[Any]) -> Column:
    """Build an ``IN`` predicate. An empty list gives false even for null, so its negation is true for every row."""
    return as_column(column).isin(*map(literal, values)) if values else lit(False)


def is_not_in(column: Column | str, values: Collection[Any]) -> Column:
    return ~is_in(column, values)


def equals(column: Column | str, value: Any) -> Column:
    """Build an equality predicate, or ``IS NULL`` if ``value`` is None."""
    return isnull(column) if value is None else as_column(column) == literal(value)


def like(column: Column | str, pattern: str) -> Column:
    """Build a case-insensitive ``LIKE`` predicate. Only ``%`` and ``_`` are special characters."""
    return as_column(column).ilike(pattern.replace("\\", "\\\\"))


def in_year(column: Column | str, year: int) -> Column:
    """Match a calendar year with a range predicate, which is pushed down to Parquet, unlike ``year(column)``."""
    timestamp = as_column(column)
    return (timestamp >= literal(datetime(year, 1, 1))) & (
        timestamp < literal(datetime(year + 1, 1, 1))
    )


def only_if(enabled: bool, condition: Column) -> Column:
    """Return ``condition`` if ``enabled``, otherwise a predicate that matches every row."""
    return condition if enabled else lit(True)


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Run a query with ``{table}`` placeholders and ``:name`` parameters, and an optional extra filter.

    Parameter values are bound by Spark and never interpolated into the SQL text.
    """
    if where:
        statement = f"SELECT * FROM (\n{statement}\n) WHERE (\n{where}\n)"
    bound_params = {name: literal(value) for name, value in (parameters or {}).items()}
    return spark.sql(statement, bound_params, **tables)
