"""Sort keys, pagination and top-k queries."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    desc_nulls_first,
    desc_nulls_last,
)

from docloom.functions.literals import sql_name


@dataclass(frozen=True)
class SortKey:
    """A sort column with its direction and explicit null ordering."""

    column: str
    descending: bool = False
    nulls_last: bool = False
    enabled: bool = True

    @property
    def sql(self) -> str:
        direction = "DESC" if self.descending else "ASC"
        return f"{sql_name(self.column)} {direction} NULLS {'LAST' if self.nulls_last else 'FIRST'}"

    def to_column(self) -> Column:
        if self.descending:
            return (desc_nulls_last if self.nulls_last else desc_nulls_first)(
                sql_name(self.column)
            )
        return (asc_nulls_last if self.nulls_last else asc_nulls_first)(
            sql_name(self.column)
        )


type Order = Iterable[SortKey | str]


def asc(column: str, *, nulls_last: bool = False, enabled: bool = True) -> SortKey:
    """Return an ascending sort key, with nulls first by default."""
    return SortKey(column, False, nulls_last, enabled)


def desc(column: str, *, nulls_last: bool = True, enabled: bool = True) -> SortKey:
    """Return a descending sort key, with nulls last by default."""
    return SortKey(column, True, nulls_last, enabled)


def sort_keys(order: Order) -> list[SortKey]:
    """Return the enabled sort keys. A plain column name sorts ascending with nulls first."""
    keys = [asc(key) if isinstance(key, str) else key for key in order]
    if not any(key.enabled for key in keys):
        raise ValueError("rows have no order of their own: give at least one sort key")
    return [key for key in keys if key.enabled]


def sorts_after_sql(keys: Sequence[SortKey], bounds: Sequence[str]) -> str:
    """Build a SQL predicate for rows that sort strictly after ``bounds``, which holds one SQL expression per key."""
    condition = "FALSE"
    for key, bound in reversed(list(zip(keys, bounds, strict=True))):
        column_sql = sql_name(key.column)
        null_operand, non_null_operand = (
            (column_sql, bound) if key.nulls_last else (bound, column_sql)
        )
        condition = (
            f"({column_sql} {'<' if key.descending else '>'} {bound}"
            f" OR ({null_operand} IS NULL AND {non_null_operand} IS NOT NULL)"
            f" OR ({column_sql} <=> {bound} AND {condition}))"
        )
    return condition


def window_sql(partition_by: Sequence[str], order: Order) -> str:
    """Build the window specification for an ``OVER (...)`` clause."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(sql_name, partition_by))} "
        if partition_by
        else ""
    )
    return (
        f"{partition_clause}ORDER BY {', '.join(key.sql for key in sort_keys(order))}"
    )


def top_rows(
    df: DataFrame, order: Order, limit: int, *, skip: int = 0, place: str = "hit_no"
) -> DataFrame:
    """Return ``limit`` rows after the first ``skip``, with their global row number in the ``place`` column.

    Each task keeps only its top ``skip + limit`` rows, which avoids a full sort.
    """
    if limit < 0 or skip < 0:
        raise ValueError("skip and take cannot be negative")
    keys = sort_keys(order)
    top_df = df.orderBy(*(key.to_column() for key in keys)).limit(skip + limit)
    numbered_df = top_df.selectExpr(
        "*", f"row_number() OVER ({window_sql([], keys)}) AS {place}"
    )
    return numbered_df.filter(f"{place} > {skip}") if skip else numbered_df
