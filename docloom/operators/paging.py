"""Keyset pagination: each page contains the rows that sort after the last row of the previous page.

The sort order must end in a unique key, or rows that tie across a page boundary are skipped.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row

from docloom.functions.literals import sql_literal, sql_name
from docloom.operators.running import running
from docloom.operators.sorting import Order, sort_keys, sorts_after_sql

type Cursor = tuple[Any, ...]


@dataclass(frozen=True)
class Page:
    """One page of hits. A partial page is the last one, and its ``next_cursor`` is None."""

    hits: list[Row]
    next_cursor: Cursor | None


def fetch_page(
    df: DataFrame, order: Order, size: int, after: Cursor | None = None
) -> Page:
    """Fetch the page that follows the cursor ``after``. Deep pages cost no more than the first."""
    _validate_page_size(size)
    keys = sort_keys(order)
    if after is not None:
        df = df.filter(sorts_after_sql(keys, [sql_literal(value) for value in after]))
    hits = df.orderBy(*(key.to_column() for key in keys)).take(size)
    return Page(
        hits, tuple(hits[-1][key.column] for key in keys) if len(hits) == size else None
    )


def paginate(df: DataFrame, order: Order, size: int) -> DataFrame:
    """Add each row's ``page_no``, its ``hit_no`` within the page, and the page's ``cursor`` (null on page 1)."""
    _validate_page_size(size)
    keys = sort_keys(order)
    numbered_df = running(df, keys, sums={"_before": "1"}).selectExpr(
        "*",
        f"_before DIV {size} + 1 AS _own_page",
        f"CAST(_before % {size} + 1 AS INT) AS hit_no",
    )
    # Duplicate the last row of each page into the next page, where its sort values become the cursor.
    exploded_df = numbered_df.selectExpr(
        "*", f"explode(sequence(_own_page, _own_page + hit_no DIV {size})) AS page_no"
    )
    sort_values = f"struct({', '.join(sql_name(key.column) for key in keys)})"
    cursor = f"max(IF(page_no > _own_page, {sort_values}, NULL)) OVER (PARTITION BY page_no) AS cursor"
    return (
        exploded_df.selectExpr("*", cursor)
        .filter("page_no = _own_page")
        .drop("_before", "_own_page")
    )


def _validate_page_size(size: int) -> None:
    if size < 1:
        raise ValueError("a page holds at least one row")
