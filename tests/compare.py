"""Helpers for comparing Spark results with DuckDB results or rows computed in plain Python."""

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from fractions import Fraction
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from docloom.domain.tables import SCHEMAS


def read_table_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def query_duckdb(source: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{source}/{table}.parquet"))
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that rows match, ignoring row order but not column order. Only floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(_flatten, collect_rows(rows) if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}\nnot {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, not {len(expected_rows)}"


def _flatten(value: Any) -> list:
    if isinstance(value, Mapping):
        return [
            leaf for name, item in value.items() for leaf in (name, *_flatten(item))
        ]
    if isinstance(value, list | tuple):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    return [value]


def _sort_key(row: list) -> tuple:
    """Sort by non-float values first, so that floating-point error can't misalign rows."""
    exact_values = [
        Fraction(leaf) if isinstance(leaf, int | Decimal) else leaf
        for leaf in row
        if not isinstance(leaf, float)
    ]
    return list(map(repr, exact_values)), [
        leaf for leaf in row if isinstance(leaf, float)
    ]


def _values_match(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
