"""Discover stored tables and filter tables and columns by glob pattern."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docloom.functions.literals import sql_name
from docloom.session import map_concurrently
from docloom.sources.files import Folder

_SUFFIX = ".parquet"
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class CatalogFilter:
    """Glob patterns matched against ``schema/table`` or, if they contain a dot, ``schema/table.column``.

    An item is selected if it matches an include and no exclude at its level (table or column). A level without
    include patterns includes everything by default.
    """

    includes: Sequence[str] = ()
    excludes: Sequence[str] = ()
    schema: str = "main"

    def has_table(self, table: str) -> bool:
        return self._chooses(f"{self.schema}/{table}", of_columns=False)

    def has_column(self, table: str, column: str) -> bool:
        return self.has_table(table) and self._chooses(
            f"{self.schema}/{table}.{column}", of_columns=True
        )

    def _chooses(self, path: str, of_columns: bool) -> bool:
        def match_patterns(patterns: Sequence[str]) -> list[bool]:
            return [
                _matches_glob(pattern, path)
                for pattern in patterns
                if ("." in pattern) == of_columns
            ]

        return any(match_patterns(self.includes) or [True]) and not any(
            match_patterns(self.excludes)
        )


def list_tables(spark: SparkSession, source: str) -> list[str]:
    """List the names of the Parquet tables in a directory."""
    return [
        name.removesuffix(_SUFFIX)
        for name in Folder(spark, source).names(f"*{_SUFFIX}")
    ]


def read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table using the schema stored in its Parquet files."""
    return spark.read.parquet(f"{source}/{table}{_SUFFIX}")


def select_tables(
    spark: SparkSession,
    source: str,
    catalog_filter: CatalogFilter,
    allowed_tables: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Read the tables and columns that match the filter. Column metadata records each column's source ``ordinal``."""
    names = [
        name
        for name in list_tables(spark, source)
        if allowed_tables is None or name in allowed_tables
    ]
    names = list(filter(catalog_filter.has_table, names))
    selected_tables = {}
    for name, df in zip(
        names,
        map_concurrently(
            spark, lambda name: read_raw_table(spark, source, name), names
        ),
    ):
        columns = [
            df[sql_name(column)].alias(column, metadata={"ordinal": ordinal})
            for ordinal, column in enumerate(df.columns, 1)
            if catalog_filter.has_column(name, column)
        ]
        if columns:
            selected_tables[name] = df.select(*columns)
    return selected_tables


def _matches_glob(pattern: str, path: str) -> bool:
    return bool(
        re.fullmatch(
            "".join(_WILDCARDS.get(char, re.escape(char)) for char in pattern), path
        )
    )
