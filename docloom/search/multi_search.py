"""Run multiple searches in a single pass over the documents."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def explode_search_results(
    documents: DataFrame,
    label_column: str,
    results: Mapping[Any, Column],
    result_column: str,
) -> DataFrame:
    """Return one row per document and search, with its name in ``label_column`` and value in ``result_column``."""
    result_structs = (
        struct(lit(name).alias(label_column), value.alias(result_column))
        for name, value in results.items()
    )
    return documents.select("*", inline(array(*result_structs)))


def multi_search(
    documents: DataFrame, label_column: str, searches: Mapping[Any, Column]
) -> DataFrame:
    """Return one row per document and matching search, with the search name in ``label_column``."""
    return (
        explode_search_results(documents, label_column, searches, "_is_hit")
        .filter("_is_hit")
        .drop("_is_hit")
    )
