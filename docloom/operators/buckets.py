"""Search-engine-style bucket aggregations with exact counts and deterministic tie-breaking.

Sub-aggregations are given as a mapping from name to aggregate SQL expression. Null keys are excluded, and ties are
broken by the smallest key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    expr,
    grouping_id,
    isnotnull,
    posexplode,
)

from docloom.functions.literals import sql_literal, sql_name
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import Order, SortKey, top_rows
from docloom.sources.scratch import materialize

DEFAULT_BUCKETS = 10
MAX_BUCKETS = 100

# 2**14 HyperLogLog registers give a standard error of 0.8% using at most 16 KiB per bucket.
_SKETCH_BITS = 14


def bucket_limit(size: int | None) -> int:
    """Clamp a requested ``size`` to the search service's bucket limits, or return the default if it is ``None``."""
    return DEFAULT_BUCKETS if size is None else min(max(size, 1), MAX_BUCKETS)


def cardinality_sql(value: str) -> str:
    """Return aggregate SQL that estimates the number of distinct non-null values of any type."""
    return f"hll_sketch_estimate(hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_SKETCH_BITS}))"


@dataclass(frozen=True)
class Terms:
    """A terms aggregation: the top ``size`` values of a column, ordered by ``doc_count`` or a sub-aggregation."""

    column: str
    size: int = DEFAULT_BUCKETS
    order_by: str = "doc_count"
    descending: bool = True

    @property
    def order(self) -> Order:
        return [SortKey(self.order_by, self.descending, nulls_last=True), self.column]


def aggregate_buckets(
    documents: DataFrame,
    columns: Sequence[str],
    metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute ``doc_count`` and the metrics grouped by ``columns``, excluding rows where the first column is null."""
    aggregates = {"doc_count": "count(1)", **(metrics or {})}
    grouped = documents.filter(isnotnull(columns[0])).groupBy(*columns)
    return grouped.agg(*_alias_aggregates(aggregates))


def terms(
    documents: DataFrame, spec: Terms, metrics: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the top buckets with their rank as ``bucket_no``."""
    aggregated = aggregate_buckets(documents, [spec.column], metrics)
    return top_rows(aggregated, spec.order, spec.size, place="bucket_no")


def nested_terms(
    documents: DataFrame,
    levels: Sequence[Terms],
    metrics: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute nested terms aggregations of any depth in a single pass, returning one row per leaf bucket.

    Each level contributes its key, its rank as ``<column>_no``, and ``<column>_doc_count`` and ``<column>_<metric>``
    over all of the bucket's documents. If a bucket has no sub-buckets, the deeper levels are null.
    """
    keys = [level.column for level in levels]
    aggregates = {"doc_count": "count(1)", **(metrics or {})}
    by_level = documents.groupingSets(
        [keys[:depth] for depth in range(1, len(keys) + 1)], *keys
    )
    aggregated = materialize(
        by_level.agg(
            grouping_id().alias("_levels_left_out"), *_alias_aggregates(aggregates)
        )
    )

    paths = None
    for depth, level in enumerate(levels):
        level_buckets = aggregated.filter(
            f"_levels_left_out = {2 ** (len(keys) - depth - 1) - 1}"
        ).dropna(subset=keys[: depth + 1])
        prefixed_columns = (
            f"{name} AS {sql_name(f'{level.column}_{name}')}"
            for name in ("no", *aggregates)
        )
        top_buckets = top_rows_per_group(
            level_buckets, keys[:depth], level.order, level.size, place="no"
        )
        top_buckets = top_buckets.selectExpr(
            *map(sql_name, keys[: depth + 1]), *prefixed_columns
        )
        paths = paths.join(top_buckets, keys[:depth], "left") if depth else top_buckets
    return paths


@dataclass(frozen=True)
class Facet:
    """The most frequent values in an array column of keywords. Each document counts once per keyword."""

    name: str
    keywords: Column
    size: int = DEFAULT_BUCKETS


def compute_facets(documents: DataFrame, facets: Sequence[Facet]) -> DataFrame:
    """Compute ``agg_name``, ``bucket_no``, ``bucket_key`` and ``doc_count`` for multiple facets in a single pass."""
    keyword_arrays = array(*(array_distinct(facet.keywords) for facet in facets))
    entries = documents.select(posexplode(keyword_arrays)).selectExpr(
        "pos AS facet_no", "explode(col) AS bucket_key"
    )
    counts = aggregate_buckets(entries, ["bucket_key", "facet_no"])
    sizes = [facet.size for facet in facets]
    ranked = top_rows_per_group(
        counts, ["facet_no"], Terms("bucket_key").order, max(sizes), place="bucket_no"
    )
    names = ", ".join(sql_literal(facet.name) for facet in facets)
    return ranked.filter(
        f"bucket_no <= array({', '.join(map(str, sizes))})[facet_no]"
    ).selectExpr(
        f"array({names})[facet_no] AS agg_name", "bucket_no", "bucket_key", "doc_count"
    )


def top_hits(
    documents: DataFrame, bucket_column: str, order: Order, size: int
) -> DataFrame:
    """Return the top ``size`` documents per bucket, with ``hit_no`` and the bucket's total ``doc_count``."""
    return top_rows_per_group(documents, [bucket_column], order, size).join(
        aggregate_buckets(documents, [bucket_column]), bucket_column
    )


def _alias_aggregates(aggregates: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
