"""Drill-down terms aggregations nested to any depth, with metrics at every level."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import NumericType, StructType

from docloom.functions.literals import sql_name
from docloom.operators.buckets import DEFAULT_BUCKETS, Terms, cardinality_sql
from docloom.operators.frames import union_all
from docloom.operators.joins import join_summary
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import SortKey
from docloom.sources.scratch import materialize

# Aggregate SQL template for each metric kind; {0} is the field.
_METRICS = {
    "sum": "sum({0})",
    "avg": "try_divide(double(sum({0})), count({0}))",
    "min": "min({0})",
    "max": "max({0})",
    "value_count": "count({0})",
    "cardinality": cardinality_sql("{0}"),
}
_RESERVED_COLUMNS = ("bucket_path", "depth", "bucket_key", "doc_count")


@dataclass(frozen=True)
class Metric:
    name: str
    kind: str
    field: str


@dataclass(frozen=True)
class TreeRequest:
    levels: Sequence[Terms]
    metrics: Sequence[Metric] = ()

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> "TreeRequest":
        """Parse a mapping of ``levels`` (field, size, order, direction) and ``metrics`` (name, kind, field)."""

        def parse_level(
            field: str,
            size: int = DEFAULT_BUCKETS,
            order: str = "doc_count",
            direction: str = "desc",
        ) -> Terms:
            if direction not in ("asc", "desc"):
                raise ValueError(f"unknown direction {direction!r}")
            return Terms(field, size, order, direction == "desc")

        return cls(
            [parse_level(**spec) for spec in config["levels"]],
            [Metric(**spec) for spec in config.get("metrics", ())],
        )

    def fields(self, from_level: int = 0) -> list[str]:
        field_names = [
            *(level.column for level in self.levels[from_level:]),
            *(metric.field for metric in self.metrics),
        ]
        return list(dict.fromkeys(field_names))

    def errors(self, schema: StructType) -> list[str]:
        """Validate the request against ``schema`` and return all error messages."""
        output_columns = [*_RESERVED_COLUMNS, *(metric.name for metric in self.metrics)]
        messages = [] if self.levels else ["there is no level"]
        messages += [
            f"unknown field {field!r}"
            for field in self.fields()
            if field not in schema.names
        ]
        for metric in self.metrics:
            is_numeric = metric.field not in schema.names or isinstance(
                schema[metric.field].dataType, NumericType
            )
            if metric.kind not in _METRICS or (
                metric.kind in ("sum", "avg") and not is_numeric
            ):
                messages.append(f"there is no {metric.kind!r} of {metric.field!r}")
            if output_columns.count(metric.name) > 1:
                messages.append(f"the name {metric.name!r} is taken")
        for level in self.levels:
            if level.order_by not in output_columns[len(_RESERVED_COLUMNS) - 1 :]:
                messages.append(f"unknown order {level.order_by!r}")
            if not isinstance(level.size, int) or level.size < 0:
                messages.append(f"{level.size!r} is no size")
        return messages


def build_bucket_tree(documents: DataFrame, request: TreeRequest) -> DataFrame:
    """Return ``bucket_path``, ``depth``, ``bucket_key``, ``doc_count`` and metrics for the top buckets at each depth.

    A path is the dot-separated, 1-based ranks of a bucket's ancestors and of the bucket itself. Aggregates cover all
    of a bucket's documents, including those in no returned child bucket. Null keys are excluded, ties are broken by
    the smallest key, and sizes are not clamped.

    ``documents`` is evaluated once. Each level only reads documents from the top buckets of the previous level, so
    key combinations under pruned buckets are never aggregated or shuffled.
    """
    if errors := request.errors(documents.schema):
        raise ValueError("; ".join(errors))
    agg_sql = {"doc_count": "count(1)"} | {
        m.name: _METRICS[m.kind].format(sql_name(m.field)) for m in request.metrics
    }
    aggregates = [expr(sql).alias(name) for name, sql in agg_sql.items()]
    remaining = documents.withColumn("_parent", lit(""))
    level_results = []
    for depth, level in enumerate(request.levels, 1):
        remaining = remaining.select(
            "_parent", *map(sql_name, request.fields(depth - 1))
        )
        remaining = materialize(remaining) if depth < len(request.levels) else remaining
        keyed = remaining.withColumn("_key", col(sql_name(level.column))).filter(
            "_key IS NOT NULL"
        )
        order = [SortKey(level.order_by, level.descending, nulls_last=True), "_key"]
        aggregated = keyed.groupBy("_parent", "_key").agg(*aggregates)
        ranked = top_rows_per_group(
            aggregated, ["_parent"], order, level.size, place="_place"
        )
        top_buckets = materialize(
            ranked.selectExpr("*", "_parent || _place AS bucket_path")
        )
        bucket_columns = (
            "bucket_path",
            f"{depth} AS depth",
            "string(_key) AS bucket_key",
        )
        level_results.append(
            top_buckets.selectExpr(*bucket_columns, *map(sql_name, agg_sql))
        )
        paths = top_buckets.selectExpr("_parent", "_key", "bucket_path || '.' AS _path")
        remaining = join_summary(keyed, paths, ["_parent", "_key"]).withColumn(
            "_parent", col("_path")
        )
    return union_all(level_results)
