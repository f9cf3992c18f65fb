"""A semantic model for querying named metrics by named dimensions, joining only on declared relationships."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docloom.plans.expressions import Expression
from docloom.plans.relationships import Relationship, join_relationships, find_join_path


@dataclass(frozen=True)
class SemanticModel:
    """Metrics and dimensions over the ``root`` fact table. Expression lineage determines which tables to join."""

    root: str
    relationships: Sequence[Relationship]
    dimensions: Mapping[str, Expression]
    metrics: Mapping[str, Expression]

    def query(
        self,
        tables: Mapping[str, DataFrame],
        metrics: Sequence[str],
        dimensions: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate ``metrics``, grouped by ``dimensions``.

        Only the tables the query needs are joined, using left joins so that every root row is counted once.
        """
        errors = [
            f"unknown metric {name!r}" for name in metrics if name not in self.metrics
        ]
        errors += [
            f"unknown dimension {name!r}"
            for name in dimensions
            if name not in self.dimensions
        ]
        if errors or not metrics:
            raise ValueError("; ".join(errors) or "ask for at least one metric")

        dimension_exprs = {name: self.dimensions[name] for name in dimensions}
        metric_exprs = {name: self.metrics[name] for name in metrics}
        source_tables = {
            source.split(".")[0]
            for expr in (*dimension_exprs.values(), *metric_exprs.values())
            for source in expr.sources
        }
        join_rels = {
            rel
            for table in source_tables
            for rel in find_join_path(table, self.root, self.relationships)
        }
        joined_df = join_relationships(
            tables,
            self.root,
            [rel.optional() for rel in self.relationships if rel in join_rels],
        )
        grouped = joined_df.groupBy(
            *(F.expr(f"{expr.sql} AS {name}") for name, expr in dimension_exprs.items())
        )
        return grouped.agg(
            *(F.expr(f"{expr.sql} AS {name}") for name, expr in metric_exprs.items())
        )
