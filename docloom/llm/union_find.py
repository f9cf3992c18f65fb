"""Connected components using union-find, with the forest stored as a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, greatest, least

from docloom.operators.joins import join_summary
from docloom.sources.scratch import Materialize


def find_component_roots(edge_list: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Roots themselves get no row. In each iteration, every node takes its smallest neighbour as its parent. The edge
    to the parent is redirected to the grandparent (path halving), and every other edge is redirected to the parents
    of its endpoints, which merges their trees. The edge count never grows, and long chains converge in a
    logarithmic number of iterations.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("high_parent"))
        updated_edges = (
            join_summary(edges, parents, ["high"])
            .transform(join_summary, parents.toDF("low", "low_parent"), ["low"], "left")
            .selectExpr(
                "IF(low = high_parent, high, high_parent) AS a",
                "coalesce(low_parent, low) AS b",
                "low <> high_parent OR low_parent IS NOT NULL AS has_moved",
            )
        )
        endpoints = (greatest("a", "b").alias("high"), least("a", "b").alias("low"))
        edges = materialize(
            updated_edges.filter("a <> b")
            .groupBy(*endpoints)
            .agg(bool_or("has_moved").alias("has_moved"))
        )
        if edges.filter("has_moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a ``root`` column by joining on ``node``. Unmatched nodes are their own root."""
    return join_summary(df, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
