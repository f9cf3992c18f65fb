"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from docloom.sources.scratch import materialize


def find_ancestors(df: DataFrame, key: str, parent: str) -> DataFrame:
    """Return the transitive closure as ``node``, ``ancestor`` and ``distance``, including each node at distance 0.

    Each iteration doubles the depth covered, so a chain of a thousand nodes takes ten joins. A cycle is traversed
    once. A parent with no row of its own is included and ends the chain.
    """
    edges = f"inline(array(struct({key} AS ancestor, 0 AS distance), struct({parent} AS ancestor, 1 AS distance)))"
    closure_df = df.selectExpr(f"{key} AS node", edges).filter("ancestor IS NOT NULL")
    depth = 1
    while True:
        frontier_df = closure_df.filter(f"distance = {depth}").selectExpr(
            "node AS start", "ancestor AS node"
        )
        extended_df = frontier_df.join(closure_df, "node").selectExpr(
            "start AS node", "ancestor", f"distance + {depth} AS distance"
        )
        shortest_df = (
            closure_df.unionByName(extended_df)
            .groupBy("node", "ancestor")
            .agg(expr("min(distance) AS distance"))
        )
        observation = Observation()
        closure_df = materialize(
            shortest_df.observe(observation, expr("max(distance) AS longest"))
        )
        depth *= 2
        if (observation.get.get("longest") or 0) < depth:
            return closure_df
