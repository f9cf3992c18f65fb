"""Rollups over the category and employee hierarchies. Facts are pre-aggregated per node before being rolled up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import compute_order_subtotals
from docloom.domain.tables import load
from docloom.operators.hierarchy import find_ancestors


def category_tree(spark: SparkSession, source: str) -> DataFrame:
    """List each non-root category with its parent, root, depth and the product count of its subtree.

    Categories in a cycle or under an unknown parent have no path to a root and are excluded.
    """
    categories = load(spark, source, "categories")
    ancestors = find_ancestors(categories, "category_id", "parent_category_id")
    roots = categories.filter("parent_category_id IS NULL").selectExpr(
        "category_id AS ancestor"
    )
    root_descendants = ancestors.filter("distance > 0").join(roots, "ancestor")
    direct_product_counts = (
        load(spark, source, "products").groupBy(expr("category_id AS node")).count()
    )
    subtree_groups = ancestors.join(direct_product_counts, "node").groupBy(
        expr("ancestor AS category_id")
    )
    parents = categories.selectExpr(
        "category_id AS parent_category_id", "category_name AS parent_category_name"
    )
    return (
        categories.join(
            root_descendants.withColumnRenamed("node", "category_id"), "category_id"
        )
        .join(parents, "parent_category_id")
        .join(subtree_groups.agg(expr("sum(count) AS products")), "category_id", "left")
        .selectExpr(
            "category_id",
            "category_name",
            "parent_category_name",
            "ancestor AS root_category_id",
            "distance AS depth",
            "coalesce(products, 0) AS product_count",
        )
    )


def team_revenue_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compute each employee's own and team revenue, counting each direct or indirect report once even in a cycle."""
    employee_revenue = (
        compute_order_subtotals(load(spark, source, "order_details"))
        .join(load(spark, source, "order_headers"), "order_id")
        .groupBy(expr("employee_id AS node"))
        .agg(expr("sum(subtotal) AS revenue"))
    )
    return (
        find_ancestors(load(spark, source, "employees"), "employee_id", "reports_to")
        .join(employee_revenue, "node", "left")
        .groupBy(expr("ancestor AS employee_id"))
        .agg(
            expr(
                "coalesce(sum(revenue) FILTER (WHERE distance = 0), 0) AS own_revenue"
            ),
            expr("count(1) AS team_size"),
            expr("coalesce(sum(revenue), 0) AS team_revenue"),
            expr("min(distance) = 0 AS is_employee"),
        )
        .filter("is_employee")
        .drop("is_employee")
    )
