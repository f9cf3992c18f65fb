"""Bucket aggregation reports on orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lower

from docloom.domain.orders import LINE_SALES_SQL, join_order_lines
from docloom.domain.tables import load
from docloom.functions.text import keyword
from docloom.operators import buckets
from docloom.operators.bucket_tree import TreeRequest, build_bucket_tree
from docloom.operators.buckets import Facet, Terms, cardinality_sql
from docloom.operators.sorting import desc
from docloom.sources.files import read_json

# Top customers by revenue, their most frequently ordered categories, and the lowest-revenue products in each.
DEFAULT_DRILLDOWN_REQUEST = {
    "levels": [
        {"field": "customer_id", "size": 500, "order": "revenue", "direction": "desc"},
        {
            "field": "category_name",
            "size": 5,
            "order": "doc_count",
            "direction": "desc",
        },
        {"field": "product_name", "size": 3, "order": "revenue", "direction": "asc"},
    ],
    "metrics": [
        {"name": "revenue", "kind": "sum", "field": "line_sales"},
        {"name": "avg_sales", "kind": "avg", "field": "line_sales"},
        {"name": "max_sales", "kind": "max", "field": "line_sales"},
        {"name": "last_order_date", "kind": "max", "field": "order_date"},
    ],
}


def terms_buckets(spark: SparkSession, source: str) -> DataFrame:
    """Compute facet counts of order documents by country, company and order line category."""
    facets = [
        Facet("country", array(lower("customer.country")), size=10),
        Facet("company", array(keyword("customer.company_name")), size=10),
        Facet(
            "category",
            col("order_lines.product.category_name"),
            size=buckets.MAX_BUCKETS,
        ),
    ]
    return buckets.compute_facets(load(spark, source, "order_documents"), facets)


def top_customers(spark: SparkSession, source: str, size: int = 5) -> DataFrame:
    """Return the top customers by total revenue across their order documents."""
    orders = load(spark, source, "order_documents").select(
        "customer.customer_id", "total_amount"
    )
    metrics = {"revenue": "CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2))"}
    top_buckets = buckets.terms(
        orders, Terms("customer_id", size, order_by="revenue"), metrics
    )
    return top_buckets.select("bucket_no", "customer_id", "doc_count", "revenue")


def nested_terms_buckets(
    spark: SparkSession, source: str, countries: int = 10, categories: int = 5
) -> DataFrame:
    """Return the top categories by revenue within each of the top countries by order line count."""
    metrics = {
        "revenue": "sum(line_sales)",
        "avg_sales": "double(sum(line_sales)) / count(1)",
        "max_sales": "max(line_sales)",
        "last_order_date": "max(order_date)",
    }
    levels = [
        Terms("country", countries),
        Terms("category_name", categories, order_by="revenue"),
    ]
    nested_buckets = buckets.nested_terms(
        _load_serving_lines(spark, source), levels, metrics
    )
    return nested_buckets.filter("category_name IS NOT NULL").selectExpr(
        "country_no",
        "category_name_no AS category_no",
        "country",
        "category_name",
        "country_doc_count AS country_docs",
        *(f"category_name_{metric} AS {metric}" for metric in ("doc_count", *metrics)),
    )


def bucket_drilldown_tree(
    spark: SparkSession, source: str, request_file: str | None = None
) -> DataFrame:
    """Run a declarative drill-down over order lines, returning one row per selected bucket at every level.

    ``request_file`` is a JSON file shaped like ``DEFAULT_DRILLDOWN_REQUEST``, with any number of levels of any size.
    """
    request = TreeRequest.of(
        read_json(spark, request_file) if request_file else DEFAULT_DRILLDOWN_REQUEST
    )
    return build_bucket_tree(_load_serving_lines(spark, source), request)


def bucket_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Return the order line count and approximate distinct customer and order counts per category."""
    metrics = {
        "approx_customers": cardinality_sql("customer_id"),
        "approx_orders": cardinality_sql("order_id"),
    }
    return buckets.aggregate_buckets(
        _load_serving_lines(spark, source), ["category_name"], metrics
    )


def bucket_top_hits(spark: SparkSession, source: str, size: int = 3) -> DataFrame:
    """Return the top order lines by sales for each product."""
    lines = join_order_lines(spark, source, required=()).selectExpr(
        "product_id", "order_id", f"{LINE_SALES_SQL} AS line_sales"
    )
    top_lines = buckets.top_hits(
        lines, "product_id", [desc("line_sales"), "order_id"], size
    )
    return top_lines.select(
        "product_id", "hit_no", "order_id", "line_sales", "doc_count"
    )


def _load_serving_lines(spark: SparkSession, source: str) -> DataFrame:
    return join_order_lines(spark, source, optional=["categories"]).selectExpr(
        "order_details.order_id",
        "order_headers.order_date",
        "customer_accounts.customer_id",
        "customer_accounts.country",
        "categories.category_name",
        "products.product_name",
        "order_details.quantity",
        f"{LINE_SALES_SQL} AS line_sales",
    )
