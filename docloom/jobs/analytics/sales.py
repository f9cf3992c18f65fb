"""Sales figures by country, by the semantic model's dimensions, and by customer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit

from docloom.domain.orders import (
    LINE_SALES_SQL,
    LINE_SALES_SOURCE_COLUMNS,
    RELATIONSHIPS,
    compute_country_totals,
    get_parent_relationships,
)
from docloom.domain.tables import load, load_tables
from docloom.functions.numbers import mean_to_cents
from docloom.operators.running import with_ranks
from docloom.operators.sorting import desc
from docloom.plans.expressions import call, column, raw
from docloom.plans.relationships import join_relationships
from docloom.plans.semantic import SemanticModel
from docloom.sources.scratch import materialize

_REVENUE = call("sum", raw(LINE_SALES_SQL, LINE_SALES_SOURCE_COLUMNS))
_ORDER_COUNT = raw("count(DISTINCT order_headers.order_id)", ["order_headers.order_id"])

SALES_MODEL = SemanticModel(
    root="order_details",
    relationships=RELATIONSHIPS,
    dimensions={
        "order_year": call("year", column("order_headers.order_date")),
        "order_day": call("date", column("order_headers.order_date")),
        "ship_country": column("order_headers.ship_country"),
        "customer_id": column("customer_accounts.customer_id"),
        "company_name": column("customer_accounts.company_name"),
        "country": column("customer_accounts.country"),
        "last_name": column("employees.last_name"),
        "title": column("employees.title"),
        "product_name": column("products.product_name"),
        "category_name": column("categories.category_name"),
    },
    metrics={
        "total_revenue": _REVENUE,
        "order_count": _ORDER_COUNT,
        "average_order_value": call(
            "try_divide", call("double", _REVENUE), _ORDER_COUNT
        ),
    },
)

# Target number of orders per task when aggregating order lines, so task size stays stable as the data grows.
ORDERS_PER_TASK = 50_000

# Customer segment by total sales, and activity status by days since the last order.
CUSTOMER_SEGMENT_SQL = """
    CASE
        WHEN total_sales > 100000 THEN 'Platinum'
        WHEN total_sales > 50000 THEN 'Gold'
        WHEN total_sales > 10000 THEN 'Silver'
        ELSE 'Bronze'
    END"""
ACTIVITY_STATUS_SQL = "CASE WHEN days_since <= 90 THEN 'Active' WHEN days_since <= 180 THEN 'At Risk' ELSE 'Dormant' END"


def revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Compute revenue and distinct order count per customer country directly from the source tables."""
    totals = compute_country_totals(
        load_tables(
            spark, source, ["order_details", "order_headers", "customer_accounts"]
        )
    )
    return totals.selectExpr(
        "country", "order_count", "CAST(revenue AS DECIMAL(38, 2)) AS total_revenue"
    )


def semantic_metrics(
    spark: SparkSession,
    source: str,
    metrics: Sequence[str] = tuple(SALES_MODEL.metrics),
    dimensions: Sequence[str] = ("country", "category_name", "title"),
) -> DataFrame:
    """Aggregate sales model metrics by the given dimensions. Each order line counts once, including orphaned lines."""
    return SALES_MODEL.query(load_tables(spark, source), metrics, dimensions)


def customer_analysis(
    spark: SparkSession, source: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Return each customer's totals, recency, top category, latest order's employee, country rank, segment and status.

    Order lines with a missing parent row are excluded. Each line is rounded to cents before aggregation.
    """
    accounts = load(spark, source, "customer_accounts").select(
        "customer_id", "company_name", "country"
    )
    customers = materialize(
        accounts.join(_compute_customer_totals(spark, source), "customer_id")
    )
    return (
        with_ranks(customers, [desc("total_sales")], ["country"], "country_rank")
        .withColumn(
            "avg_order_value", mean_to_cents(col("total_sales"), col("total_orders"))
        )
        .withColumn("days_since", datediff(lit(as_of), "latest_order.order_date"))
        .selectExpr(
            *accounts.columns,
            "total_orders",
            "total_sales",
            "avg_order_value",
            "latest_order.order_date AS last_order_date",
            "days_since",
            "top_category",
            "latest_order.handled_by",
            "country_rank",
            f"{CUSTOMER_SEGMENT_SQL} AS segment",
            f"{ACTIVITY_STATUS_SQL} AS status",
        )
    )


def _compute_customer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute each customer's totals, top category and latest order.

    Uses aggregates instead of a per-customer window, which would be skewed by large customers.
    """
    tables = load_tables(spark, source)
    num_partitions = max(
        tables["order_headers"].count() // ORDERS_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    # A shuffle hash join streams the order lines, so no task has to sort the skewed partition of a best seller.
    tables["products"] = tables["products"].hint("shuffle_hash")
    lines = join_relationships(
        tables, "order_details", get_parent_relationships(["products", "categories"])
    )
    employee_names = tables["employees"].selectExpr(
        "employee_id", "first_name || ' ' || last_name AS handled_by"
    )
    orders = (
        tables["order_headers"]
        .join(employee_names, "employee_id")
        .repartition(num_partitions, "order_id")
    )
    # Count each order once, under its first category. The window size is bounded by the number of categories.
    order_category_sales = (
        lines.repartition(num_partitions, "order_id")
        .groupBy("order_id", "category_name")
        .agg(expr(f"sum(CAST({LINE_SALES_SQL} AS DECIMAL(38, 2))) AS sales"))
        .withColumn(
            "is_first",
            expr(
                "row_number() OVER (PARTITION BY order_id ORDER BY category_name) = 1"
            ),
        )
    )
    return (
        order_category_sales.join(orders, "order_id")
        .groupBy("customer_id", "category_name")
        .agg(
            expr("sum(sales) AS sales"),
            expr("count_if(is_first) AS orders"),
            expr(
                "max(struct(order_date, order_id, handled_by)) FILTER (WHERE is_first) AS latest_order"
            ),
        )
        .groupBy("customer_id")
        .agg(
            expr("sum(sales) AS total_sales"),
            expr(
                "min_by(category_name, struct(-sales, category_name IS NULL, category_name)) AS top_category"
            ),
            expr("sum(orders) AS total_orders"),
            expr("max(latest_order) AS latest_order"),
        )
    )
