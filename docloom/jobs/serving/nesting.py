"""Jobs that convert between flat rows and nested documents."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import LINE_SALES_SQL, compute_order_subtotals
from docloom.domain.tables import load
from docloom.functions.literals import sql_literal
from docloom.operators.joins import join_summary
from docloom.operators.running import with_row_numbers
from docloom.sources.scratch import materialize


def expand_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Explode order documents into one row per line, skipping documents with any null price, quantity or discount."""
    is_complete = "line.unit_price IS NOT NULL AND line.quantity IS NOT NULL AND line.discount IS NOT NULL"
    return (
        load(spark, source, "order_documents")
        .filter(f"forall(order_lines, line -> {is_complete})")
        .selectExpr("*", "posexplode(order_lines) AS (position, order_details)")
        .selectExpr(
            "order_id",
            "position + 1 AS line_no",
            "order_date",
            "customer.customer_id",
            "customer.country",
            "employee.last_name AS employee_last_name",
            "order_details.product.*",
            "order_details.unit_price",
            "order_details.quantity",
            "order_details.discount",
            f"{LINE_SALES_SQL} AS line_sales",
        )
    )


def customer_documents(
    spark: SparkSession,
    source: str,
    orders_per_document: int = 1000,
    active_since: datetime = datetime(2024, 10, 3),
) -> DataFrame:
    """Build customer search documents, each with a nested array of orders.

    Long order histories are split across documents, which bounds array and task size for skewed customers.
    """
    orders = load(spark, source, "order_headers").select(
        "customer_id", "order_id", "order_date"
    )
    order_pages = materialize(
        with_row_numbers(
            orders.filter("customer_id IS NOT NULL"), ["order_id"], ["customer_id"]
        )
        .join(
            compute_order_subtotals(load(spark, source, "order_details")),
            "order_id",
            "left",
        )
        .withColumn("amount", expr("coalesce(subtotal, 0)"))
        .groupBy(
            "customer_id",
            expr(f"CAST((row_no - 1) DIV {orders_per_document} + 1 AS INT) AS doc_no"),
        )
        .agg(
            expr("sort_array(collect_list(struct(order_id, amount))) AS order_list"),
            expr("sum(amount) AS spend"),
            expr("min(order_date) AS first_date"),
            expr("max(order_date) AS last_date"),
        )
    )
    customer_stats = order_pages.groupBy("customer_id").agg(
        expr("min(first_date) AS created_at"),
        expr("sum(spend) AS spend"),
        expr("max(last_date) AS last_date"),
    )
    customers = load(spark, source, "customer_accounts").join(
        customer_stats, "customer_id", "left"
    )
    with_orders = join_summary(
        order_pages.select("customer_id", "doc_no", "order_list"),
        customers,
        ["customer_id"],
    )
    return with_orders.unionByName(
        customers.filter("spend IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "customer_id",
        "coalesce(doc_no, 1) AS doc_no",
        "company_name",
        "created_at",
        "coalesce(spend, 0) AS total_spend",
        f"coalesce(last_date >= {sql_literal(active_since)}, FALSE) AS is_active",
        "coalesce(order_list, array()) AS order_list",
    )
