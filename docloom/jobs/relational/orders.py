"""Queries and reports on orders."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, char_length, col, expr

from docloom.domain.orders import (
    LINE_SALES_SQL,
    REQUIRED_PARENTS,
    join_order_lines,
    compute_order_subtotals,
)
from docloom.domain.tables import load, load_tables
from docloom.functions.literals import literal, sql_literal
from docloom.operators.filters import (
    equals,
    in_year,
    is_in,
    is_not_in,
    like,
    only_if,
    run_sql,
)
from docloom.operators.joins import where_not_exists, where_in
from docloom.operators.sorting import asc, desc, top_rows

# Labels for the order status codes, and the fallback for unknown codes.
ORDER_STATUSES = {
    1: "In process",
    2: "Approved",
    3: "Backordered",
    4: "Rejected",
    5: "Shipped",
    6: "Cancelled",
}
INVALID_STATUS = "** Invalid **"

PRODUCT_SALES_SQL = f"""
    SELECT category_name, product_name, sum({LINE_SALES_SQL}) AS product_sales
    FROM {{order_details}} order_details
    JOIN {{order_headers}} USING (order_id)
    JOIN {{products}} USING (product_id)
    JOIN {{categories}} USING (category_id)
    WHERE shipped_date BETWEEN :shipped_from AND :shipped_until
        AND category_name IS DISTINCT FROM :excluded_category
    GROUP BY category_name, product_name"""


def filter_orders(
    spark: SparkSession, source: str, only_heavy_freight: bool = False
) -> DataFrame:
    """Return open or late shipments for dispatch follow-up. Orders are dropped if a predicate evaluates to null."""
    return (
        load(spark, source, "order_headers")
        .filter(
            "freight >= 10 AND (shipped_date IS NULL OR shipped_date > required_date)"
        )
        .filter(
            is_in("ship_via", [1, 2, 3])
            & is_not_in("status_code", [4, 6])
            & is_not_in("employee_id", [])
        )
        .filter(
            like("ship_country", "%E%")
            & ~like("ship_country", "d_a%")
            & (char_length("ship_city") > 5)
        )
        .filter(~(equals("ship_region", "West") & equals("ship_via", 2)))
        .filter(only_if(only_heavy_freight, col("freight") > 1000))
        .select(
            "order_id",
            "customer_id",
            "required_date",
            "shipped_date",
            "freight",
            "ship_region",
            "ship_country",
        )
    )


def sorted_order_page(
    spark: SparkSession,
    source: str,
    skip: int = 100,
    take: int = 50,
    by_date_first: bool = False,
) -> DataFrame:
    """Return one page of orders sorted by status, descending freight and country."""
    sort_keys = [
        asc("order_date", enabled=by_date_first),
        "status_code",
        desc("freight"),
        "ship_country",
        "order_id",
    ]
    page = top_rows(
        load(spark, source, "order_headers"), sort_keys, take, skip=skip, place="row_no"
    )
    return page.selectExpr(
        "bigint(row_no) AS row_no", "order_id", "status_code", "freight", "ship_country"
    )


def distinct_destinations(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct destinations of each customer's shipped orders."""
    shipped_orders = load(spark, source, "order_headers").filter(
        "shipped_date IS NOT NULL"
    )
    return shipped_orders.select(
        "customer_id", "ship_country", "ship_region", "ship_city"
    ).distinct()


def freight_statistics(
    spark: SparkSession, source: str, min_shipments: int = 3
) -> DataFrame:
    """Return freight statistics for each country and carrier pair whose mean freight exceeds the overall mean."""
    orders = load(spark, source, "order_headers")
    overall_totals = orders.selectExpr(
        "struct(sum(freight) AS total, count(freight) AS shipments)"
    ).scalar()
    group_stats = orders.groupBy("ship_country", "ship_via").agg(
        expr("count(1) AS order_count"),
        expr("count(freight) AS freight_count"),
        expr("count(DISTINCT customer_id) AS customer_count"),
        expr("min(freight) AS min_freight"),
        expr("max(freight) AS max_freight"),
        expr("CAST(sum(freight) AS DECIMAL(38, 2)) AS sum_freight"),
        expr("double(sum(freight)) / nullif(count(freight), 0) AS avg_freight"),
    )
    # Compare the means by cross-multiplying to avoid rounding errors.
    is_above_average = "sum_freight * overall.shipments > overall.total * freight_count"
    eligible_groups = group_stats.filter(col("freight_count") >= min_shipments)
    return (
        eligible_groups.withColumn("overall", overall_totals)
        .filter(is_above_average)
        .drop("overall")
    )


def customers_without_orders(
    spark: SparkSession, source: str, since: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Return customers who have no order with status Shipped placed on or after ``since``."""
    orders = (
        load(spark, source, "order_headers")
        .filter(col("order_date") >= literal(since))
        .filter("status_code = 5")
    )
    return where_not_exists(
        _load_customers(spark, source), "customer_id", orders.select("customer_id")
    )


def buyers_of_discontinued(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Return customers who ordered a discontinued product in ``year``."""
    discontinued = load(spark, source, "products").filter("discontinued = '1'")
    lines = load(spark, source, "order_details").join(
        discontinued, "product_id", "left_semi"
    )
    orders_in_year = load(spark, source, "order_headers").filter(
        in_year("order_date", year)
    )
    orders = where_in(orders_in_year, "order_id", lines.select("order_id"))
    return where_in(
        _load_customers(spark, source), "customer_id", orders.select("customer_id")
    )


def invoice_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return order lines enriched with the customer, salesperson and product details shown on an invoice."""
    return join_order_lines(
        spark, source, required=[*REQUIRED_PARENTS, "employees"]
    ).selectExpr(
        "order_details.order_id",
        "order_details.product_id",
        "customer_accounts.company_name AS customer_name",
        "customer_accounts.city",
        "employees.first_name || ' ' || employees.last_name AS salesperson",
        "order_headers.ship_city",
        "order_headers.order_date",
        "order_headers.freight",
        "products.product_name",
        f"{LINE_SALES_SQL} AS extended_price",
    )


def product_sales_for_year(
    spark: SparkSession,
    source: str,
    shipped_from: datetime = datetime(2024, 1, 1),
    shipped_until: datetime = datetime(2024, 12, 31),
    excluded_category: str = "Grower's Choice",
    statement: str = PRODUCT_SALES_SQL,
    where: str | None = None,
) -> DataFrame:
    """Run a parameterized SQL ``statement`` on the order tables. The default returns sales per product name."""
    parameters = {
        "shipped_from": shipped_from,
        "shipped_until": shipped_until,
        "excluded_category": excluded_category,
    }
    return run_sql(spark, statement, load_tables(spark, source), parameters, where)


def register_status_text(spark: SparkSession) -> str:
    """Register the temporary SQL UDF ``order_status_text(code)`` and return its name. Spark inlines SQL UDFs."""
    when_clauses = " ".join(
        f"WHEN {code} THEN {sql_literal(label)}"
        for code, label in ORDER_STATUSES.items()
    )
    body = f"CASE code {when_clauses} ELSE {sql_literal(INVALID_STATUS)} END"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION order_status_text(code INT) RETURNS STRING RETURN {body}"
    )
    return "order_status_text"


def large_order_status(
    spark: SparkSession, source: str, minimum: Decimal = Decimal(2500), year: int = 2024
) -> DataFrame:
    """Return the orders placed in ``year`` whose subtotal exceeds ``minimum``, with their status labels."""
    large_orders = compute_order_subtotals(load(spark, source, "order_details")).filter(
        col("subtotal") > minimum
    )
    status_text = call_function(register_status_text(spark), "status_code")
    return (
        large_orders.join(
            load(spark, source, "order_headers").filter(in_year("order_date", year)),
            "order_id",
        )
        .join(_load_customers(spark, source), "customer_id")
        .select(
            "order_id", "company_name", "subtotal", status_text.alias("status_text")
        )
    )


def _load_customers(spark: SparkSession, source: str) -> DataFrame:
    return load(spark, source, "customer_accounts").select(
        "customer_id", "company_name", "country"
    )
