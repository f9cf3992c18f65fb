"""Reconcile projected and indexed documents with their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import LINE_SALES_SQL, ORDER_LINES, compute_order_subtotals
from docloom.domain.tables import load, load_tables
from docloom.operators.filters import in_year
from docloom.operators.frames import constant_rows
from docloom.session import map_concurrently
from docloom.sources import ledger
from docloom.sources.store import Store

_COUNT_COLUMN_BY_TABLE = {
    "customer_accounts": "customers_count",
    "order_headers": "orders_count",
    "order_details": "order_details_count",
    "products": "products_count",
    "categories": "categories_count",
    "employees": "employees_count",
}


def reconciliation_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Record a run's source row counts, order date range, revenue and source-to-projection revenue gap in the ledger."""
    tables = load_tables(spark, source)
    count_sql = "CAST(count(1) AS DECIMAL(38, 2))"
    sales_sql = "CAST(coalesce(sum(subtotal), 0) AS DECIMAL(38, 2))"
    source_subtotals = compute_order_subtotals(tables["order_details"]).join(
        tables["order_headers"], "order_id", "left_semi"
    )
    projected_subtotals = ORDER_LINES.join(tables).selectExpr(
        f"{LINE_SALES_SQL} AS subtotal"
    )
    metric_dfs = [
        tables["order_headers"].selectExpr(
            "min(order_date) AS min_order_date", "max(order_date) AS max_order_date"
        ),
        source_subtotals.selectExpr(f"{sales_sql} AS total_line_sales"),
        projected_subtotals.selectExpr(
            f"{count_sql} AS projected_count", f"{sales_sql} AS projected_line_sales"
        ),
        *(
            tables[table].selectExpr(f"{count_sql} AS {name}")
            for table, name in _COUNT_COLUMN_BY_TABLE.items()
        ),
    ]
    date_range, *totals = map_concurrently(
        spark, lambda df: df.first().asDict(), metric_dfs
    )
    metrics = {name: value for total in totals for name, value in total.items()}
    metrics["line_sales_gap"] = (
        metrics["total_line_sales"] - metrics["projected_line_sales"]
    )

    rows = [(name, value, None) for name, value in metrics.items()] + [
        (name, None, timestamp) for name, timestamp in date_range.items()
    ]
    checks = constant_rows(
        spark,
        rows,
        "check_name string, number_value decimal(38,2), time_value timestamp_ntz",
    )
    status = "gap" if metrics["line_sales_gap"] else "reconciled"
    with Store(spark, output).publish() as draft:
        ledger_entry = ledger.record(
            draft, run_id, checks, status=status, spec_hash=ORDER_LINES.spec_hash
        )
    return ledger_entry.select(*checks.columns)


def index_source_reconciliation(
    spark: SparkSession, source: str, year: int = 2024
) -> DataFrame:
    """Find order documents that are missing for ``year``, have no source order, or are stale.

    A document is stale if its customer, line count or total quantity differs from the source.
    """
    lines_by_order = load(spark, source, "order_details").groupBy("order_id")
    orders = (
        load(spark, source, "order_headers")
        .join(
            lines_by_order.agg(
                expr("count(1) AS lines"), expr("sum(quantity) AS quantity")
            ),
            "order_id",
            "left",
        )
        .withColumn("is_indexed_year", in_year("order_date", year))
        .selectExpr(
            "order_id",
            "is_indexed_year",
            "customer_id AS source_customer",
            "coalesce(lines, 0) AS source_lines",
            "coalesce(quantity, 0) AS source_quantity",
        )
    )
    documents = load(spark, source, "order_documents").selectExpr(
        "order_id",
        "customer.customer_id AS index_customer",
        "bigint(coalesce(array_size(order_lines.quantity), 0)) AS index_lines",
        "coalesce(aggregate(order_lines.quantity, 0L, (total, n) -> total + coalesce(n, 0)), 0) AS index_quantity",
    )
    finding_sql = """
        CASE
            WHEN source_lines IS NULL THEN 'extra'
            WHEN index_lines IS NULL THEN IF(is_indexed_year, 'missing', NULL)
            WHEN source_customer IS DISTINCT FROM index_customer
                OR source_lines <> index_lines
                OR source_quantity <> index_quantity THEN 'stale'
        END AS finding"""
    return (
        orders.join(documents, "order_id", "full")
        .selectExpr(
            "order_id",
            finding_sql,
            "source_lines",
            "index_lines",
            "source_quantity",
            "index_quantity",
        )
        .filter("finding IS NOT NULL")
    )
