"""Order maintenance jobs. Each publishes the full updated table to ``output`` without modifying the source."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from docloom.domain.tables import load
from docloom.functions.literals import literal
from docloom.jobs.table_changes.publishing import write_changed_table
from docloom.operators import changes
from docloom.sources.store import Store


def update_where_returning(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    due_before: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Mark open, overdue orders as backordered and clear their carrier; return them with old and new values."""
    orders = load(spark, source, "order_headers")
    is_open = expr("shipped_date IS NULL AND status_code IN (1, 2, 3)")
    is_overdue = col("required_date") < literal(due_before)
    changed = changes.update(
        orders, {"status_code": 3, "ship_via": None}, where=is_open & is_overdue
    )
    with Store(spark, output).publish() as draft:
        updated = write_changed_table(draft, "order_headers", orders, changed).filter(
            f"{changes.OUTCOME} = 'updated'"
        )
    return updated.select(
        "order_id",
        "old_status_code",
        "old_ship_via",
        "status_code",
        "ship_via",
        "required_date",
    )


def delete_where(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    ordered_before: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Delete old orders that are rejected, cancelled or have no lines, and return the remaining orders."""
    orders = load(spark, source, "order_headers")
    orders_with_lines = (
        load(spark, source, "order_details")
        .selectExpr("order_id", "TRUE AS has_lines")
        .distinct()
    )
    should_delete = (col("order_date") < literal(ordered_before)) & expr(
        "status_code IN (4, 6) OR has_lines IS NULL"
    )
    remaining = changes.delete(
        orders.join(orders_with_lines, "order_id", "left"), where=should_delete
    ).drop("has_lines")
    with Store(spark, output).publish() as draft:
        written = write_changed_table(draft, "order_headers", orders, remaining)
    return written.select("order_id", "customer_id", "order_date", "status_code")
