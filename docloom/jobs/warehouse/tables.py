"""Load the warehouse's delimited files into typed tables and build the denormalized serving view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.warehouse import (
    LAYOUTS,
    build_flat_view,
    lines_of,
    load_warehouse_tables,
)
from docloom.functions.text import is_blank
from docloom.operators.frames import union_all
from docloom.operators.integrity import join_quality
from docloom.operators.joins import join_summary
from docloom.plans.expressions import call, column, raw
from docloom.plans.relationships import many_to_one
from docloom.plans.semantic import SemanticModel
from docloom.session import map_concurrently
from docloom.sources import ledger
from docloom.sources.delimited import parse_lines
from docloom.sources.scratch import materialize
from docloom.sources.store import Store

# Fields shown in the import report for each layout: key, label, amount and date.
_ACCOUNT_FIELDS = {
    "customer": ("customer_key", "last_name", "yearly_income", "birth_date"),
    "product": ("product_key", "english_name", "list_price", "start_date"),
    "fact": ("product_key", "order_number", "sales_amount", "order_date"),
}

FLAT_SALES_MODEL = SemanticModel(
    root="flat_sales",
    relationships=(),
    dimensions={
        "order_year": call("year", column("flat_sales.order_date")),
        "country": column("flat_sales.country"),
        "customer_id": column("flat_sales.customer_id"),
        "product_category": column("flat_sales.product_category"),
    },
    metrics={
        "total_revenue": raw(
            "CAST(sum(flat_sales.line_sales) AS DECIMAL(38, 4))",
            ["flat_sales.line_sales"],
        ),
        "sales_line_count": raw("count(1)", []),
        "average_line_sales": call(
            "avg", call("double", column("flat_sales.line_sales"))
        ),
    },
)


def warehouse_import(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the typed ``customer``, ``product`` and ``fact`` tables, and write invalid lines to ``quarantine``.

    Returns the load status of every non-blank line.
    """

    def parse_layout(layout: str) -> DataFrame:
        lines = parse_lines(
            lines_of(spark, source, layout).filter(~is_blank("line_text")),
            LAYOUTS[layout],
        )
        return materialize(
            lines.withColumn(
                "line_text", expr("IF(status = 'loaded', NULL, line_text)")
            )
        )

    parsed = dict(zip(LAYOUTS, map_concurrently(spark, parse_layout, LAYOUTS)))
    invalid_lines = union_all(
        df.filter("status <> 'loaded'").drop("record") for df in parsed.values()
    )
    tables = {
        layout: parsed[layout].filter("status = 'loaded'").select("record.*")
        for layout in LAYOUTS
    }
    with Store(spark, output).publish() as draft:
        draft.write_all(tables | {"quarantine": invalid_lines})

    def build_report(layout: str) -> DataFrame:
        field_aliases = zip(
            _ACCOUNT_FIELDS[layout], ("row_key", "label", "amount", "row_date")
        )
        field_exprs = (f"record.{field} AS {alias}" for field, alias in field_aliases)
        return parsed[layout].selectExpr(
            "file_name", "line_no", "layout", "status", "bad_field", *field_exprs
        )

    return union_all(map(build_report, LAYOUTS))


def warehouse_flat_view(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the ``flat_sales`` table: valid fact rows joined to the customer and product dimensions."""
    with Store(spark, output).publish() as draft:
        return draft.write(
            "flat_sales", build_flat_view(load_warehouse_tables(spark, source))
        )


def warehouse_metrics(
    spark: SparkSession, source: str, dimensions: Sequence[str] = ("order_year",)
) -> DataFrame:
    """Compute revenue, line count and average line sales from the flat view, grouped by ``dimensions``."""
    tables = {
        FLAT_SALES_MODEL.root: build_flat_view(load_warehouse_tables(spark, source))
    }
    return FLAT_SALES_MODEL.query(tables, list(FLAT_SALES_MODEL.metrics), dimensions)


def warehouse_join_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report which of the flat view's dimension joins drop fact rows and which duplicate them (fan-out)."""
    tables = load_warehouse_tables(spark, source)
    relationships = (
        many_to_one("fact", dimension, f"{dimension}_key")
        for dimension in ("customer", "product")
    )
    return union_all(
        join_quality(tables, relationship) for relationship in relationships
    )


def warehouse_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Reconcile row counts and revenue between the import and the flat view, and record the metrics in the ledger.

    Instead of building the view, each fact row is weighted by its join fan-out.
    """
    tables = load_warehouse_tables(spark, source)
    customer_counts = (
        tables["customer"].groupBy("customer_key").agg(expr("count(1) AS customers"))
    )
    product_counts = (
        tables["product"].groupBy("product_key").agg(expr("count(1) AS products"))
    )
    facts = join_summary(tables["fact"], customer_counts, ["customer_key"], "left")
    facts = join_summary(facts, product_counts, ["product_key"], "left").withColumn(
        "copies", expr("customers * products")
    )
    metrics = facts.selectExpr(
        "count(1) AS fact_count",
        "count_if(copies IS NULL) AS unmatched_facts",
        "coalesce(sum(copies), 0) AS sales_line_count",
        "CAST(round(sum(sales_amount), 2) AS DECIMAL(38, 2)) AS fact_revenue",
        "CAST(round(sum(sales_amount * copies), 2) AS DECIMAL(38, 2)) AS total_revenue",
        "double(sum(sales_amount * copies)) / sum(IF(sales_amount IS NULL, NULL, copies)) AS average_line_sales",
        "min(order_date) FILTER (WHERE copies > 0) AS min_order_date",
        "max(order_date) FILTER (WHERE copies > 0) AS max_order_date",
    ).select(
        customer_counts.selectExpr("coalesce(sum(customers), 0)")
        .scalar()
        .alias("customer_count"),
        product_counts.selectExpr("coalesce(sum(products), 0)")
        .scalar()
        .alias("product_count"),
        "*",
    )
    with Store(spark, output).publish() as draft:
        return ledger.record(draft, run_id, metrics).select(*metrics.columns)
