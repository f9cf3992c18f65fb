"""Layouts of the sales warehouse's three delimited files, and its denormalized serving view."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from docloom.domain.tables import load
from docloom.functions.literals import sql_literal
from docloom.sources.delimited import (
    BIGINT,
    BIT,
    DATE,
    FLOAT,
    HEX_BYTES,
    INT,
    MONEY,
    SMALLINT,
    TEXT,
    UNSIGNED_BYTE,
    Layout,
    read_records,
)
from docloom.sources.store import Store

LAYOUTS: dict[str, Layout] = {
    "customer": {
        "customer_key": BIGINT,
        "geography_key": INT,
        "alternate_key": TEXT,
        "title": TEXT,
        "first_name": TEXT,
        "middle_name": TEXT,
        "last_name": TEXT,
        "name_style": BIT,
        "birth_date": DATE,
        "marital_status": TEXT,
        "suffix": TEXT,
        "gender": TEXT,
        "email": TEXT,
        "yearly_income": MONEY,
        "total_children": UNSIGNED_BYTE,
        "children_at_home": UNSIGNED_BYTE,
        "english_education": TEXT,
        "spanish_education": TEXT,
        "french_education": TEXT,
        "english_occupation": TEXT,
        "spanish_occupation": TEXT,
        "french_occupation": TEXT,
        "house_owner_flag": TEXT,
        "cars_owned": UNSIGNED_BYTE,
        "address_line1": TEXT,
        "address_line2": TEXT,
        "phone": TEXT,
        "first_purchase_date": DATE,
        "commute_distance": TEXT,
    },
    "product": {
        "product_key": BIGINT,
        "alternate_key": TEXT,
        "subcategory_key": INT,
        "weight_unit": TEXT,
        "size_unit": TEXT,
        "english_name": TEXT,
        "spanish_name": TEXT,
        "french_name": TEXT,
        "standard_cost": MONEY,
        "finished_goods": BIT,
        "color": TEXT,
        "safety_stock": SMALLINT,
        "reorder_point": SMALLINT,
        "list_price": MONEY,
        "size_code": TEXT,
        "size_range": TEXT,
        "weight": FLOAT,
        "days_to_make": INT,
        "product_line": TEXT,
        "dealer_price": MONEY,
        "class_code": TEXT,
        "style_code": TEXT,
        "model_name": TEXT,
        "photo": HEX_BYTES,
        **{f"description{language}": TEXT for language in range(1, 10)},
        "start_date": DATE,
        "end_date": DATE,
        "status": TEXT,
    },
    "fact": {
        "product_key": BIGINT,
        "order_date_key": INT,
        "due_date_key": INT,
        "ship_date_key": INT,
        "customer_key": BIGINT,
        "promotion_key": INT,
        "currency_key": INT,
        "territory_key": INT,
        "order_number": TEXT,
        "line_number": UNSIGNED_BYTE,
        "revision": UNSIGNED_BYTE,
        "quantity": SMALLINT,
        "unit_price": MONEY,
        "extended_amount": MONEY,
        "discount_pct": FLOAT,
        "discount_amount": FLOAT,
        "standard_cost": MONEY,
        "total_cost": MONEY,
        "sales_amount": MONEY,
        "tax": MONEY,
        "freight": MONEY,
        "tracking_number": TEXT,
        "po_number": TEXT,
        "order_date": DATE,
        "due_date": DATE,
        "ship_date": DATE,
    },
}


def lines_of(spark: SparkSession, source: str, layout: str) -> DataFrame:
    return load(spark, source, "warehouse_lines").filter(
        f"layout = {sql_literal(layout)}"
    )


def load_warehouse_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Load each layout's well-formed lines as a typed table. Skip parsing if ``source`` is an import job's output."""
    current_version = Store(spark, source).current()
    if all(map(current_version.parts, LAYOUTS)):
        return {name: current_version.read(name) for name in LAYOUTS}
    return {
        name: read_records(lines_of(spark, source, name), layout)
        for name, layout in LAYOUTS.items()
    }


def build_flat_view(
    tables: Mapping[str, DataFrame], order_id_type: str = "BIGINT"
) -> DataFrame:
    """Join facts to the customer and product dimensions, using the column names the search service expects.

    Rows are not deduplicated, so duplicate dimension keys fan out the matching facts. Order ids that overflow
    ``order_id_type`` become null.
    """
    customers_df = tables["customer"].select(
        "customer_key", "alternate_key", "last_name"
    )
    products_df = tables["product"].select("product_key", "english_name")
    order_id_sql = (
        "regexp_extract(concat('0', replace(order_number, 'SO', '')), '^0*([0-9]+)', 1)"
    )
    return (
        tables["fact"]
        .join(customers_df, "customer_key")
        .join(products_df, "product_key")
        .selectExpr(
            "concat(order_number, '-', line_number) AS id",
            f"try_cast({order_id_sql} AS {order_id_type}) AS order_id",
            "order_date",
            "alternate_key AS customer_id",
            "'USA' AS country",
            "last_name AS employee_last_name",
            "english_name AS product_category",
            "sales_amount AS line_sales",
        )
    )
